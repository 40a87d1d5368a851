"""Catalog tables over Parquet directories, and SQL with parameterized database names.

Spark's built-in catalog has no safe CREATE OR REPLACE TABLE: an overwrite drops the old rows before
the new ones exist. ``Database.replace`` writes each table version to its own directory and only
then updates the table location. Concurrent writes to a table are not supported.
"""

import hashlib
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table
from pyspark.sql.types import StructField, StructType

from landfall.sources import storage
from landfall.sources.parquet import append_once, read_parquet
from landfall.sources.swaps import list_unfinished_swaps
from landfall.workspace import generate_temp_path

log = logging.getLogger(__name__)

IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9_]+")
VERSION_FOLDER_PATTERN = re.compile(r"v\d{8}")
VERSION_MARKER = "_version.json"


def quote_name(name: str) -> str:
    """Validate and backtick-quote a database, table or partition column name."""
    if not IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return f"`{name}`"


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table by its qualified name."""
    return spark.table(f"{quote_name(database)}.{quote_name(table)}")


def run_templated_sql(
    spark: SparkSession, statement: str, **databases: str
) -> DataFrame:
    """Run a statement that references tables like ``IDENTIFIER(:staging || '.usport')``.

    Database names are bound as parameters and never interpolated into the SQL text.
    """
    return spark.sql(
        statement, args={key: quote_name(name) for key, name in databases.items()}
    )


class Database:
    """A catalog database, created if it doesn't exist.

    Table versions are stored under ``folder``, which defaults to the database location.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        self.spark = spark
        self.name = name
        create_sql = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        args = {"name": quote_name(name)}
        if folder:
            self.folder = storage.qualify_path(spark, folder)
            spark.sql(
                f"{create_sql} LOCATION :folder", args={**args, "folder": self.folder}
            )
        else:
            spark.sql(create_sql, args=args)
            self.folder = _parse_location(
                spark.sql("DESCRIBE DATABASE IDENTIFIER(:name)", args=args)
            )

    @classmethod
    def in_folder(
        cls, spark: SparkSession, label: str, folder: str | None = None
    ) -> "Database":
        """Return a database named by ``label`` and a hash of the ``folder`` path.

        ``folder`` defaults to a new temp directory in the shared workspace. Runs that write to the
        same directory share a database, and runs that write to different ones never collide.
        """
        folder = storage.qualify_path(spark, folder or generate_temp_path(spark, label))
        return cls(
            spark, f"{label}_{hashlib.sha256(folder.encode()).hexdigest()[:12]}", folder
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._qualified(table))

    def table(self, table: str) -> DataFrame:
        """Return the table as a DataFrame."""
        return scan_table(self.spark, self.name, table)

    def refresh(self, table: str) -> DataFrame:
        """Refresh and return a table whose files were modified outside the catalog."""
        self.spark.catalog.refreshTable(self._qualified(table))
        return self.table(table)

    def describe(self, table: str) -> Table:
        """Return the table's catalog entry, including its description and type."""
        return self.spark.catalog.getTable(self._qualified(table))

    def location(self, table: str) -> str:
        """Return the table's storage location."""
        return _parse_location(
            self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", table)
        )

    def drop(self, table: str) -> None:
        """Drop an external table if it exists, leaving its data files in place."""
        if self.has(table):
            self._require_external(table)
            self._sql("DROP TABLE IDENTIFIER(:table)", table)

    def register(
        self,
        table: str,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        description: str = "",
    ) -> DataFrame:
        """Register a Parquet dataset as an external table, and return the table.

        The schema is read from the files unless one is given. An existing unpartitioned external
        table with the same columns has its location updated in place. Any other external table of
        that name is dropped and recreated.
        """
        path = storage.qualify_path(self.spark, path)
        source_schema = schema or read_parquet(self.spark, path).schema
        table_schema = StructType(
            [StructField(f.name, f.dataType) for f in source_schema]
        ).toNullable()
        if not partition_by:
            # Spark treats the location of an unpartitioned table as a glob pattern.
            path = storage.escape_glob(path)
        if (
            self.has(table)
            and not partition_by
            and self._can_repoint(table, table_schema)
        ):
            self._sql(
                "ALTER TABLE IDENTIFIER(:table) SET LOCATION :path", table, path=path
            )
            self._sql(
                "COMMENT ON TABLE IDENTIFIER(:table) IS :text", table, text=description
            )
            return self.table(table)

        self.drop(table)
        partition_cols = ", ".join(map(quote_name, partition_by))
        self._sql(
            f"CREATE TABLE IDENTIFIER(:table) ({table_schema.toDDL()}) USING parquet "
            + (f"PARTITIONED BY ({partition_cols}) " if partition_by else "")
            + "LOCATION :path COMMENT :text",
            table,
            path=path,
            text=description,
        )
        if partition_by:
            self.find_partitions(table)
        return self.table(table)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        description: str = "",
        notes: dict | None = None,
    ) -> DataFrame:
        """Create or replace a table from a query, and return the table.

        If the query fails, the error propagates and the existing data, schema and description are
        unchanged. The query may read the table it replaces. ``notes`` is metadata committed
        together with the data, so a job can use it to record what it has already applied.
        """
        path = self._next_version(table)
        rows.write.parquet(path)
        return self._publish(table, path, rows.schema, (), description, notes)

    def create(
        self,
        table: str,
        schema: StructType,
        description: str = "",
        partition_by: Sequence[str] = (),
        notes: dict | None = None,
    ) -> None:
        """Create an empty table if it doesn't already exist."""
        if not self.attach(table):
            path = self._next_version(table)
            self._publish(table, path, schema, partition_by, description, notes)

    def append_once(
        self,
        table: str,
        rows: DataFrame,
        idempotency_key: str,
        pre_commit: Callable[[DataFrame], None] | None = None,
    ) -> bool:
        """Append rows to an existing table, unless already appended under this idempotency key.

        Rows are cast to the table's schema, and an invalid cast fails the append. ``pre_commit`` is
        called with the written rows before they become visible to readers. Returns whether this
        call computed the rows.
        """
        schema = self.table(table).schema
        if rows.columns != schema.names:
            raise ValueError(f"The rows don't have the columns of {self.name}.{table}")
        transaction_dir = f"{self.folder}/{table}/_appends/{idempotency_key}"
        is_new = append_once(
            rows.to(schema), self.location(table), transaction_dir, pre_commit
        )
        self.refresh(table)
        return is_new

    def find_partitions(self, table: str) -> None:
        """Recover partitions and files written since the table was registered."""
        self.spark.catalog.recoverPartitions(self._qualified(table))

    def attach(self, table: str) -> bool:
        """Ensure a stored table is registered in this session. Return False if it doesn't exist.

        A catalog without a metastore loses its tables when the application ends. In that case the
        latest committed version is registered again.
        """
        if self.has(table):
            return True
        for path in reversed(self._versions(table)):
            if marker := storage.read_marker(self.spark, f"{path}/{VERSION_MARKER}"):
                schema = StructType.fromJson(marker["schema"])
                self.register(
                    table, path, schema, marker["partition_by"], marker["description"]
                )
                return True
        return False

    def attach_all(self) -> list[str]:
        """Attach every table stored under the database directory, and return their names.

        Logs a warning if a crash interrupted a file swap; the next writer rolls it back.
        """
        if unfinished_swaps := list_unfinished_swaps(self.spark, self.folder):
            log.warning(
                "%s is being changed, or a change broke off: see %s",
                self.name,
                unfinished_swaps[0],
            )
        names = storage.list_child_names(self.spark, self.folder)
        return [
            name
            for name in names
            if IDENTIFIER_PATTERN.fullmatch(name) and self.attach(name)
        ]

    def notes(self, table: str) -> dict:
        """Return the ``notes`` metadata of the current table version, or an empty dict if none."""
        if not self.attach(table):
            return {}
        marker = storage.read_marker(
            self.spark, f"{self.location(table)}/{VERSION_MARKER}"
        )
        return marker["notes"] if marker else {}

    def superseded(self, table: str) -> list[str]:
        """List the paths of old or failed versions, which can expire once no reader uses them."""
        current_path = self.location(table) if self.attach(table) else None
        return [path for path in self._versions(table) if path != current_path]

    def _publish(
        self,
        table: str,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        description: str,
        notes: dict | None,
    ) -> DataFrame:
        """Commit a version by writing its marker, then point the table at it."""
        marker = {
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
            "description": description,
            "notes": notes or {},
        }
        storage.write_marker(self.spark, f"{path}/{VERSION_MARKER}", marker)
        return self.register(table, path, schema, partition_by, description)

    def _next_version(self, table: str) -> str:
        versions = self._versions(table)
        version_number = int(versions[-1].rpartition("/v")[2]) + 1 if versions else 1
        return f"{self.folder}/{table}/v{version_number:08d}"

    def _versions(self, table: str) -> list[str]:
        quote_name(table)
        table_dir = f"{self.folder}/{table}"
        names = storage.list_child_names(self.spark, table_dir)
        return [
            f"{table_dir}/{name}"
            for name in names
            if VERSION_FOLDER_PATTERN.fullmatch(name)
        ]

    def _can_repoint(self, table: str, schema: StructType) -> bool:
        self._require_external(table)
        describe_rows = self._sql("DESCRIBE TABLE IDENTIFIER(:table)", table).collect()
        expected_columns = [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        return [
            (row.col_name, row.data_type) for row in describe_rows
        ] == expected_columns

    def _require_external(self, table: str) -> None:
        if self.describe(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name}.{table} is not external; dropping it would lose data"
            )

    def _qualified(self, table: str) -> str:
        return f"{quote_name(self.name)}.{quote_name(table)}"

    def _sql(self, statement: str, table: str, **args: str) -> DataFrame:
        return self.spark.sql(statement, args={"table": self._qualified(table), **args})


def _parse_location(description: DataFrame) -> str:
    """Extract the unescaped location from DESCRIBE output, which lists it after any columns."""
    locations = [row[1] for row in description.collect() if row[0] == "Location"]
    return re.sub(r"\\(.)", r"\1", locations[-1])
