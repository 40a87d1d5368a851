"""Settings for an environment, such as test or production."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from landfall.sources.catalog import Database, quote_name


@dataclass(frozen=True)
class Settings:
    """Storage locations and raw file read options for an environment.

    Attributes:
        staging_db: The database of external tables over the staged datasets.
        warehouse_db: The database containing the star schema.
        out_dir: The root output directory for both databases.
        raw_dir: The directory of raw CSV files.
        files: Staging rule overrides by file stem, like ``{"orders": {"sep": "|"}}``. The inner
            keys are fields of ``StagingRule``.
    """

    staging_db: str
    warehouse_db: str
    out_dir: str
    raw_dir: str | None = None
    files: Mapping[str, Mapping] = field(default_factory=dict)

    def __post_init__(self) -> None:
        quote_name(self.staging_db)
        quote_name(self.warehouse_db)

    @classmethod
    def load(cls, path: str) -> "Settings":
        """Load settings from a JSON file whose keys match the field names."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    @property
    def staging_dir(self) -> str:
        """The directory containing the staged datasets."""
        return f"{self.out_dir}/staging"

    @property
    def warehouse_dir(self) -> str:
        """The directory containing the warehouse tables."""
        return f"{self.out_dir}/warehouse"

    def staging(self, spark: SparkSession) -> Database:
        """Return the staging database, creating it if it doesn't exist."""
        return Database(spark, self.staging_db, self.staging_dir)

    def warehouse(self, spark: SparkSession) -> Database:
        """Return the warehouse database, creating it if it doesn't exist."""
        return Database(spark, self.warehouse_db, self.warehouse_dir)
