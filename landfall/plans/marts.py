"""Data marts defined by parameterised SQL that is shared across environments."""

from pyspark.sql import DataFrame, SparkSession

from landfall.settings import Settings
from landfall.sources.catalog import run_templated_sql

ARRIVALS_BY_STATE_SQL = """
    SELECT i94addr AS destination_state, count(*) AS arrivals
    FROM IDENTIFIER(:staging || '.immigration_data_sample')
    GROUP BY i94addr
"""


def build_mart(
    spark: SparkSession,
    settings: Settings,
    table: str,
    query: str,
    description: str = "",
) -> DataFrame:
    """Overwrite a table in the environment's warehouse with the query result and return it.

    The query refers to the environment's databases as ``:staging`` and ``:warehouse``.
    """
    warehouse_db = settings.warehouse(spark)
    df = run_templated_sql(
        spark, query, staging=settings.staging_db, warehouse=warehouse_db.name
    )
    return warehouse_db.replace(table, df, description)


def build_state_mart(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build the mart of arrival counts per destination state."""
    return build_mart(
        spark, settings, "arrivals_by_state", ARRIVALS_BY_STATE_SQL, "Arrivals by state"
    )
