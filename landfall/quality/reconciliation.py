"""Reconcile the warehouse with its staging tables and check its internal consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from landfall.domain.cities import RACE_COLUMNS
from landfall.domain.temperatures import HOME_COUNTRY
from landfall.functions.dates import calendar_parts
from landfall.functions.text import match_form
from landfall.operators.changes import count_row_occurrences
from landfall.operators.reshape import group_sum, union_all
from landfall.plans.warehouse import (
    CITY,
    COUNTRY,
    FACT,
    PORT,
    STATE,
    TIME,
    WEATHER,
    WarehouseTable,
)
from landfall.sources.catalog import Database


def _control_total_expressions() -> (
    dict[WarehouseTable, dict[str, tuple[Column, Column]]]
):
    """Return each table's (source, target) aggregate expressions, keyed by measure name."""
    row_counts = {"rows": (count("*"), count("*"))}
    is_home_country = match_form(col("country")) == HOME_COUNTRY.upper()
    pivoted_population = sum(coalesce(name, lit(0)) for name in RACE_COLUMNS.values())
    return {
        FACT: {
            **row_counts,
            "arrival_dates": (count("arrdate"), count("arrival_date")),
            "departure_dates": (count("depdate"), count("departure_date")),
            "ages": (count("i94bir"), count("age")),
            "birth_years": (count("biryear"), count("birth_year")),
        },
        COUNTRY: row_counts,
        PORT: row_counts,
        STATE: row_counts,
        WEATHER: {"site_years": (count_if(is_home_country), count("*"))},
        CITY: {"people": (F.sum("Count"), F.sum(pivoted_population))},
    }


def compute_control_totals(staging: Database, warehouse: Database) -> DataFrame:
    """Compute ``staged`` and ``stored`` totals and their difference, ``loss``, per table and measure.

    The build never fails on invalid values, so they surface here: an out-of-range day offset, a
    site with a misspelt country, or a race with no pivot column. The time dimension is reconciled
    with its source, the fact table, on three measures: its row count, the number of fact dates it
    contains exactly once, and the fact row count after joining to it.
    """

    def aggregate_measures(
        df: DataFrame, value_col: str, table: str, measures: dict[str, Column]
    ) -> DataFrame:
        agg_exprs = [
            coalesce(total, lit(0)).alias(name) for name, total in measures.items()
        ]
        wide_totals = df.agg(lit(table).alias("table_name"), *agg_exprs)
        return wide_totals.unpivot("table_name", list(measures), "measure", value_col)

    table_totals = []
    for table, measures in _control_total_expressions().items():
        source_exprs = {name: total for name, (total, _) in measures.items()}
        target_exprs = {name: total for name, (_, total) in measures.items()}
        table_totals.append(
            aggregate_measures(
                staging.table(table.source), "staged", table.name, source_exprs
            )
        )
        table_totals.append(
            aggregate_measures(
                warehouse.table(table.name), "stored", table.name, target_exprs
            )
        )
    table_totals.append(_compute_calendar_totals(warehouse))
    combined = group_sum(
        union_all(table_totals), ["table_name", "measure"], ["staged", "stored"]
    )
    return combined.withColumn("loss", col("staged") - col("stored"))


def find_failed_totals(totals: DataFrame) -> DataFrame:
    """Return control total mismatches that indicate a faulty load rather than invalid values."""
    must_match = (col("measure") == "rows") | (col("table_name") == TIME.name)
    return totals.where(must_match & (col("loss") != 0))


def _compute_calendar_totals(warehouse: Database) -> DataFrame:
    calendar_rows = col("calendar_rows")
    fact_rows = col("fact_rows")
    measures = {
        "rows": (count_if(fact_rows > 0), F.sum(calendar_rows)),
        "dates": (
            count_if(fact_rows > 0),
            count_if((fact_rows > 0) & (calendar_rows == 1)),
        ),
        "fact_rows": (F.sum(fact_rows), F.sum(fact_rows * calendar_rows)),
    }
    measure_structs = [
        struct(
            lit(TIME.name), lit(name), *[coalesce(total, lit(0)) for total in totals]
        )
        for name, totals in measures.items()
    ]
    calendar_totals = (
        compute_date_totals(warehouse)
        .agg(array(*measure_structs).alias("totals"))
        .select(inline("totals"))
    )
    return calendar_totals.toDF("table_name", "measure", "staged", "stored")


def compute_date_totals(warehouse: Database) -> DataFrame:
    """Count time dimension rows (``calendar_rows``, expected to be 1) and ``fact_rows`` per date."""
    return count_row_occurrences(
        calendar_rows=warehouse.table(TIME.name).select("date"),
        fact_rows=warehouse.table(FACT.name).select(col("arrival_date").alias("date")),
    )


def compute_month_totals(warehouse: Database) -> DataFrame:
    """Sum the output of ``compute_date_totals`` by year and month."""
    date_totals = compute_date_totals(warehouse).withColumns(
        calendar_parts(col("date"))
    )
    return group_sum(date_totals, ["year", "month"], ["calendar_rows", "fact_rows"])


def compare_date_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare fact row counts per date between two ``compute_date_totals`` results.

    ``in_calendar`` flags the dates present in the later time dimension.
    """
    count_cols = ["rows_before", "rows_after", "calendar_rows"]
    snapshots = [
        before.select("date", col("fact_rows").alias("rows_before")),
        after.withColumnRenamed("fact_rows", "rows_after"),
    ]
    return (
        group_sum(union_all(snapshots), ["date"], count_cols)
        .fillna(0, count_cols)
        .withColumn("in_calendar", col("calendar_rows") > 0)
        .drop("calendar_rows")
    )
