"""Arrivals by calendar period, with exact and approximate distinct counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    flatten,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    posexplode,
    quarter,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
)

from landfall.domain.arrivals import admission_number, dated_arrivals, with_travel_dates
from landfall.functions.dates import calendar_parts, calendar_year, month_start
from landfall.functions.text import case_map
from landfall.operators.reshape import repartition_for_fanout, union_all
from landfall.workspace import checkpoint

CALENDAR_CHUNK_DAYS = 1000

# 2**14 buckets: at most 8 kB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def build_date_spine(arrivals: DataFrame) -> DataFrame:
    """Return every date from the first arrival or departure to the last, with daily counts of each."""
    travel_events = posexplode(array("arrival_date", "departure_date")).alias(
        "leg", "date"
    )
    daily_counts = (
        with_travel_dates(arrivals)
        .select(travel_events)
        .where(col("date").isNotNull())
        .groupBy("date")
        .agg(
            count_if(col("leg") == 0).alias("arrivals"),
            count_if(col("leg") == 1).alias("departures"),
        )
    )
    daily_counts = checkpoint(daily_counts)
    epoch_day = unix_date("date")
    chunks = daily_counts.agg(
        F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
    ).select(
        explode(sequence("first", "last", lit(CALENDAR_CHUNK_DAYS))).alias("start"),
        "last",
    )
    chunk_end = least(col("start") + CALENDAR_CHUNK_DAYS - 1, "last")
    return (
        repartition_for_fanout(chunks, "start")
        .select(explode(sequence("start", chunk_end)).alias("day_number"))
        .select(date_from_unix_date("day_number").alias("date"))
        .withColumns(calendar_parts(col("date")))
        .join(daily_counts, "date", "left")
        .fillna({"arrivals": 0, "departures": 0})
    )


def _rollup_periods(month: Column) -> Column:
    """Return the overall, year, quarter and month rollup periods for a month's start date."""
    date_parts = {
        "year": F.year(month),
        "quarter": quarter(month),
        "month": F.month(month),
    }

    def build_period(level: str, depth: int) -> Column:
        values = [
            part if i < depth else lit(None)
            for i, part in enumerate(date_parts.values())
        ]
        fields = [
            part.cast("bigint").alias(name) for name, part in zip(date_parts, values)
        ]
        return struct(lit(level).alias("level"), *fields)

    return array(
        *[
            build_period(level, depth)
            for depth, level in enumerate(["all", *date_parts])
        ]
    )


def calendar_rollup(arrivals: DataFrame) -> DataFrame:
    """Count arrivals and distinct records, admissions and ports by month, quarter, year and overall.

    Counts are exact. A native rollup with three distinct counts would expand every row 16 times.
    Instead, each ID is aggregated once into the set of months in which it occurs. Most IDs share
    their set with others, and each set's count is added to the periods it covers. Ports have low
    cardinality and are counted from a monthly aggregate.
    """
    arrivals_with_month = dated_arrivals(arrivals).withColumn(
        "start", month_start(col("arrival_date"))
    )
    period_keys = ["level", "year", "quarter", "month"]
    id_cols = {"records": col("cicid"), "admissions": admission_number()}
    id_counts = (
        arrivals_with_month.select(
            "start", posexplode(array(*id_cols.values())).alias("kind", "number")
        )
        .where(col("number").isNotNull())
        .groupBy("number", "kind")
        .agg(sort_array(collect_set("start")).alias("starts"))
        .groupBy("starts")
        .agg(
            *[
                count_if(col("kind") == index).alias(name)
                for index, name in enumerate(id_cols)
            ]
        )
        .select(
            *id_cols,
            inline(array_distinct(flatten(transform("starts", _rollup_periods)))),
        )
    )
    port_counts = arrivals_with_month.groupBy("i94port", "start").count()
    return (
        union_all(
            [id_counts, port_counts.select("*", inline(_rollup_periods(col("start"))))]
        )
        .groupBy(*period_keys)
        .agg(
            F.sum("count").alias("arrivals"),
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in id_cols],
            count_distinct("i94port").alias("ports"),
        )
    )


def build_admission_sketches(arrivals: DataFrame) -> DataFrame:
    """Build an HLL sketch and row count of non-null admission numbers per port and year."""
    year = calendar_year(col("arrival_date"))
    sketch = hll_sketch_agg("admnum", SKETCH_BITS)
    return (
        dated_arrivals(arrivals)
        .where(col("i94port").isNotNull() & admission_number().isNotNull())
        .groupBy(col("i94port").alias("port_id"), year.alias("year"))
        .agg(count("*").alias("arrivals"), sketch.alias("sketch"))
    )


def estimate_distinct_admissions(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct admissions per port-year, port, year and overall."""
    level = case_map(grouping_id(), {0: "port_year", 1: "port", 2: "year", 3: "all"})
    return (
        sketches.cube("port_id", "year")
        .agg(
            level.alias("level"),
            F.sum("arrivals").alias("arrivals"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("admissions"),
        )
        .select("level", "port_id", "year", "arrivals", "admissions")
    )
