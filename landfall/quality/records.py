"""Row-level validation and deduplication of arrival records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from landfall.domain.arrivals import MAX_AGE, with_travel_dates
from landfall.functions.casts import is_finite
from landfall.functions.text import true_condition_names
from landfall.operators.changes import latest_per_key


def rule_violations() -> Column:
    """Return the names of the rules a ``with_travel_dates`` row violates, or '' if it is valid.

    Comparisons with null are not violations, so a missing departure or age is allowed.
    """
    age = col("i94bir")
    birth_year = col("biryear")
    arrival_date = col("arrival_date")
    year_diff = F.abs(birth_year + age - year(arrival_date))
    return true_condition_names(
        {
            "no_cicid": col("cicid").isNull(),
            "no_arrival": arrival_date.isNull(),
            "departure_first": col("departure_date") < arrival_date,
            "age": ~age.between(0, MAX_AGE),
            "birth_year": is_finite(age) & is_finite(birth_year) & (year_diff > 1),
        }
    )


def validate_records(arrivals: DataFrame) -> DataFrame:
    """Add each row's rule violations (``reasons``) and ``outcome`` ('clean' or 'quarantine')."""
    validated = with_travel_dates(arrivals).select(
        *arrivals.columns, rule_violations().alias("reasons")
    )
    outcome = when(col("reasons") == "", "clean").otherwise("quarantine")
    return validated.withColumn("outcome", outcome)


def deduplicate_filings(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest filing per ``cicid`` with a ``filings`` count, and the rows with a null ID."""
    has_id = col("cicid").isNotNull()
    latest = latest_per_key(
        arrivals.where(has_id), ["cicid"], ["dtadfile"], count_as="filings"
    )
    return latest, arrivals.where(~has_id)
