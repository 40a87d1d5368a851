"""Arrival record schemas and derived columns, such as travel dates and length of stay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, floor, when

from landfall.functions.dates import date_from_epoch_days

# The twelve columns of an arrival record, in the order they appear in files and feeds.
RECORD_TYPES = {
    "cicid": "bigint",
    "i94res": "bigint",
    "i94port": "string",
    "arrdate": "double",
    "i94mode": "double",
    "i94addr": "string",
    "depdate": "double",
    "i94bir": "double",
    "i94visa": "double",
    "gender": "string",
    "biryear": "double",
    "visatype": "string",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_TYPES.items())
ARRIVALS_SCHEMA = f"{RECORD_SCHEMA}, admnum bigint, occup string, dtadfile date"
UPDATES_SCHEMA = (
    f"update_id bigint, reported_at timestamp_ntz, withdrawn boolean, {RECORD_SCHEMA}"
)

# Corrections to a record are applied in this order, regardless of delivery order.
UPDATE_ORDER = ("reported_at", "update_id")

AIR_MODE = 1
MAX_AGE = 120
UNKNOWN_ADMISSION = 0


def with_travel_dates(arrivals: DataFrame) -> DataFrame:
    """Add ``arrival_date``, ``departure_date`` and ``stay_days``, which is null if negative."""
    arrival = date_from_epoch_days(col("arrdate"))
    departure = date_from_epoch_days(col("depdate"))
    stay_days = datediff("departure_date", "arrival_date")
    with_dates = arrivals.withColumns(
        {"arrival_date": arrival, "departure_date": departure}
    )
    return with_dates.withColumn("stay_days", when(stay_days >= 0, stay_days))


def dated_arrivals(arrivals: DataFrame) -> DataFrame:
    """Apply ``with_travel_dates`` and drop rows without an arrival date."""
    return with_travel_dates(arrivals).where(col("arrival_date").isNotNull())


def valid_visits(arrivals: DataFrame) -> DataFrame:
    """Return dated arrivals whose departure date is null, or on or after the arrival date."""
    is_open = col("departure_date").isNull()
    return dated_arrivals(arrivals).where(is_open | col("stay_days").isNotNull())


def plausible_age() -> Column:
    """Return the traveller's age, or null if it is outside 0 to ``MAX_AGE``."""
    return when(col("i94bir").between(0, MAX_AGE), col("i94bir"))


def age_band() -> Column:
    """Return the lower bound of the traveller's ten-year age band."""
    return (floor(plausible_age()) / 10).cast("int") * 10


def admission_number() -> Column:
    """Return the admission number, or null if it is unknown."""
    return when(col("admnum") != UNKNOWN_ADMISSION, col("admnum"))
