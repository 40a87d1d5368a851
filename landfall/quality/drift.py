"""Month-over-month distribution drift in the code columns of arrival filings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from landfall.functions.casts import cast_string
from landfall.functions.dates import month_number, month_start
from landfall.workspace import checkpoint

CODE_COLUMNS = (
    "i94res",
    "i94port",
    "i94mode",
    "i94addr",
    "i94visa",
    "gender",
    "visatype",
)


def compute_code_drift(
    arrivals: DataFrame, columns: Sequence[str] = CODE_COLUMNS
) -> DataFrame:
    """Compute distribution drift from the previous month for each column and filing month.

    ``shifted_share`` is the total variation distance: the share of the month's filings that would
    have to change value to match the previous distribution. ``new_share`` is the share whose value
    did not occur in the previous month. Null counts as a distinct value. Both metrics are null if
    the previous month had no filings.
    """
    filings_df = arrivals.where(col("dtadfile").isNotNull()).select(
        month_start(col("dtadfile")).alias("filing_month"),
        *[cast_string(col(name)).alias(name) for name in columns],
    )
    value_counts_df = checkpoint(
        filings_df.unpivot("filing_month", list(columns), "column_name", "value")
        .groupBy("column_name", "value", "filing_month")
        .count()
        .withColumn("month", month_number(col("filing_month")))
    )
    prev_month_window = Window.orderBy("month").rangeBetween(-1, -1)
    monthly_totals_df = (
        value_counts_df.groupBy("column_name", "month")
        .agg(F.sum("count").alias("filings"))
        .withColumn(
            "earlier",
            F.sum("filings").over(prev_month_window.partitionBy("column_name")),
        )
    )
    prev_count = F.sum("count").over(
        prev_month_window.partitionBy("column_name", "value")
    )
    share = col("count") / col("filings")
    prev_share = col("earlier_share")
    share_delta = share - prev_share
    return (
        value_counts_df.join(monthly_totals_df, ["column_name", "month"])
        .withColumn("earlier_share", coalesce(prev_count, lit(0)) / col("earlier"))
        .groupBy("column_name", "filing_month", "filings")
        .agg(
            F.sum(share_delta * (share_delta > 0).cast("int")).alias("shifted_share"),
            F.sum(share * (prev_share == 0).cast("int")).alias("new_share"),
        )
    )
