"""Forecast each port's monthly arrivals.

All ports share one yearly growth rate. Each has its own level and Fourier seasonality, since some
peak in winter and some in summer. Every coefficient is a weighted sum of monthly counts, so all
ports are fitted in one aggregation.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sin,
    when,
)

from landfall.domain.arrivals import dated_arrivals
from landfall.domain.lookups import port_names
from landfall.functions.dates import month_number
from landfall.workspace import checkpoint

HISTORY_START = date(2015, 1, 1)
FOURIER_HARMONICS = (1, 2)


def port_forecasts(
    arrivals: DataFrame,
    port_codes: DataFrame,
    history_start: date = HISTORY_START,
    history_months: int = 30,
    horizon_months: int = 6,
) -> DataFrame:
    """Forecast ``horizon_months`` past the training period for each valid port with history.

    Each row has the ``forecast``, the held-out ``actual`` count, and a ``baseline`` equal to the
    port's historical monthly mean.
    """
    if history_months < 12:
        raise ValueError(
            "Seasons can only be learned from at least twelve months of history"
        )
    month_offset = month_number(col("arrival_date")) - month_number(lit(history_start))
    monthly_counts = checkpoint(
        dated_arrivals(arrivals)
        .groupBy(col("i94port").alias("port_id"), month_offset.alias("month"))
        .agg(count("*").alias("actual"))
        .where(col("month").between(0, history_months + horizon_months - 1))
        .join(port_names(port_codes), "port_id", "semi")
    )
    history = monthly_counts.where(col("month") < history_months)
    trend = F.pow(
        lit(_estimate_yearly_growth(history, history_months)), col("month") / 12
    )
    forecast_months = sequence(
        lit(history_months), lit(history_months + horizon_months - 1)
    )
    seasonal_level = col("level") + sum(map(_damped_seasonal_term, FOURIER_HARMONICS))
    return (
        _fit_port_models(history, history_months, trend)
        .withColumn("month", explode(forecast_months))
        .join(monthly_counts, ["port_id", "month"], "left")
        .select(
            "port_id",
            add_months(lit(history_start.replace(day=1)), "month").alias("month_start"),
            coalesce("actual", lit(0)).alias("actual"),
            "baseline",
            greatest(trend * seasonal_level, lit(0.0)).alias("forecast"),
        )
    )


def _estimate_yearly_growth(history: DataFrame, history_months: int) -> float:
    """Return the year-over-year growth factor of arrivals across all ports."""
    current_total, prior_year_total = history.agg(
        F.sum(when(col("month") >= 12, col("actual"))),
        F.sum(when(col("month") < history_months - 12, col("actual"))),
    ).first()
    return (
        current_total / prior_year_total if current_total and prior_year_total else 1.0
    )


def _fourier_angle(per_year: int) -> Column:
    return col("month") * (2 * math.pi * per_year / 12)


def _fit_port_models(
    history: DataFrame, history_months: int, trend: Column
) -> DataFrame:
    """Estimate each port's detrended level and Fourier coefficients, and their sampling noise.

    Calendar months are weighted equally, even if some occur more often in the history.
    """
    month_occurrences = floor((history_months - 1 - col("month") % 12) / 12) + 1
    weight = 1 / (12 * month_occurrences * trend)
    weighted_count = weight * col("actual")
    coefficients = [
        (2 * F.sum(weighted_count * basis_fn(_fourier_angle(per_year)))).alias(
            f"{name}_{per_year}"
        )
        for per_year in FOURIER_HARMONICS
        for name, basis_fn in (("cos", cos), ("sin", sin))
    ]
    return history.groupBy("port_id").agg(
        (F.sum("actual") / history_months).alias("baseline"),
        F.sum(weighted_count).alias("level"),
        (4 * F.sum(weight * weighted_count)).alias("noise"),
        *coefficients,
    )


def _damped_seasonal_term(per_year: int) -> Column:
    """Return one Fourier term, damped by the fraction of its power attributable to Poisson noise."""
    cos_coef = col(f"cos_{per_year}")
    sin_coef = col(f"sin_{per_year}")
    damping_factor = 1 - col("noise") / greatest(
        cos_coef * cos_coef + sin_coef * sin_coef, "noise"
    )
    return damping_factor * (
        cos_coef * cos(_fourier_angle(per_year))
        + sin_coef * sin(_fourier_angle(per_year))
    )
