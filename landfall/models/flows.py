"""Estimate port-to-state flows, including arrivals with an unknown destination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from landfall.domain.lookups import state_names
from landfall.operators.alternating import Effect, fit_alternating_effects


def balance_flows(
    arrivals: DataFrame, state_codes: DataFrame, iterations: int = 10
) -> DataFrame:
    """Scale the observed flows to valid states by iterative proportional fitting.

    Each iteration restores the states' observed proportions, then scales each port to its total
    arrivals. State targets need not be scaled to the ports' sum, because a factor common to all
    states cancels when the ports are scaled. Each port's window partition has at most one row per
    state.
    """
    flows = (
        arrivals.where(col("i94port").isNotNull())
        .groupBy(col("i94port").alias("port_id"), col("i94addr").alias("state_id"))
        .agg(count("*").alias("observed"))
    )
    port_targets = flows.groupBy("port_id").agg(F.sum("observed").alias("target"))
    valid_flows = flows.join(state_names(state_codes), "state_id", "semi").join(
        port_targets, "port_id"
    )

    observed = col("observed")
    state_factor = col("by_state")
    port_factor = col("by_port")
    port_total = F.sum(observed * state_factor).over(Window.partitionBy("port_id"))
    state_effect = Effect(
        "by_state", ["state_id"], F.sum(observed) / F.sum(observed * port_factor)
    )
    port_effect = Effect("by_port", ["port_id"], col("target") / port_total)
    return fit_alternating_effects(
        valid_flows, state_effect, port_effect, start=1.0, steps=iterations
    ).select(
        "port_id",
        "state_id",
        "observed",
        (observed * state_factor * port_factor).alias("estimate"),
    )
