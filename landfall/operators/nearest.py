"""As-of, geospatial and edit-distance joins. All are exact and avoid a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    last,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
)

from landfall.functions.geo import cartesian_km, great_circle_km
from landfall.operators.joins import join_lookup
from landfall.operators.reshape import union_all


def asof_join(
    df: DataFrame, history: DataFrame, by: str, at: str, since: str
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key on or before its date.

    ``at`` is the date column of ``df`` and ``since`` that of ``history``, which must have at most
    one row per key and date. Unmatched rows are kept. Only distinct lookup dates are unioned with
    each key's history, so window size is bounded by the number of dates, not of input rows.
    """
    payload = struct(*[name for name in history.columns if name != by])
    versions = history.select(by, col(since).alias(at), payload.alias("_found"))
    probes = df.select(by, at).distinct()
    is_probe = col("_found").isNull()
    window = (
        Window.partitionBy(by)
        .orderBy(at, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        union_all([versions, probes])
        .where(col(by).isNotNull() & col(at).isNotNull())
        .withColumn("_asked", is_probe)
        .withColumn("_found", last("_found", ignorenulls=True).over(window))
        .where("_asked")
        .select(by, at, "_found.*")
    )
    return df.join(matches, [by, at], "left")


def geo_distance_join(
    places: DataFrame,
    points: DataFrame,
    place_coords: Sequence[str],
    point_coords: Sequence[str],
    radius_km: float,
) -> DataFrame:
    """Return all place and point pairs at most ``radius_km`` apart, with ``distance_km``.

    ``place_coords`` and ``point_coords`` name the latitude and longitude columns. The inputs must
    not share any column names. The join uses a 3D grid whose cell size is the radius. Each point
    maps to one cell, while each place is replicated to its own cell and the 26 neighbouring ones,
    so pass the larger side as ``points``.
    """
    cell_cols = ["_x", "_y", "_z"]
    for name, coord in zip(cell_cols, cartesian_km(*map(col, point_coords))):
        points = points.withColumn(name, floor(coord / radius_km))
    for name, coord in zip(cell_cols, cartesian_km(*map(col, place_coords))):
        cell_index = floor(coord / radius_km)
        places = places.withColumn(
            name, explode(sequence(cell_index - 1, cell_index + 1))
        )
    return (
        join_lookup(points, places, cell_cols, "inner")
        .withColumn(
            "distance_km", great_circle_km(*map(col, [*place_coords, *point_coords]))
        )
        .where(col("distance_km") <= radius_km)
        .drop(*cell_cols)
    )


def edit_distance_join(
    queries: DataFrame,
    candidates: DataFrame,
    on: Sequence[str],
    query_col: str,
    candidate_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct query and candidate pairs with equal ``on`` keys, within ``max_edits`` edits.

    The Levenshtein distance is added as ``distance``. Each candidate is split into
    ``max_edits + 1`` segments. In a match, at least one segment is unedited and so occurs in the
    query near its original position (Li, Deng, Wang and Feng, Pass-Join, VLDB 2011). Only strings
    that share such a segment are compared. Pass the larger side as ``candidates``.
    """
    num_segments = max_edits + 1
    segment_ids = explode(sequence(lit(0), lit(max_edits)))
    offsets = sequence(lit(-max_edits), lit(max_edits))

    def extract_segment(text_col: str, shift: Column) -> Column:
        start = (col("_length") * col("_part") / num_segments).cast("int")
        end = (col("_length") * (col("_part") + 1) / num_segments).cast("int")
        return substr(text_col, greatest(start + shift, lit(0)) + 1, end - start)

    segment_index = (
        candidates.withColumn("_length", length(candidate_col))
        .withColumn("_part", segment_ids)
        .withColumn("_segment", extract_segment(candidate_col, lit(0)))
    )
    # Shifting a segment by n positions requires n edits before it, and any remaining length
    # difference requires edits after it.
    shift = col("_shift")
    length_diff = col("_growth")
    probes = (
        queries.withColumn("_growth", explode(offsets))
        .withColumn("_shift", explode(offsets))
        .where(F.abs(shift) + F.abs(length_diff - shift) <= max_edits)
        .withColumn("_length", length(query_col) - length_diff)
        .withColumn("_part", segment_ids)
        .withColumn("_segment", extract_segment(query_col, shift))
        .drop("_shift", "_growth")
    )
    signature_cols = ["_length", "_part", "_segment"]
    return (
        join_lookup(segment_index, probes, [*on, *signature_cols], "inner")
        .withColumn("distance", levenshtein(query_col, candidate_col))
        .where(col("distance") <= max_edits)
        .drop(*signature_cols)
        .distinct()
    )
