"""Exact geospatial neighbour searches that avoid a cross join.

Points are sorted along a Z-order curve and packed into a tree of bounding boxes with a fixed fan-out. Each query point
then traverses the boxes within its search radius, one join per level. Because boxes hold equal numbers of points rather
than equal areas, dense regions and duplicate coordinates are spread over many join keys, which avoids skew, and an
isolated point costs no more than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    conv,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from scorepath.functions.geo import to_cartesian_km, haversine_km
from scorepath.operators.joins import lookup_join
from scorepath.operators.ranking import top_k_per_group, with_position
from scorepath.plans.lineage import materialize, materialize_with_metrics
from scorepath.plans.sizing import estimate_num_partitions

DISTANCE_DECIMALS = 6
LEVEL_BITS = 5  # Fan-out of 32 points or child boxes per box
MAX_BROADCAST_ROWS = 100_000

_AXES = ("x", "y", "z")
_POSITION = ["latitude", "longitude"]
# Distances within this tolerance may tie after rounding.
_TIE_KM = 2 * 10**-DISTANCE_DECIMALS


def round_distance_km(distance: Column) -> Column:
    """Round a distance to the millimetre so that floating-point error does not break ties."""
    return F.round(distance, DISTANCE_DECIMALS)


def find_pairs_within_radius(points: DataFrame, radius_km: float) -> DataFrame:
    """Return all pairs ``id_a`` < ``id_b`` of points (``id``, ``latitude``, ``longitude``) within ``radius_km``."""
    indexed_points, count = _index_by_z_order(points.dropna(subset=_POSITION))
    candidates = _find_candidate_neighbours(
        indexed_points.withColumn("reach", lit(radius_km + _TIE_KM)),
        indexed_points,
        count,
    )
    pairs = candidates.filter(
        (col("id") < col("other_id"))
        & (round_distance_km(col("distance_km")) <= radius_km)
    )
    return pairs.select(
        col("id").alias("id_a"), col("other_id").alias("id_b"), "distance_km"
    )


def find_nearest_neighbours(points: DataFrame) -> DataFrame:
    """Return each point's ``nearest_id`` and ``distance_km``, with no distance limit.

    Ties go to the smaller id. Both columns are null for a point with no neighbour.
    """
    # Only the two smallest ids at a location can be a nearest neighbour, and all other points there share one result.
    representatives = top_k_per_group(
        points.dropna(subset=_POSITION), _POSITION, ["id"], 2
    )
    indexed_points, count = _index_by_z_order(representatives)
    candidates = _find_candidate_neighbours(
        indexed_points.join(_compute_search_radii(indexed_points), "slot"),
        indexed_points,
        count,
    )

    # The top two matches, which may include the representative itself, cover every point at its location.
    sort_key = struct(
        round_distance_km(col("distance_km")).alias("rounded"),
        "other_id",
        "distance_km",
    )
    closest = top_k_per_group(
        candidates.withColumn("match", sort_key), ["id"], ["match"], 2
    )
    location_matches = closest.groupBy(*_POSITION).agg(
        F.min("match").alias("first"), F.max("match").alias("second")
    )
    match = when(col("first.other_id") == col("id"), col("second")).otherwise(
        col("first")
    )
    return lookup_join(points, materialize(location_matches), _POSITION, "left").select(
        "id",
        match["other_id"].alias("nearest_id"),
        match["distance_km"].alias("distance_km"),
    )


def find_nearest_within_radius(
    positions: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Return ``nearest_id`` and ``distance_km`` for each distinct position that has a point within ``radius_km``."""
    indexed_points, count = _index_by_z_order(
        top_k_per_group(points.dropna(subset=_POSITION), _POSITION, ["id"], 1)
    )
    queries = (
        positions.dropna()
        .distinct()
        .withColumns(to_cartesian_km(col("latitude"), col("longitude")))
    )
    queries = queries.withColumns(
        {"id": xxhash64(*_POSITION), "reach": lit(radius_km + _TIE_KM)}
    )
    distance = round_distance_km(col("distance_km"))
    candidates = _find_candidate_neighbours(queries, indexed_points, count).filter(
        distance <= radius_km
    )
    nearest = top_k_per_group(candidates, _POSITION, [distance, "other_id"], 1)
    return nearest.select(
        *_POSITION, col("other_id").alias("nearest_id"), "distance_km"
    )


def _index_by_z_order(points: DataFrame) -> tuple[DataFrame, int]:
    """Return the points with Cartesian coordinates and a 0-based Z-order index (``slot``), plus their row count."""
    z_order = _spread_bits(col("latitude")) * 2 + _spread_bits(col("longitude"))
    numbered = with_position(
        points.select("id", *_POSITION, z_order.alias("z_order")), ["z_order", "id"]
    )
    with_slots = numbered.select("id", *_POSITION, (col("position") - 1).alias("slot"))
    indexed_points, metrics = materialize_with_metrics(
        with_slots.withColumns(to_cartesian_km(col("latitude"), col("longitude")))
    )
    return indexed_points, metrics["rows"]


def _spread_bits(degrees: Column) -> Column:
    """Quantize an angle to 30 bits and interleave them with zeros by parsing the binary digits as base 4."""
    return conv(F.bin(floor((degrees + 180) / 360 * (2**30 - 1))), 4, 10).cast("long")


def _compute_search_radii(indexed_points: DataFrame) -> DataFrame:
    """Return a Euclidean search radius for each slot that is guaranteed to contain another point."""
    adjacent_slot = explode(
        array(*(col("slot") + offset for offset in (-2, -1, 1, 2)))
    ).alias("slot")
    neighbours = indexed_points.select(adjacent_slot, *_point_as_box())
    return (
        indexed_points.join(neighbours, "slot")
        .groupBy("slot")
        .agg((F.min(_distance_to_box()) + _TIE_KM).alias("reach"))
    )


def _find_candidate_neighbours(
    queries: DataFrame, indexed_points: DataFrame, count: int
) -> DataFrame:
    """Pair each query point with every point within Euclidean distance ``reach``, including self-matches."""
    query_cols = ["id", *_POSITION, *_AXES, "reach"]
    top_level = max(0, (count - 1).bit_length() - 1) // LEVEL_BITS
    num_comparisons = count * (top_level + 1) << LEVEL_BITS
    # All queries start at the root box. Its id, 0, is derived from a column so Spark still treats it as a join key.
    candidates = queries.repartition(
        estimate_num_partitions(indexed_points.sparkSession, num_comparisons), "id"
    )
    candidates = candidates.withColumn("box", pmod(xxhash64("id"), lit(1)))
    for level in range(top_level, -1, -1):
        boxes = _build_bounding_boxes(indexed_points, level)
        frontier = candidates.select(*query_cols, col("box").alias("parent"))
        if count >> (level * LEVEL_BITS) <= MAX_BROADCAST_ROWS:
            candidates = frontier.join(broadcast(boxes), "parent")
        else:
            candidates = lookup_join(materialize(frontier), boxes, "parent")
        candidates = candidates.filter(_distance_to_box() <= col("reach"))
    distance = haversine_km(
        *map(col, [*_POSITION, "other_latitude", "other_longitude"])
    )
    return candidates.select(
        "id", *_POSITION, "other_id", distance.alias("distance_km")
    )


def _build_bounding_boxes(indexed_points: DataFrame, level: int) -> DataFrame:
    """Return the bounding boxes at ``level`` with their ``parent``. Level 0 holds the points themselves."""
    if level == 0:
        point_cols = [col(name).alias(f"other_{name}") for name in ("id", *_POSITION)]
        return indexed_points.select(
            shiftright("slot", LEVEL_BITS).alias("parent"),
            *_point_as_box(),
            *point_cols,
        )
    bounds = [F.min(axis).alias(f"low_{axis}") for axis in _AXES]
    bounds += [F.max(axis).alias(f"high_{axis}") for axis in _AXES]
    boxes = indexed_points.groupBy(
        shiftright("slot", level * LEVEL_BITS).alias("box")
    ).agg(*bounds)
    return boxes.withColumn("parent", shiftright("box", LEVEL_BITS))


def _point_as_box() -> list[Column]:
    return [
        col(axis).alias(f"{side}_{axis}") for side in ("low", "high") for axis in _AXES
    ]


def _distance_to_box() -> Column:
    gaps = [
        greatest(col(f"low_{a}") - col(a), col(a) - col(f"high_{a}"), lit(0.0))
        for a in _AXES
    ]
    return sqrt(sum(gap * gap for gap in gaps))
