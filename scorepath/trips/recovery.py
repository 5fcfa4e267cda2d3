"""Recover the trips that are dropped from the graph because a station id is missing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, when

from scorepath.operators.joins import lookup_join
from scorepath.operators.spatial import find_nearest_within_radius
from scorepath.plans.lineage import materialize
from scorepath.trips.geography import TRIP_COORDINATE_PARSERS
from scorepath.trips.model import (
    COORDINATES,
    has_both_stations,
    build_station_vertices,
    trip_end,
)

_ENDPOINT_PREFIXES = {"src": "start", "dst": "end"}


def recover_dropped_trips(trips: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """Deduplicate dropped trips and impute each missing id from the nearest station within ``radius_km``, if any.

    ``src_km`` and ``dst_km`` are the distances from the recorded coordinates to the imputed stations. ``recovered``
    indicates whether the trip now has both a ``src`` and a ``dst``.
    """
    columns = [
        "ride_id",
        "start_station_id",
        "end_station_id",
        *TRIP_COORDINATE_PARSERS,
    ]
    dropped = (
        trips.filter(~has_both_stations())
        .select(*columns, "start_station_name", "end_station_name")
        .distinct()
    )
    parsed = materialize(
        dropped.withColumns(
            {name: parse(name) for name, parse in TRIP_COORDINATE_PARSERS.items()}
        )
    )
    unmatched = parsed.select(
        inline(array(*map(trip_end, _ENDPOINT_PREFIXES.values())))
    ).filter(col("id").isNull())
    nearest = materialize(
        find_nearest_within_radius(
            unmatched.select(*COORDINATES), build_station_vertices(trips), radius_km
        )
    )

    imputed = parsed
    for id_col, prefix in _ENDPOINT_PREFIXES.items():
        join_keys = [f"{prefix}_lat", f"{prefix}_lng"]
        imputed = lookup_join(
            imputed,
            nearest.toDF(*join_keys, id_col, f"{id_col}_km"),
            join_keys,
            "left",
            keys_like=parsed,
        )
        original_id = col(f"{prefix}_station_id")
        distance = when(original_id.isNull(), col(f"{id_col}_km"))
        imputed = imputed.withColumns(
            {id_col: coalesce(original_id, id_col), f"{id_col}_km": distance}
        )
    is_recovered = col("src").isNotNull() & col("dst").isNotNull()
    return imputed.select(
        "ride_id", "src", "dst", "src_km", "dst_km", is_recovered.alias("recovered")
    )
