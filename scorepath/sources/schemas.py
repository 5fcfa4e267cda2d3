"""Explicit schemas for all inputs, so that reads skip the schema inference pass."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    fields = {**dict.fromkeys(string_columns, _TEXT), **typed_columns}
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MOVIES_SCHEMA = _build_schema(movie_id=_LONG, title=_TEXT, genres=_TEXT)
USERS_SCHEMA = _build_schema(
    user_id=_LONG, gender=_TEXT, age=_INT, occupation=_INT, zip_code=_TEXT
)
RATINGS_SCHEMA = _build_schema(
    user_id=_LONG, movie_id=_LONG, rating=_INT, rated_at=_LONG
)

TRIPS_SCHEMA = _build_schema(
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

MATCH_STATS_SCHEMA = _build_schema(
    "match_date",
    "game_size",
    "match_id",
    "match_mode",
    "team_size",
    "player_assists",
    "player_knockdowns",
    "player_dist_ride",
    "player_dist_walk",
    "player_dmg",
    "player_kills",
    "player_name",
    "player_survive_time",
    "team_id",
    "team_placement",
)

REVIEW_SCHEMA = _build_schema(
    "funny", "posted", "last_edited", "item_id", "helpful", "recommend", "review"
)
REVIEW_RECORD_SCHEMA = _build_schema(
    "user_id", "user_url", reviews=ArrayType(REVIEW_SCHEMA)
)

TABLE_SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "movie_users": USERS_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "rating_file_lines": _build_schema(line_id=_LONG, file_name=_TEXT, line=_TEXT),
    "trips": TRIPS_SCHEMA,
    "match_stats": MATCH_STATS_SCHEMA,
    "review_lines": _build_schema(line_id=_LONG, line=_TEXT),
    "social_nodes": _build_schema("id"),
    "social_edges": _build_schema("src", "dst", "relationship"),
    "transport_nodes": _build_schema(
        "id", latitude=_DOUBLE, longitude=_DOUBLE, population=_INT
    ),
    "transport_edges": _build_schema("src", "dst", "relationship", cost=_INT),
}
