"""Request handlers that trim and validate raw user input before running ranking queries."""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, explode, lit

from scorepath.operators.ranking import top_k
from scorepath.plans.lineage import materialize
from scorepath.ratings.catalogue import count_movies_by_genre
from scorepath.ratings.model import RatingTables, genre_list
from scorepath.ratings.rankings import (
    SCORE_COLUMNS,
    top_and_bottom_k,
    explode_by_genre,
    with_scores,
)
from scorepath.ratings.recommendations import (
    get_first_movies_above_threshold,
    compute_user_means,
)

_RECOMMENDATION_TYPES = {"mean_rating": "double", "movie_id": "long", "title": "string"}


def handle_genre_requests(
    tables: RatingTables, raw_requests: Iterable[str], k: int = 10
) -> DataFrame:
    """Return each requested genre's ``best`` and ``worst`` movies, or the ``available`` genres if it is unknown."""
    requests = _deduplicate_requests(raw_requests)
    genres = count_movies_by_genre(tables.movies).select("genre")
    known_genres = [
        row.genre for row in genres.filter(col("genre").isin(requests)).collect()
    ]

    filtered_tables = tables.of_movies(
        arrays_overlap(genre_list(), lit(known_genres).cast("array<string>"))
    )
    genre_scores = explode_by_genre(with_scores(filtered_tables.movie_totals())).filter(
        col("genre").isin(known_genres)
    )
    responses = top_and_bottom_k(genre_scores, k, ["genre"]).select(
        col("genre").alias("request"),
        col("side").alias("answer"),
        "position",
        "genre",
        *SCORE_COLUMNS,
    )
    if unknown_genres := [
        request for request in requests if request not in known_genres
    ]:
        available_genres = top_k(genres, ["genre"], None).select(
            explode(lit(unknown_genres)).alias("request"),
            lit("available").alias("answer"),
            "position",
            "genre",
        )
        responses = responses.unionByName(available_genres, allowMissingColumns=True)
    return responses


def handle_recommendation_requests(
    tables: RatingTables, raw_requests: Iterable[str], k: int = 10
) -> DataFrame:
    """Return the first ``k`` threshold recommendations for each requested user ID, with status ``ok``.

    A request that cannot be served yields one row at position 0 with status ``unknown_user`` or ``no_ratings``.
    """
    user_ids = {
        request: _parse_user_id(request)
        for request in _deduplicate_requests(raw_requests)
    }
    filtered_tables = tables.of_users(
        *(user_id for user_id in user_ids.values() if user_id is not None)
    )
    user_means = dict(compute_user_means(filtered_tables).collect())
    totals = tables.movie_totals()
    if len(user_means) > 1:
        totals = materialize(totals.select("movie_id", "title", "best_rating"))

    def build_response(request: str, user_id: int | None) -> DataFrame:
        mean = user_means.get(user_id)
        if mean is not None:
            status = "ok"
            df = get_first_movies_above_threshold(totals, mean, k).withColumn(
                "mean_rating", lit(mean)
            )
        else:
            status = "no_ratings" if user_id in user_means else "unknown_user"
            null_columns = {
                name: lit(None).cast(data_type)
                for name, data_type in _RECOMMENDATION_TYPES.items()
            }
            df = totals.sparkSession.range(1, numPartitions=1).withColumns(
                {"position": lit(0), **null_columns}
            )
        response = df.withColumns({"request": lit(request), "status": lit(status)})
        return response.select("request", "position", "status", *_RECOMMENDATION_TYPES)

    return reduce(
        DataFrame.unionByName,
        (build_response(*request) for request in user_ids.items()),
    )


def _deduplicate_requests(raw_requests: Iterable[str]) -> list[str]:
    requests = list(
        dict.fromkeys(
            text.strip()
            for text in (
                [raw_requests] if isinstance(raw_requests, str) else raw_requests
            )
        )
    )
    if not requests:
        raise ValueError("At least one request is needed.")
    return requests


def _parse_user_id(request: str) -> int | None:
    if re.fullmatch(r"[+-]?[0-9]{1,64}", request) and -(2**63) <= int(request) < 2**63:
        return int(request)
    return None
