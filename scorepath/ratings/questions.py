"""Run any of the six rating queries by name."""

from pyspark.sql import DataFrame

from scorepath.plans.lineage import materialize
from scorepath.plans.tasks import limit_task_size, fits_one_task
from scorepath.ratings.model import RatingTables, has_genre
from scorepath.ratings.rankings import (
    best_genres,
    best_movies,
    with_scores,
    worst_movies,
)
from scorepath.ratings.recommendations import (
    get_first_movies_above_threshold,
    compute_user_mean,
)

QUERY_NAMES = (
    "best_movies",
    "worst_movies",
    "best_in_genre",
    "worst_in_genre",
    "best_genres",
    "recommended",
)


def answer(
    tables: RatingTables,
    query_name: str,
    *,
    genre: str | None = None,
    user_id: int | None = None,
    k: int | None = 10,
) -> DataFrame:
    """Run a query from ``QUERY_NAMES`` and return its first ``k`` rows, or all rows if ``k`` is ``None``.

    The ``*_in_genre`` queries require ``genre``, and ``recommended`` requires ``user_id``. For large ratings tables,
    the result is materialized eagerly with a bounded task size.
    """
    if query_name not in QUERY_NAMES:
        raise ValueError(
            f"The question {query_name!r} is none of {', '.join(QUERY_NAMES)}."
        )
    if fits_one_task(tables.ratings):
        return _run_query(tables, query_name, genre, user_id, k)
    with limit_task_size(tables.ratings):
        return materialize(_run_query(tables, query_name, genre, user_id, k)).orderBy(
            "position"
        )


def _run_query(
    tables: RatingTables,
    query_name: str,
    genre: str | None,
    user_id: int | None,
    k: int | None,
) -> DataFrame:
    if query_name == "best_genres":
        return best_genres(tables.movie_totals(), k)
    if query_name == "recommended":
        if user_id is None:
            raise ValueError("Recommendations need a user id.")
        return get_first_movies_above_threshold(
            tables.movie_totals(), compute_user_mean(tables, user_id).scalar(), k
        )
    if query_name.endswith("in_genre"):
        if genre is None:
            raise ValueError(f"The question {query_name} needs a genre.")
        tables = tables.of_movies(has_genre(genre))
    rank_movies = best_movies if query_name.startswith("best") else worst_movies
    return rank_movies(with_scores(tables.title_totals()), k)
