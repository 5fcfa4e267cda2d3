"""A directory-backed store of movies, users and ratings, shared by loads, merges and queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from scorepath.operators.joins import HotKeyProfile
from scorepath.plans.lineage import materialize
from scorepath.plans.tasks import limit_task_size
from scorepath.ratings.files import (
    RATINGS_FILE,
    LoadedFiles,
    list_input_files,
    read_input_lines,
)
from scorepath.ratings.merging import (
    MovieDimension,
    CurrentRatings,
    Quarantine,
    UserDimension,
)
from scorepath.ratings.model import RatingTables
from scorepath.sources import filesystem


@dataclass(frozen=True, kw_only=True)
class _StoredTables(RatingTables):
    """Store-backed tables that minimize ratings scans, because each scan merges all batches on read.

    ``keys_like`` is a cheaper table with the same hot keys. Subsets of movies or users compute their own totals.
    """

    keys_like: DataFrame
    share_totals: bool

    @cached_property
    def profile(self) -> HotKeyProfile:
        return HotKeyProfile(self.keys_like, "movie_id", "user_id")

    def movie_totals(self, user_id: int | None = None) -> DataFrame:
        return (
            self._shared_totals
            if self.share_totals and user_id is None
            else super().movie_totals(user_id)
        )

    @cached_property
    def _shared_totals(self) -> DataFrame:
        with limit_task_size(self.ratings):
            return materialize(super().movie_totals())


class RatingStore:
    """Manage the current movies, users and ratings in ``folder``, plus a ``quarantine`` of all rejected lines.

    A store starts empty, or is seeded by :meth:`initialize` or from the ``load_rating_files`` output in ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.quarantine = Quarantine(spark, folder)
        self._targets = {
            target.file_name: target(spark, folder)
            for target in (MovieDimension, UserDimension, CurrentRatings)
        }

    def initialize(self, tables: RatingTables) -> None:
        """Seed any missing tables, with one row per movie, user and (user, movie) pair respectively."""
        for target, df in zip(
            self._targets.values(), (tables.movies, tables.users, tables.ratings)
        ):
            target.initialize(df)

    def merge(
        self, input_dir: str, *, encoding: str = "UTF-8", labelled: bool = False
    ) -> None:
        """Upsert the movie, user and rating files found in ``input_dir``, and quarantine lines from any other file.

        Each file's merge is atomic and idempotent, so an interrupted run can be completed by rerunning it.
        """
        self._adopt_loaded_tables()
        for file_name in list_input_files(self._spark, input_dir):
            lines = read_input_lines(
                self._spark,
                f"{input_dir}/{file_name}",
                encoding=encoding,
                labelled=labelled,
            )
            if file_name in self._targets:
                self._targets[file_name].take(lines)
            else:
                self.quarantine.sift(lines, file_name)

    def merge_file(
        self, path: str, file_name: str, *, encoding: str = "UTF-8"
    ) -> DataFrame:
        """Upsert one file as if it were named ``file_name``; return the target table with each row's merge action."""
        self._adopt_loaded_tables()
        return self._targets[file_name].merge(
            read_input_lines(self._spark, path, encoding=encoding, labelled=False)
        )

    def tables(self, *, share_totals: bool = False) -> RatingTables:
        """Return the current tables. Before the first merge, loaded tables are returned without deduplication.

        With ``share_totals``, the first query materializes per-movie totals to a scratch table for later queries.
        """
        initialized = [
            target.current.has_version(0) for target in self._targets.values()
        ]
        if not all(initialized) and self._has_loaded_tables():
            loaded = LoadedFiles.read(self._spark, self._folder).tables()
            loaded_dfs = (
                df.drop("line_id")
                for df in (loaded.movies, loaded.users, loaded.ratings)
            )
            return _StoredTables(
                *loaded_dfs,
                unique_ids=False,
                keys_like=loaded.ratings,
                share_totals=share_totals,
            )
        if not any(initialized):
            raise ValueError(f"Nothing has been loaded or merged into {self._folder}.")
        current_dfs = (
            target.current.read().drop("action") for target in self._targets.values()
        )
        # Ratings are hash-bucketed on (user, movie), so any single bucket is a representative sample of the key skew.
        ratings = self._targets[RATINGS_FILE].current
        return _StoredTables(
            *current_dfs,
            keys_like=ratings.read(ratings.parts()[:1]),
            share_totals=share_totals,
        )

    def _adopt_loaded_tables(self) -> None:
        if self._has_loaded_tables():
            self.initialize(LoadedFiles.read(self._spark, self._folder).tables())

    def _has_loaded_tables(self) -> bool:
        return filesystem.exists(self._spark, f"{self._folder}/rejected")
