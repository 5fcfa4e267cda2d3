"""Run a job on raw files, or a ready-made query on a folder of Parquet tables."""

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from scorepath.functions.times import parse_bound
from scorepath.matches import questions as match_questions
from scorepath.matches.jobs import build_kill_report, player_stats_from_csv
from scorepath.networks.files import load_network_files
from scorepath.plans.lineage import temporary_scratch
from scorepath.ratings import questions as rating_questions
from scorepath.ratings.files import (
    MOVIES_FILE,
    RATINGS_FILE,
    load_rating_files,
    read_rating_files,
)
from scorepath.ratings.report import build_report_from_files
from scorepath.ratings.requests import (
    handle_genre_requests,
    handle_recommendation_requests,
)
from scorepath.ratings.store import RatingStore
from scorepath.reviews.jobs import (
    export_files_to_csv,
    repair_files,
    write_flattened_reviews,
)
from scorepath.session import create_session
from scorepath.sources.delimited import read_csv
from scorepath.sources.text import read_lines, read_numbered_lines
from scorepath.trips import questions as trip_questions
from scorepath.trips.jobs import (
    build_graph_from_csv,
    export_station_map,
    build_graph_report,
)
from scorepath.trips.model import TripGraph

QUERY_PACKAGES = (
    "ratings",
    "trips",
    "matches",
    "reviews",
    "networks",
    "learning",
    "streaming",
)

Arguments = argparse.Namespace


def _time_bound(text: str) -> str:
    try:
        parse_bound(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None
    return text


_ARGUMENTS = {
    "input": {"help": "the file or folder to read"},
    "output": {"help": "the folder to write; existing results are never replaced"},
    "graph": {"help": "a folder that build-graph wrote"},
    "store": {
        "help": "a folder that load-ratings or a merge wrote; a merge creates it if need be"
    },
    "trips": {"help": "header CSV files, or a folder that build-graph wrote"},
    "rating_question": {"choices": rating_questions.QUERY_NAMES},
    "trip_question": {"choices": trip_questions.QUESTIONS},
    "match_question": {"choices": list(match_questions.QUERIES)},
    "--k": {"type": int, "default": 10, "help": "how many rows a ranking has"},
    "--kept-rows": {
        "action": "store_true",
        "help": "for the question active, deliver the rows themselves",
    },
    "requests": {"nargs": "+", "help": "one or more requests, as typed"},
    "--genre": {},
    "--user": {"type": int},
    "--station": {},
    "--start": {
        "type": _time_bound,
        "help": "like 05-12-2021 or '2021-12-05 08:00:00'",
    },
    "--end": {"type": _time_bound, "help": "a date means the start of that day"},
    "--encoding": {
        "default": "UTF-8",
        "type": str.upper,
        "choices": ["UTF-8", "ISO-8859-1"],
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted cells may hold line breaks",
    },
    "--labelled": {
        "action": "store_true",
        "help": "every line starts with its id and a tab",
    },
}


def ratings_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the best and worst movies, top genres and a user's recommendations from the three rating files."""
    return build_report_from_files(
        spark, args.input, args.genre, args.user, encoding=args.encoding
    )


def rank_genre(spark: SparkSession, args: Arguments) -> DataFrame:
    """List a genre's best and worst movies, or the available genres, from the three rating files."""
    return handle_genre_requests(
        read_rating_files(spark, args.input, args.encoding), args.requests
    )


def recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recommend movies for a user id from the three rating files."""
    return handle_recommendation_requests(
        read_rating_files(spark, args.input, args.encoding), args.requests
    )


def load_ratings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the three rating files into typed tables and count lines by file and status."""
    loaded = load_rating_files(
        spark, args.input, args.output, encoding=args.encoding, labelled=args.labelled
    )
    return loaded.outcomes().groupBy("file_name", "status").count()


def merge_delivery(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a directory of rating files into a store and count all lines quarantined so far."""
    store = RatingStore(spark, args.store)
    store.merge(args.input, encoding=args.encoding, labelled=args.labelled)
    return store.quarantine.read().groupBy("file_name", "status").count()


def merge_ratings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a ratings file into a store's current ratings."""
    merged = RatingStore(spark, args.store).merge_file(
        args.input, RATINGS_FILE, encoding=args.encoding
    )
    return merged.groupBy("action").count()


def merge_movies(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a movies file into a store's catalogue."""
    merged = RatingStore(spark, args.store).merge_file(
        args.input, MOVIES_FILE, encoding=args.encoding
    )
    return merged.groupBy("action").count()


def ask_ratings(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ratings query against a store."""
    tables = RatingStore(spark, args.store).tables()
    return rating_questions.answer(
        tables, args.rating_question, genre=args.genre, user_id=args.user, k=args.k
    )


def ask_trips(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a graph query on trip CSV files or a stored graph, optionally filtered to a time range."""
    query_args = args.trip_question, args.station, args.start, args.end
    return trip_questions.answer_question(
        spark, args.trips, *query_args, k=args.k, multiline=args.multiline
    )


def ask_matches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a query on match CSV files."""
    options = {"kept_rows": args.kept_rows, "multiline": args.multiline}
    return match_questions.run_match_query(
        spark, args.input, args.match_question, **options
    )


def load_networks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate and store the node and edge CSV files of both networks, and count their rows by status."""
    loaded = load_network_files(
        spark, args.input, args.output, multiline=args.multiline
    )
    return loaded.outcomes().groupBy("source", "status").count()


def build_graph(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build and save a graph of stations and trips from CSV files."""
    return build_graph_from_csv(
        spark, args.input, args.output, multiline=args.multiline
    )


def report_graph(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the graph size for a time range, the busiest stations and a station's nearest neighbours."""
    return build_graph_report(
        TripGraph.read(spark, args.graph), args.station, args.start, args.end
    )


def export_map(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the station map's lines for all trips and for a time range."""
    return export_station_map(
        TripGraph.read(spark, args.graph), args.start, args.end, args.output
    )


def player_stats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute and save each player's games, kills and score from match CSV files."""
    return player_stats_from_csv(
        spark, args.input, args.output, multiline=args.multiline
    )


def top_players(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank players by mean kills and save all (name, kills) pairs from match CSV files."""
    return build_kill_report(
        read_csv(spark, args.input, multiline=args.multiline), args.output
    )


def repair_reviews(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert raw review lines to JSON Lines."""
    repair_files(spark, args.input, args.output, labelled=args.labelled)
    return read_lines(spark, args.output)


def export_reviews(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert review lines to CSV and count the valid and invalid lines."""
    return (
        export_files_to_csv(spark, args.input, args.output, labelled=args.labelled)
        .groupBy("good")
        .count()
    )


def flatten_reviews(spark: SparkSession, args: Arguments) -> DataFrame:
    """Flatten review lines and write a table with one row per review."""
    return write_flattened_reviews(
        read_numbered_lines(spark, args.input, labelled=args.labelled), args.output
    )


_JOBS = {
    ratings_report: ["input", "--genre", "--user", "--encoding"],
    rank_genre: ["input", "requests", "--encoding"],
    recommend: ["input", "requests", "--encoding"],
    load_ratings: ["input", "output", "--encoding", "--labelled"],
    merge_delivery: ["input", "store", "--encoding", "--labelled"],
    merge_ratings: ["input", "store", "--encoding"],
    merge_movies: ["input", "store", "--encoding"],
    ask_ratings: ["store", "rating_question", "--genre", "--user", "--k"],
    ask_trips: [
        "trips",
        "trip_question",
        "--station",
        "--start",
        "--end",
        "--k",
        "--multiline",
    ],
    ask_matches: ["input", "match_question", "--kept-rows", "--multiline"],
    load_networks: ["input", "output", "--multiline"],
    build_graph: ["input", "output", "--multiline"],
    report_graph: ["graph", "--station", "--start", "--end"],
    export_map: ["graph", "output", "--start", "--end"],
    player_stats: ["input", "output", "--multiline"],
    top_players: ["input", "output", "--multiline"],
    repair_reviews: ["input", "output", "--labelled"],
    export_reviews: ["input", "output", "--labelled"],
    flatten_reviews: ["input", "output", "--labelled"],
}
_REQUIRED_OPTIONS = {
    ratings_report: ["--genre", "--user"],
    report_graph: ["--station", "--start", "--end"],
    export_map: ["--start", "--end"],
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"scorepath.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and, under ``query``, one per query with its parameters as options."""
    parser = argparse.ArgumentParser(prog="scorepath", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, arg_names in _JOBS.items():
        command = _add_command(subparsers, job)
        for name in arg_names:
            command.add_argument(
                name, **_ARGUMENTS[name]
            ).required |= name in _REQUIRED_OPTIONS.get(job, [])
        command.set_defaults(run=job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of Parquet tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for function in discover_queries().values():
        _add_query_arguments(_add_command(query_subparsers, function), function)
    return parser


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a parsed command and print or save its result."""
    with temporary_scratch(spark):
        result = args.run(spark, args)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=80)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Exit with a short error message if an input is missing or the output already exists."""
    parser = build_parser()
    args = parser.parse_args(argv)
    with create_session() as spark:
        try:
            run(spark, args)
        except (AnalysisException, ValueError) as error:
            parser.exit(1, f"{parser.prog}: {str(error).splitlines()[0]}\n")


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    summary = function.__doc__
    command = subparsers.add_parser(
        function.__name__.replace("_", "-"), help=summary, description=summary
    )
    command.add_argument(
        "--show",
        type=int,
        default=60,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    command.add_argument(
        "--save", metavar="PATH", help="write the whole result as Parquet instead"
    )
    return command


def _add_query_arguments(
    command: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    command.add_argument(
        "data_dir", help="the folder that holds the tables as NAME.parquet"
    )
    params = list(inspect.signature(function).parameters.values())[2:]
    for param in params:
        default = param.default
        kwargs = (
            {"nargs": "+"}
            if isinstance(default, tuple)
            else {"type": str if default is None else type(default)}
        )
        command.add_argument(
            f"--{param.name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )

    def run_query(spark: SparkSession, args: Arguments) -> DataFrame:
        return function(
            spark,
            args.data_dir,
            **{param.name: getattr(args, param.name) for param in params},
        )

    command.set_defaults(run=run_query)
