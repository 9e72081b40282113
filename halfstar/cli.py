"""Analytics and rating prediction for large tables of movie ratings."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from halfstar.models.effects import EffectsModel
from halfstar.operators.features import ROUNDING_FUNCTIONS
from halfstar.operators.quality import validate_movie_lines
from halfstar.plans import ingest, maintenance
from halfstar.plans.analysis import Analysis, Settings
from halfstar.plans.onboarding import Onboarding
from halfstar.plans.promotion import CATALOGUE_TABLE
from halfstar.queries.catalog import QUERIES
from halfstar.session import get_session
from halfstar.sources.delimited import (
    read_lines,
    read_numbered_lines,
    read_rating_files,
    stream_lines,
)
from halfstar.sources.versioned import VersionedFolder, write_versioned_table
from halfstar.streaming.jobs import RatingIngest

MAX_DISPLAY_ROWS = 50
FORMATS = ("parquet", "orc", "csv", "json")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    try:
        options.run(options)
    except FileNotFoundError as error:
        print(f"halfstar: {error}", file=sys.stderr)
        return 1
    return 0


def analyze(options: argparse.Namespace) -> None:
    """Run or resume the whole study, from delivered files to report, model and holdout error."""
    settings = Settings(
        seed=options.seed,
        holdout_rounding=options.holdout_rounding,
        refit_mean=options.refit_mean,
    )
    analysis = Analysis(
        get_session(), options.ratings, options.movies, options.output, settings
    )
    evaluation = analysis.run()
    _show(analysis.leaderboard.table("leaderboard").orderBy("step"))
    _show(evaluation.table("error"))


def check(options: argparse.Namespace) -> None:
    """Check delivered files line by line, and store what is accepted and what is wrong."""
    spark = get_session()
    lines = read_numbered_lines(spark, options.ratings)
    verdicts = ingest.quarantine_invalid_rating_lines(
        lines, f"{options.output}/ratings"
    )
    _show(verdicts.groupBy("verdict").sum("n_lines").toDF("verdict", "n_lines"))
    problems = validate_movie_lines(read_numbered_lines(spark, options.movies))
    _show(
        write_versioned_table(problems, f"{options.output}/movies", "problems")
        .groupBy("problem")
        .count()
    )


def merge_ratings(options: argparse.Namespace) -> None:
    """Merge delivered rating files into a stored table of current ratings."""
    spark = get_session()
    if options.start_from:
        maintenance.init_current_ratings(
            spark.read.parquet(options.start_from), options.table
        )
    merged = maintenance.upsert_ratings(
        read_lines(spark, options.ratings), options.table
    )
    _show(merged.groupBy("action").count())


def merge_movies(options: argparse.Namespace) -> None:
    """Merge delivered catalogue files into a stored catalogue."""
    spark = get_session()
    if options.start_from:
        maintenance.init_catalogue(
            spark.read.parquet(options.start_from), options.table
        )
    merged = maintenance.upsert_movies(
        read_numbered_lines(spark, options.movies), options.table
    )
    _show(merged.groupBy("action").count())


def watch(options: argparse.Namespace) -> None:
    """Append the rating files that arrive in a folder to a table, quarantining unreadable lines."""
    spark = get_session()
    job = RatingIngest(spark, options.output)
    job.start(stream_lines(spark, options.ratings), options.every).awaitTermination()


def predict(options: argparse.Namespace) -> None:
    """Score a Parquet table of user_id, movie_id and ts with a stored model."""
    spark = get_session()
    stored = VersionedFolder(spark, options.model).current()
    if not options.catalogue and CATALOGUE_TABLE not in stored.schemas:
        raise FileNotFoundError(
            f"{options.model} has no catalogue of its own; give --catalogue"
        )
    movies = (
        spark.read.parquet(options.catalogue)
        if options.catalogue
        else stored.table(CATALOGUE_TABLE)
    )
    model = EffectsModel.read_from(stored)
    score = model.predict_with_fallback if options.fallback else model.predict
    scored = score(spark.read.parquet(options.pairs), movies)
    _show(write_versioned_table(scored, options.output, "predictions"))


def onboard(options: argparse.Namespace) -> None:
    """Learn the new users in delivered rating files from a stored factor model, and store them."""
    spark = get_session()
    onboarding = Onboarding(spark, options.model, options.output)
    onboarding.add(read_rating_files(spark, options.ratings))
    _show(
        onboarding.newcomers().selectExpr("count(*) AS n_users", "sum(n) AS n_ratings")
    )


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    function = QUERIES[options.name]
    stores = "output" in inspect.signature(function).parameters
    result = function(
        get_session(), options.data, *([options.output] if stores else [])
    )
    if options.save:
        result.write.format(options.format).option("header", True).save(options.save)
    else:
        _show(result)


def list_queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    width = max(map(len, QUERIES))
    for name, function in QUERIES.items():
        print(f"{name:{width}}  {function.__doc__}")


_PATH_HELP = {
    "ratings": "delivered rating files: a file, a folder or a pattern",
    "movies": "delivered catalogue files: a file, a folder or a pattern",
    "output": "the folder for what the job stores",
    "table": "the folder of the stored table",
    "model": "the folder of a stored model",
    "pairs": "the Parquet table to score",
    "data": "the folder with ratings.parquet, movies.parquet and the other tables",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        return added

    study = command(analyze, "ratings", "movies", "output")
    study.add_argument(
        "--seed", type=int, default=Settings.seed, help="the seed of both splits"
    )
    study.add_argument(
        "--holdout-rounding",
        choices=ROUNDING_FUNCTIONS,
        default=Settings.holdout_rounding,
        help="what the holdout's review dates are rounded to",
    )
    study.add_argument(
        "--refit-mean", action="store_true", help="refit the mean with the effects"
    )
    command(check, "ratings", "movies", "output")
    for run, files in ((merge_ratings, "ratings"), (merge_movies, "movies")):
        command(run, files, "table").add_argument(
            "--start-from",
            help="a Parquet table to start the stored table from, if it is new",
        )
    command(watch, "ratings", "output").add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, stop once caught up",
    )
    scoring = command(predict, "model", "pairs", "output")
    scoring.add_argument(
        "--catalogue", help="a Parquet table of movies; a live model has its own"
    )
    scoring.add_argument(
        "--fallback",
        action="store_true",
        help="also predict for unseen users and movies",
    )
    command(onboard, "model", "ratings", "output")
    ready_made = command(query, "data")
    ready_made.add_argument(
        "name", choices=QUERIES, metavar="name", help="see list-queries"
    )
    ready_made.add_argument("--output", help=_PATH_HELP["output"])
    ready_made.add_argument(
        "--save", help="a new folder for the result, instead of showing it"
    )
    ready_made.add_argument("--format", choices=FORMATS, default=FORMATS[0])
    command(list_queries)
    return parser


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)
