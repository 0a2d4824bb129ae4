"""Command-line interface with one subcommand per file-based job and one for running predefined queries."""

import argparse
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from screenpick.operators.scope import IdRange, Scope
from screenpick.plans import chain, erasure, export, ingest, jobs, publishing, upkeep
from screenpick.queries import all_queries
from screenpick.session import start_session
from screenpick.settings import DEFAULT_SETTINGS, FROZEN_WEIGHT_SETTINGS, DEFAULT_TOP_K
from screenpick.streaming.ingest import watch_rating_files

_log = logging.getLogger(__name__)

_USER_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    ingest.MalformedInputError,
    chain.ChangedInputError,
    erasure.UnknownStoreError,
)


def _parse_id_range(text: str) -> IdRange:
    first, _, last = text.partition(":")
    try:
        return IdRange(int(first), int(last))
    except ValueError:
        raise argparse.ArgumentTypeError(f"expected FIRST:LAST, got {text!r}") from None


def _run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a ready-made query over a folder of input tables, and write its result as Parquet."""
    all_queries()[name](spark, data_dir).write.parquet(output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="screenpick", description="Movie recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., object], *path_args: str
    ) -> argparse.ArgumentParser:
        summary = re.split(r"\.\s|\.$|, and return", job.__doc__)[0].replace("``", "")
        command_parser = subparsers.add_parser(
            name, help=summary, description=job.__doc__
        )
        command_parser.set_defaults(job=job)
        for path_arg in path_args:
            command_parser.add_argument(path_arg)
        return command_parser

    collaborative_parser = add_command(
        "collaborative", jobs.run_collaborative, "ratings_path", "output"
    )
    content_parser = add_command(
        "content", jobs.run_content, "movies_path", "ratings_path", "output"
    )
    content_parser.add_argument(
        "--computed-weights",
        dest="settings",
        action="store_const",
        const=DEFAULT_SETTINGS,
        default=FROZEN_WEIGHT_SETTINGS,
        help="weigh genres by their rarity in this catalogue, not by the frozen table",
    )
    chain_parser = add_command(
        "chain", chain.run_chain, "movies_path", "ratings_path", "output"
    )
    for subparser in (collaborative_parser, chain_parser):
        subparser.add_argument(
            "--pass-ratings",
            action="store_true",
            help="list ratings outside the scope as scores",
        )
    for scoped_parser in (collaborative_parser, content_parser, chain_parser):
        scoped_parser.add_argument(
            "--users",
            type=_parse_id_range,
            metavar="FIRST:LAST",
            help="serve only these user ids",
        )
        scoped_parser.add_argument(
            "--movies",
            type=_parse_id_range,
            metavar="FIRST:LAST",
            help="offer only these movie ids",
        )
        scoped_parser.add_argument(
            "--compress",
            action="store_true",
            help="write the score lines as gzip files",
        )
    add_command(
        "hybrid", jobs.run_hybrid, "content_path", "collaborative_path", "output"
    )
    add_command(
        "tuned-hybrid", publishing.run_tuned_hybrid, "data_dir", "tuning", "output"
    )
    add_command("export", export.export_dataset, "data_dir", "output")
    add_command("erase-users", erasure.run_erasure, "store", "users_table", "output")
    add_command("sort-scores", jobs.sort_score_files, "source", "output")
    for ingest_parser in (
        add_command("ingest-ratings", ingest.ingest_ratings, "source", "output"),
        add_command("ingest-movies", ingest.ingest_movies, "source", "output"),
        add_command(
            "ingest-scores", ingest.ingest_scores, "content", "collaborative", "output"
        ),
    ):
        ingest_parser.add_argument(
            "--strict", action="store_true", help="fail if any line is malformed"
        )
    watch_parser = add_command("watch-ratings", watch_rating_files, "inbox", "folder")
    watch_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch every so often, as "1 minute"',
    )
    add_command("merge-ratings", upkeep.merge_ratings, "ratings_table", "store")
    add_command("refresh-model", upkeep.refresh_model, "ratings_table", "model")
    add_command("publish-model", upkeep.publish_model, "model", "output")
    recommend_parser = add_command(
        "recommend", upkeep.serve_from_model, "model", "ratings_table", "output"
    )
    recommend_parser.add_argument(
        "-k",
        type=int,
        default=DEFAULT_TOP_K,
        help="the length of each list (default: %(default)s)",
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code: 0 on success, 1 on failure."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if "users" in options:
        options["scope"] = Scope(options.pop("users"), options.pop("movies"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("screenpick").setLevel(logging.INFO)
    try:
        job(start_session(), **options)
    except _USER_ERRORS as error:
        _log.error("%s", error)
        return 1
    except Exception:
        _log.exception("the job failed")
        return 1
    return 0
