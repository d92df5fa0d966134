"""Command-line interface for running lake jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from reviewlake.plans import bronze, checks, enrichment, gold, silver
from reviewlake.plans.catalog import Catalog
from reviewlake.plans.first_load import run_full_load
from reviewlake.queries import get_all_queries
from reviewlake.runtime import log
from reviewlake.schemas import INPUT_SCHEMAS
from reviewlake.search import responses
from reviewlake.search.index import WordIndex
from reviewlake.search.meaning import MeaningIndex
from reviewlake.search.requests import InvalidRequest, parse_request, parse_requests
from reviewlake.search.scoring import IndexMissing
from reviewlake.search.stored import StoredIndex
from reviewlake.semantic.model import REVIEW_MODEL, UnknownFieldError
from reviewlake.semantic.requests import Request, execute_request
from reviewlake.session import build_session
from reviewlake.sources.lake import Lake
from reviewlake.streaming.loads import LoadChain

SALT_ENV_VAR = "REVIEWLAKE_KEY_SALT"

_GOLD_RULES_BY_NAME = {"initial": gold.INITIAL_RULES, "refresh": gold.REFRESH_RULES}


def _show(df: DataFrame, num_rows: int = 50) -> None:
    df.show(num_rows, truncate=60)


def _build_enricher(lake: Lake, lexicon_path: str) -> enrichment.Enricher:
    return enrichment.Enricher(
        enrichment.lexicon_sentiment(lake.spark.read.parquet(lexicon_path))
    )


def _build_load_options(lake: Lake, args: argparse.Namespace) -> bronze.LoadOptions:
    return bronze.LoadOptions(
        args.on_error, enrich=args.lexicon and _build_enricher(lake, args.lexicon)
    )


def _get_salt() -> str:
    return os.environ.get(SALT_ENV_VAR, "")


def _get_search_indexes(
    lake: Lake, args: argparse.Namespace
) -> tuple[StoredIndex, ...]:
    """Return the keyword index, plus the semantic index if a lexicon is given."""
    if not args.lexicon:
        return (WordIndex(lake),)
    return WordIndex(lake), MeaningIndex(lake, lake.spark.read.parquet(args.lexicon))


def _run_build(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild Bronze, Silver and Gold from a landing folder."""
    run_full_load(lake, args.landing, _build_load_options(lake, args), salt=_get_salt())


def _run_load(lake: Lake, args: argparse.Namespace) -> None:
    """Append new files to Bronze and bring Silver up to date."""
    _show(bronze.bulk_load(lake, args.landing, _build_load_options(lake, args)))
    silver.catch_up(lake, _get_salt())


def _follow(lake: Lake, args: argparse.Namespace) -> None:
    """Stream new files through Bronze, Silver, Gold, the checks and any existing indexes."""
    existing_indexes = tuple(
        index for index in _get_search_indexes(lake, args) if index.exists()
    )
    options = _build_load_options(lake, args)
    rules = _GOLD_RULES_BY_NAME[args.rules]
    chain = LoadChain(
        lake, options, rules, checks.CHECKS, indexes=existing_indexes, salt=_get_salt()
    )
    chain.start(args.landing, args.every).awaitTermination()


def _run_refresh(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild the three Gold tables from Silver."""
    print(
        "Replaced", ", ".join(gold.publish_all(lake, _GOLD_RULES_BY_NAME[args.rules]))
    )


def _run_check(lake: Lake, _args: argparse.Namespace) -> int:
    """Run and log the quality checks; the exit status is 1 if any fails."""
    results_df = checks.run_checks(lake)
    _show(results_df)
    return 0 if results_df.filter(results_df.status == checks.FAIL).isEmpty() else 1


def _run_enrich(lake: Lake, args: argparse.Namespace) -> None:
    """Add a summary and a sentiment score to every Bronze row."""
    enrichment.enrich_bronze(lake, _build_enricher(lake, args.lexicon))


def _run_index(lake: Lake, args: argparse.Namespace) -> None:
    """Add unindexed Bronze loads to the search indexes."""
    for index in _get_search_indexes(lake, args):
        print(f"Indexed {len(index.catch_up(lake.bronze))} loads by {index.name}")


def _run_search(lake: Lake, args: argparse.Namespace) -> None:
    """Run a JSON search request against the keyword index."""
    request_df = lake.spark.createDataFrame(
        [(1, args.request)], INPUT_SCHEMAS["search_requests"]
    )
    parsed_df = parse_requests(request_df)
    response_df = responses.json_responses(
        request_df, parsed_df, WordIndex(lake).search(parsed_df)
    )
    print(response_df.first().response_json)


def _run_ask(lake: Lake, args: argparse.Namespace) -> None:
    """Rank dimension values by a metric from the semantic model."""
    request = Request(
        tuple(args.by),
        args.metric,
        dict(args.where),
        args.min_reviews,
        args.top,
        args.lowest_first,
    )
    _show(
        execute_request(REVIEW_MODEL, lake.star(), request).orderBy("row_no"), args.top
    )


def _publish(lake: Lake, args: argparse.Namespace) -> None:
    """Register the lake's tables, check log, semantic view and metrics in the Spark catalog."""
    Catalog(lake, args.prefix).publish()


def _run_query(lake: Lake, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of tables and save the result under exports."""
    result_df = get_all_queries()[args.name](lake.spark, args.data_dir)
    _show(lake.table("exports", args.name).replace(result_df))


def _validate_search_request(text: str) -> str:
    try:
        parse_request(text)
    except InvalidRequest as exc:
        raise argparse.ArgumentTypeError(str(exc)) from None
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reviewlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("root", help="the lake's folder")
        subparser.add_argument(
            "--catalog", metavar="PREFIX", help="keep this catalog current"
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parsers = (
        add_command("build", _run_build),
        add_command("load", _run_load),
        add_command("follow", _follow),
    )
    for command_parser in load_parsers:
        command_parser.add_argument(
            "landing", help="the folder in which CSV files arrive"
        )
        command_parser.add_argument(
            "--on-error", choices=["continue", "fail"], default="continue"
        )
        command_parser.add_argument(
            "--lexicon", help="a Parquet lexicon to enrich the new rows with"
        )
    load_parsers[-1].add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    for command_parser in (load_parsers[-1], add_command("refresh", _run_refresh)):
        command_parser.add_argument(
            "--rules", choices=_GOLD_RULES_BY_NAME, default="refresh"
        )
    add_command("check", _run_check)
    add_command("enrich", _run_enrich).add_argument("lexicon", help="a Parquet lexicon")
    add_command("index", _run_index).add_argument(
        "--lexicon", help="a lexicon to also index by meaning"
    )
    add_command("search", _run_search).add_argument(
        "request", type=_validate_search_request
    )
    ask_parser = add_command("ask", _run_ask)
    ask_parser.add_argument(
        "metric", choices=[metric.name for metric in REVIEW_MODEL.metrics]
    )
    ask_parser.add_argument("--by", nargs="+", default=[], metavar="DIMENSION")
    ask_parser.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("DIMENSION", "VALUE")
    )
    ask_parser.add_argument("--min-reviews", type=int, default=1)
    ask_parser.add_argument("--top", type=int, default=20)
    ask_parser.add_argument("--lowest-first", action="store_true")
    add_command("publish", _publish).add_argument(
        "prefix", help="the start of the database names"
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=sorted(get_all_queries()), metavar="name")
    query_parser.add_argument(
        "data_dir", help="a folder with one <table>.parquet per input table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    lake = Lake(build_session(), args.root)
    if args.run not in (_run_build, _run_load, _follow, _run_query) and lake.is_empty():
        parser.error(f"nothing has been loaded into {args.root}")
    if args.catalog:
        Catalog(lake, args.catalog).publish()
    try:
        return args.run(lake, args) or 0
    except (UnknownFieldError, IndexMissing) as exc:
        parser.error(str(exc))
