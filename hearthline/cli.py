"""Housing-market analytics on Apache Spark."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthline.errors import InputError
from hearthline.operators.quality import Region
from hearthline.plans.extraction import backfill_extracts, extract_month
from hearthline.plans.market_analysis import AnalysisSettings, run_market_analysis
from hearthline.queries.catalog import get_all_queries
from hearthline.schemas import RECORD_KINDS
from hearthline.session import build_session
from hearthline.sources.feed import read_feed_pages

_KINDS = {kind.name: kind for kind in RECORD_KINDS}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code: 0 on success, 1 on invalid input."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:34} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    try:
        arguments.run(spark or build_session(arguments.master), arguments)
    except InputError as error:
        print(f"hearthline: {error}", file=sys.stderr)
        return 1
    return 0


def _run_extract(spark: SparkSession, arguments: argparse.Namespace) -> None:
    pages = _read_pages(spark, arguments)
    kind = _KINDS[arguments.kind]
    result = extract_month(
        pages, kind, arguments.month, arguments.output, arguments.strict
    )
    print(f"{result.report['records_exported']} records exported")


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    totals_df = backfill_extracts(
        _read_pages(spark, arguments), arguments.output, arguments.run_id
    )
    totals_df.orderBy("kind", "extract_month").show(arguments.show, truncate=False)


def _run_analyze(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = AnalysisSettings(
        sold_pattern=arguments.sold_pattern,
        listing_pattern=arguments.listing_pattern,
        region=(
            Region(*arguments.region) if arguments.region else AnalysisSettings.region
        ),
        coast=tuple(map(tuple, arguments.coast or AnalysisSettings.coast)),
        neighborhoods=arguments.neighborhoods,
        strict_dates=arguments.strict,
    )
    run_market_analysis(spark, arguments.input, arguments.output, settings).show(
        truncate=False
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = get_all_queries()[arguments.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": arguments.output} if accepts_output_dir else {}
    result_df = query(spark, arguments.data, **options)
    if arguments.output:
        result_df.write.mode("overwrite").parquet(
            f"{arguments.output}/results/{arguments.name}"
        )
    else:
        result_df.show(arguments.show, truncate=False)


def _read_pages(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.json:
        return read_feed_pages(spark, arguments.pages)
    return spark.read.parquet(arguments.pages)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument("pages", help="Parquet table of stored feed pages")
    feed.add_argument("output", help="extract folder")
    feed.add_argument(
        "--json", action="store_true", help="pages is a folder of JSON files instead"
    )

    extract = commands.add_parser(
        "extract", parents=[feed], help="extract one month from the feed"
    )
    extract.add_argument("--kind", choices=_KINDS, required=True)
    extract.add_argument("--month", required=True, metavar="YYYY-MM")
    extract.add_argument(
        "--strict", action="store_true", help="fail if a page is unreadable"
    )
    extract.set_defaults(run=_run_extract)

    backfill = commands.add_parser(
        "backfill", parents=[feed], help="extract every month from the feed"
    )
    backfill.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )
    backfill.set_defaults(run=_run_backfill)

    analyze = commands.add_parser("analyze", help="run the whole market analysis")
    analyze.add_argument("input", help="folder of CSV extracts and mortgage_rates.csv")
    analyze.add_argument("output", help="folder for the stage tables")
    analyze.add_argument(
        "--sold-pattern", default=AnalysisSettings.sold_pattern, metavar="GLOB"
    )
    analyze.add_argument(
        "--listing-pattern", default=AnalysisSettings.listing_pattern, metavar="GLOB"
    )
    analyze.add_argument(
        "--region",
        type=float,
        nargs=4,
        metavar=("SOUTH", "NORTH", "WEST", "EAST"),
        help="where valid coordinates lie",
    )
    analyze.add_argument(
        "--coast",
        action="append",
        type=float,
        nargs=2,
        metavar=("LATITUDE", "LONGITUDE"),
        help="a point on the coast; repeat it for more",
    )
    analyze.add_argument(
        "--neighborhoods", type=int, default=AnalysisSettings.neighborhoods
    )
    analyze.add_argument(
        "--strict", action="store_true", help="fail on a date that is unreadable"
    )
    analyze.set_defaults(run=_run_analyze)

    query = commands.add_parser(
        "query", help="run a named query on a folder of Parquet tables"
    )
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("data", help="folder of Parquet tables")
    query.add_argument(
        "--output", help="store the result and any tables here instead of printing"
    )
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the named queries")
    return parser
