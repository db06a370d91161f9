"""Run a query or a lake job.

    python -m librarium QUERY TABLE_FOLDER [--output PATH] [--show N]
    python -m librarium ingest-files LAKE --editions DATE=PATH --authors DATE=PATH --ratings PATH
    python -m librarium import-answers LAKE ANSWER_FOLDER
    python -m librarium lookup LAKE --service URL_PREFIX [--concurrency N] [--batch-size N]

A query prints its first rows, or with --output writes its result as Parquet (replacing
PATH).  The jobs write to the lake and print a report: ingest-files reads dumps as
downloaded (repeat --editions and --authors for more dates), import-answers adds answers
kept as one JSON file each to the lookup history, and lookup asks the service for every
ISBN of the lake's books that has no answer yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from . import queries
from .plans.enrich import http_fetcher_factory, run_enrichment, run_status
from .plans.pipeline import Lake, import_stored_answers, ingest_bronze
from .sources.lake_table import LakeTable
from .sources.sinks import write_table
from .sources.tables import DumpFiles


def available() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    )


def _dated(values: list[str]) -> dict[str, str]:
    return dict(v.split("=", 1) for v in values)


def ingest_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lake = Lake(args.lake)
    ingest_bronze(DumpFiles(spark, _dated(args.editions), _dated(args.authors), args.ratings), lake)
    return LakeTable(spark, lake.load_report).read().orderBy("dump", "dump_date")


def import_answers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return import_stored_answers(spark, args.answers, Lake(args.lake)).groupBy("settled").count()


def lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lake = Lake(args.lake)
    books = LakeTable(spark, lake.bronze_books).read()
    service = http_fetcher_factory(args.service)
    rows = run_enrichment(
        books, lake.lookup_history, service, args.concurrency, batch_size=args.batch_size,
        on_saved=lambda saved, batches: print(f"{saved} of {batches} batches saved", flush=True),
    )
    return run_status(rows)


def parsed(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="python -m librarium", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="QUERY or job")
    for name in available():
        query = commands.add_parser(name, help=inspect.getdoc(getattr(queries, name)))
        query.add_argument("tables", help="folder holding edition_dump, author_dump, rating_dump, lookup_responses")
        query.add_argument("--output", help="write the result here as Parquet")
        query.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    jobs = {"ingest-files": ingest_files, "import-answers": import_answers, "lookup": lookup}
    made = {name: commands.add_parser(name) for name in jobs}
    for name, job in made.items():
        job.set_defaults(job=jobs[name], show=100)
        job.add_argument("lake", help="root folder of the lake's tables")
    for dump in ("--editions", "--authors"):
        made["ingest-files"].add_argument(dump, action="append", required=True, metavar="DATE=PATH")
    made["ingest-files"].add_argument("--ratings", required=True)
    made["import-answers"].add_argument("answers", help="folder of JSON files")
    made["lookup"].add_argument("--service", required=True, help="address that an ISBN is appended to")
    made["lookup"].add_argument("--concurrency", type=int, default=16, help="lookups at once")
    made["lookup"].add_argument("--batch-size", type=int, default=20_000, help="lookups between saves")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parsed(argv)
    spark = SparkSession.builder.appName(f"librarium {args.command}").getOrCreate()
    if "job" in args:
        args.job(spark, args).show(args.show, truncate=False)
        return
    result = getattr(queries, args.command)(spark, args.tables)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
