"""Batch and streaming job-market analytics on Apache Spark."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobtide.catalog import jobs
from jobtide.plans import all_layers, cards
from jobtide.plans.batch_layer import build_batch_layer
from jobtide.plans.companies import get_top_companies_per_level
from jobtide.plans.publishing import build_feedback_messages, build_posting_messages
from jobtide.plans.results import RESULT_KEYS, get_result_table
from jobtide.plans.skills import get_top_skills_for_level
from jobtide.plans.staging import store_typed_postings
from jobtide.schemas import LOOKUP_REQUESTS_SCHEMA
from jobtide.session import build_session, get_local_settings
from jobtide.sources.datasets import read_table, get_staged_table
from jobtide.sources.deliveries import stream_lines
from jobtide.sources.feeds import (
    read_feed_stream,
    read_feedback_stream,
    publish_messages,
)
from jobtide.sources.tables import Table
from jobtide.streaming import feedback, market, monitoring, speed_layer
from jobtide.streaming.job import StreamJob
from jobtide.workspace import scratch_scope

_SOURCE_HELP = "kafka://<brokers>/<topic>, or a folder that files arrive in"

_REPORTS = {
    "location": ("locations", cards.build_location_cards),
    "city": ("cities", cards.build_city_cards),
    "year": ("years", cards.build_year_cards),
}

_PLAIN_TABLES = (
    "postings",
    "postings_rejects",
    "skills",
    "skills_rejects",
    "exploded_skills",
)

_MESSAGE_BUILDERS = {
    "postings": ("job_postings", build_posting_messages),
    "feedback": ("feedback_events", build_feedback_messages),
}

# Job name -> (job class, source types, required staged table or None).
_STREAM_JOBS = {
    "cells": (speed_layer.LiveCells, ["feed"], None),
    "rejects": (speed_layer.FeedRejects, ["feed"], None),
    "feedback-rejects": (speed_layer.FeedbackRejects, ["feed"], None),
    "ledger": (speed_layer.LiveLedger, ["feed"], None),
    "new-postings": (speed_layer.NewPostings, ["feed"], "job_postings"),
    "log": (monitoring.ReplayLog, ["feed"], None),
    "hourly-volume": (monitoring.HourlyVolume, ["feed"], None),
    "locations": (market.LiveLocationStats, ["feed"], None),
    "top-skills": (market.LiveTopSkills, ["feed"], "job_skills"),
    "deliveries": (market.DeliveryIngestion, ["csv"], "job_postings"),
    "reactions": (feedback.LatestReactions, ["feedback"], None),
    "sessions": (feedback.BrowsingSessions, ["feedback"], None),
    "trending": (feedback.TrendingPostings, ["feedback"], None),
    "early-reactions": (feedback.EarlyReactions, ["feed", "feedback"], None),
}
_SOURCE_READERS = {
    "feed": read_feed_stream,
    "feedback": read_feedback_stream,
    "csv": stream_lines,
}


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a job on the tables of a data folder."""
    result = jobs()[args.job](spark, args.data_dir)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


def _run_batch_layer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the batch layer: stage a CSV delivery and update the result tables."""
    return build_batch_layer(spark, args.input_dir, args.tables_dir)


def _merge_layers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build result tables for 'lookup' from the batch layer's and the speed layer's postings together."""
    postings = read_table(spark, args.tables_dir, "job_postings")
    live_postings = speed_layer.LivePostings(spark, args.live_dir).result()
    for name in all_layers.SERVED_REPORTS:
        all_layers.serve(postings, live_postings, name, args.output_dir)


def _run_all_layers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage a delivery, catch up with the feed and answer the location lookups of a data folder."""
    postings, requests = (
        read_table(spark, args.data_dir, name)
        for name in ("job_postings", "lookup_requests")
    )
    return all_layers.build_all_layers(
        postings,
        args.csv_dir,
        read_feed_stream(spark, args.source),
        requests,
        args.output_dir,
    )


def _export_typed_postings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the typed postings table for analysts, and print the folder of plain files that holds it."""
    print(
        store_typed_postings(
            read_table(spark, args.data_dir, "job_postings"), args.table
        ).plain_folder()
    )


def _files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folder of plain files that holds a table's current rows, or the folders that it no longer needs."""
    if args.table in RESULT_KEYS:
        table = get_result_table(spark, args.tables_dir, args.table)
    elif args.table == "live":
        table = speed_layer.LivePostings(spark, args.tables_dir).postings
    else:
        file_format = "orc" if args.table in ("postings", "skills") else "parquet"
        table = Table(spark, f"{args.tables_dir}/{args.table}", file_format=file_format)
    print(
        *(table.superseded_folders() if args.superseded else [table.plain_folder()]),
        sep="\n",
    )


def _lookup_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the report of one location, city or year from the result tables."""
    table_name, build_report = _REPORTS[args.report]
    request = spark.createDataFrame(
        [(1, args.report, args.key, datetime.datetime.now())], LOOKUP_REQUESTS_SCHEMA
    )
    return build_report(
        request, get_result_table(spark, args.tables_dir, table_name).get(args.key)
    ).drop("request_id")


def _get_top_skills(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the most requested skills of a job level from the result tables."""
    return get_top_skills_for_level(
        get_result_table(spark, args.tables_dir, "level_skills").read(),
        args.level,
        args.k,
    )


def _get_top_companies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the busiest companies of each job level from the result tables."""
    counts = get_result_table(spark, args.tables_dir, "level_companies").read()
    return get_top_companies_per_level(counts, args.k).orderBy(
        "job_level", "company_rank"
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish stored postings or feedback events as JSON messages."""
    table_name, build_messages = _MESSAGE_BUILDERS[args.kind]
    publish_messages(
        build_messages(read_table(spark, args.data_dir, table_name)), args.destination
    )


def _run_speed_layer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the speed layer: upsert live postings by link until stopped."""
    query = speed_layer.start_speed_layer(
        spark, args.source, args.interval, args.output_dir, args.start_at
    )
    if args.catch_up:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()


def _tail_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print every record of the posting feed, from the earliest, until stopped."""
    monitoring.tail(read_feed_stream(spark, args.source)).awaitTermination()


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    job_class, _, staged_table_name = _STREAM_JOBS[args.job]
    if staged_table_name is None:
        return job_class(spark, args.output_dir)
    if args.tables_dir is None:
        raise SystemExit(
            f"'{args.job}' needs the batch layer's {staged_table_name} table: pass --tables-dir."
        )
    table = get_staged_table(spark, args.tables_dir, staged_table_name)
    return job_class(
        spark,
        args.output_dir,
        table if job_class is market.DeliveryIngestion else table.read(),
    )


def _run_stream_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run one of the other streaming jobs, resuming where it last stopped."""
    source_types = _STREAM_JOBS[args.job][1]
    if len(args.sources) != len(source_types):
        raise SystemExit(
            f"'{args.job}' takes these sources: {', '.join(source_types)}."
        )
    job = _build_stream_job(spark, args)
    streams = [
        _SOURCE_READERS[source_type](spark, source)
        for source_type, source in zip(source_types, args.sources)
    ]
    if args.interval is None:
        return job.catch_up(*streams)
    job.start(*streams, interval_seconds=args.interval).awaitTermination()
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("jobtide", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with settings to suit it",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the jobs that 'run' knows.").set_defaults(
        action=None
    )

    def add_command(name: str, action: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_argument = add_command("run", _run_job)
    add_argument("job", choices=jobs(), metavar="job")
    add_argument("data_dir", help="a folder of input tables, or the output of 'batch'")
    add_argument("--output", help="a new folder for the whole result, as Parquet")

    add_argument = add_command("batch", _run_batch_layer)
    add_argument("input_dir", help="holds the CSV folders 'postings' and 'skills'")
    add_argument("tables_dir")

    add_argument = add_command("merge", _merge_layers)
    add_argument("tables_dir", help="the output of 'batch'")
    add_argument("live_dir", help="the output of 'speed'")
    add_argument("output_dir")

    add_argument = add_command("all-layers", _run_all_layers)
    add_argument("data_dir", help="holds the stored postings and the lookup requests")
    add_argument("csv_dir")
    add_argument("source", help=_SOURCE_HELP)
    add_argument("output_dir")

    add_argument = add_command("typed", _export_typed_postings)
    add_argument("data_dir")
    add_argument("table")

    add_argument = add_command("files", _files)
    add_argument(
        "tables_dir",
        help="the output of 'batch', 'merge' or 'all-layers'; for 'live', that of 'speed'",
    )
    add_argument("table", choices=[*RESULT_KEYS, *_PLAIN_TABLES, "live"])
    add_argument("--superseded", action="store_true")

    add_argument = add_command("lookup", _lookup_report)
    add_argument("tables_dir")
    add_argument("report", choices=_REPORTS)
    add_argument("key")

    add_argument = add_command("top-skills", _get_top_skills)
    add_argument("tables_dir")
    add_argument("level")
    add_argument("-k", type=int, default=5)

    add_argument = add_command("top-companies", _get_top_companies)
    add_argument("tables_dir")
    add_argument("-k", type=int, default=5)

    add_argument = add_command("publish", _publish)
    add_argument("kind", choices=_MESSAGE_BUILDERS)
    add_argument("data_dir")
    add_argument("destination", help="kafka://<brokers>/<topic>, or a folder")

    add_argument = add_command("speed", _run_speed_layer)
    add_argument("source", help=_SOURCE_HELP)
    add_argument("interval", type=float, help="seconds from one batch to the next")
    add_argument("output_dir")
    add_argument(
        "--start-at",
        choices=["latest", "earliest"],
        default="latest",
        help="where a first run enters a topic",
    )
    add_argument(
        "--catch-up",
        action="store_true",
        help="stop once everything that has arrived is stored",
    )

    add_argument = add_command("tail", _tail_feed)
    add_argument("source", help=_SOURCE_HELP)

    add_argument = add_command("stream", _run_stream_job)
    add_argument("job", choices=_STREAM_JOBS)
    add_argument("sources", nargs="+", help=_SOURCE_HELP)
    add_argument("output_dir")
    add_argument(
        "--interval",
        type=float,
        help="seconds between batches; without it, catch up and stop",
    )
    add_argument(
        "--tables-dir", help="the batch layer's tables, for the jobs that use them"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    settings = get_local_settings(args.local) if args.local else {}
    spark = build_session(
        settings=settings | dict(setting.split("=", 1) for setting in args.conf)
    )
    with scratch_scope(spark):
        result = args.action(spark, args)
        if result is not None:
            result.show(args.rows, truncate=False)
