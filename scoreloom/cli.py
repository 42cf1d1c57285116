"""Command-line interface: ``python -m scoreloom COMMAND``.

The exit status is 0 on success, 1 if a snapshot fails a hard check, and 2 if the command cannot
run because an input or a snapshot is missing or invalid.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from scoreloom.errors import ScoreloomError
from scoreloom.jobs import analytics, incremental
from scoreloom.jobs.catalogue import all_jobs
from scoreloom.operators.staging import AGGREGATOR_SOURCE
from scoreloom.plans import index_documents, publishing, warehouse
from scoreloom.plans.snapshots import Snapshot
from scoreloom.plans.warehouse import STAGES, BuildOptions
from scoreloom.runtime.session import start_session
from scoreloom.sinks.replacing import list_superseded_outputs
from scoreloom.sinks.tables import write_table
from scoreloom.sources.records import (
    IGNORED_SOURCES,
    SourceFilter,
    list_sources,
    read_record_files,
)
from scoreloom.sources.registry import ALIAS_TABLE, read_registry_table
from scoreloom.streaming.sources import TriggerConfig

OK, CHECK_FAILED, UNUSABLE = 0, 1, 2

_STREAMS = {
    "ingest": incremental.stream_ingest_files,
    "latest-results": incremental.stream_latest_results,
    "daily-activity": incremental.stream_daily_activity,
}


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or start_session("scoreloom")


def _source_filter(args: argparse.Namespace) -> SourceFilter:
    return SourceFilter(args.wanted, args.ignored, args.limit)


def _build(args: argparse.Namespace) -> int:
    option_names = (option.name for option in fields(BuildOptions))
    options = {name: getattr(args, name) for name in option_names if name in args}
    snapshot = warehouse.build(
        _session(), BuildOptions(**options, sources=_source_filter(args))
    )
    print(f"snapshot {snapshot.id}: finished stage {args.last_stage}")
    return OK


def _apply_aliases(args: argparse.Namespace) -> int:
    spark = _session()
    options = BuildOptions(
        args.warehouse, checkpoint_dir=args.checkpoints, snapshot_id=args.snapshot_id
    )
    aliases_df = read_registry_table(spark, args.registry, ALIAS_TABLE)
    change_counts_df = (
        warehouse.apply_aliases(spark, options, aliases_df).groupBy("change").count()
    )
    for change, count in sorted(change_counts_df.collect()):
        print(f"{change:<10}{count}")
    return OK


def _run_quality_gate(args: argparse.Namespace) -> int:
    checks = publishing.gate(Snapshot.at(_session(), args.folder)).collect()
    for check in checks:
        status = "info" if not check.is_hard else "pass" if check.passed else "FAIL"
        print(f"{status}  {check.check_name:<22}{check.observed:.4g}")
    return OK if all(check.passed for check in checks) else CHECK_FAILED


def _publish(args: argparse.Namespace) -> int:
    print(
        f"published {publishing.publish(_session(), args.warehouse, args.target).folder}"
    )
    return OK


def _load_index(args: argparse.Namespace) -> int:
    header_df, sections = index_documents.load_index(
        _session(), args.folder, args.index
    )
    header_df.show(truncate=False, vertical=True)
    for section, entries_df in sections.items():
        loaded_df = (
            write_table(entries_df, args.output, section) if args.output else entries_df
        )
        print(f"{section}: {loaded_df.count()} entries")
    return OK


def _history(args: argparse.Namespace) -> int:
    month_range = (args.first_month, args.last_month)
    history_df = analytics.backfill_score_history(
        _session(), args.input, args.output, *month_range
    )
    print(f"score_history: {history_df.count()} rows")
    return OK


def _list_superseded(args: argparse.Namespace) -> int:
    for path in list_superseded_outputs(_session(), args.folder, args.keep):
        print(path)
    return OK


def _list_sources(args: argparse.Namespace) -> int:
    sources_df = list_sources(
        read_record_files(_session(), args.input), _source_filter(args)
    )
    sources_df.orderBy("source_config").show(args.rows, truncate=False)
    return OK


def _stream(args: argparse.Namespace) -> int:
    trigger = TriggerConfig(args.interval, args.files_per_batch)
    _STREAMS[args.stream](_session(), args.input, args.output, trigger)
    return OK


def _list_jobs(_args: argparse.Namespace) -> int:
    for name, job in all_jobs().items():
        print(f"{name:<26}{inspect.getdoc(job).splitlines()[0]}")
    return OK


def _run_job(args: argparse.Namespace) -> int:
    job = all_jobs()[args.job]
    cli_options = {"output_dir": args.output, "snapshot_id": args.snapshot_id}
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in cli_options.items()
        if value and name in job_params
    }
    result_df = job(_session(), args.input, **options)
    if args.output:
        write_table(result_df, args.output, args.job)
    else:
        result_df.show(args.rows)
    return OK


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--sources", dest="wanted", nargs="+", help="load only these sources")
    add(
        "--source-limit",
        dest="limit",
        type=int,
        help="load only the first N sources by name",
    )
    add(
        "--ignore",
        dest="ignored",
        nargs="*",
        default=IGNORED_SOURCES,
        help="never load these",
    )


def _add_build_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--warehouse",
        dest="warehouse_dir",
        required=True,
        help="where snapshots are written",
    )
    add("--input", dest="input_dir", help="the record files; not needed when resuming")
    add(
        "--cards",
        dest="cards_dir",
        help="the cards, if they are not in the input folder",
    )
    add(
        "--registry",
        dest="registry_dir",
        help="the registry, if it is not in the input folder",
    )
    add("--checkpoints", dest="checkpoint_dir", help="where the stages are saved")
    add(
        "--snapshot-id",
        help="by default now, or the newest saved snapshot when resuming",
    )
    add("--from-stage", dest="first_stage", choices=STAGES, default=STAGES[0])
    add("--to-stage", dest="last_stage", choices=STAGES, default=STAGES[-1])
    add(
        "--no-save-stages",
        dest="save_stages",
        action="store_false",
        help="rule out resuming",
    )
    add(
        "--record-table",
        dest="from_files",
        action="store_false",
        help="read typed records",
    )
    add(
        "--nested-views",
        action="store_true",
        help="also write the views in their nested shape",
    )
    add(
        "--facts-only",
        action="store_true",
        help="write the clean facts and nothing else",
    )
    add(
        "--aggregator",
        default=AGGREGATOR_SOURCE,
        help="the source that marks self-reports",
    )
    _add_source_options(parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scoreloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser

    _add_build_options(
        add_command("build", _build, "build a snapshot, or some of its stages")
    )

    aliases = add_command(
        "apply-aliases", _apply_aliases, "bring a snapshot up to date with new aliases"
    )
    aliases.add_argument("--warehouse", required=True)
    aliases.add_argument(
        "--registry", required=True, help="the folder with the newer alias table"
    )
    aliases.add_argument("--checkpoints", help="where the snapshot's stages were saved")
    aliases.add_argument("--snapshot-id", help="by default the newest")

    gate = add_command("gate", _run_quality_gate, "check a written snapshot")
    gate.add_argument(
        "folder", help="a snapshot, or a warehouse to check the newest of"
    )

    publish = add_command(
        "publish", _publish, "copy the newest snapshot, and make it 'latest'"
    )
    publish.add_argument("--warehouse", required=True)
    publish.add_argument("--target", required=True)

    index = add_command(
        "load-index", _load_index, "load an index document as typed tables"
    )
    index.add_argument("folder", help="a snapshot's folder, or a published 'latest'")
    index.add_argument("index", choices=index_documents.SCHEMAS)
    index.add_argument("--output", help="write each section here as Parquet")

    history = add_command(
        "history", _history, "work out the leaderboards of past months"
    )
    history.add_argument("--input", required=True)
    history.add_argument("--output", required=True)
    history.add_argument("--first-month", required=True, help="such as 2025-02")
    history.add_argument(
        "--last-month", required=True, help="its snapshot holds all records"
    )

    superseded = add_command(
        "superseded", _list_superseded, "list the replaced outputs that may be removed"
    )
    superseded.add_argument(
        "folder", help="a warehouse, a publishing target or any other output"
    )
    superseded.add_argument(
        "--keep", type=int, default=0, help="spare the newest N of each output"
    )

    sources = add_command("sources", _list_sources, "list the sources of a delivery")
    sources.add_argument("--input", required=True)
    sources.add_argument("--rows", type=int, default=200, help="how many to print")
    _add_source_options(sources)

    stream = add_command("stream", _stream, "keep a table current while records arrive")
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument("--input", required=True)
    stream.add_argument(
        "--output", required=True, help="holds the table and the stream's progress"
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )
    stream.add_argument("--files-per-batch", type=int)

    add_command("jobs", _list_jobs, "list the jobs that 'run' takes")

    run = add_command("run", _run_job, "run one job")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--input", required=True)
    run.add_argument(
        "--output", help="write the result here instead of printing its first rows"
    )
    run.add_argument("--snapshot-id")
    run.add_argument("--rows", type=int, default=20, help="how many rows to print")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    try:
        return args.action(args)
    except ScoreloomError as error:
        print(f"scoreloom: {error}", file=sys.stderr)
        return UNUSABLE
