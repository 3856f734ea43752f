"""Command-line interface: ``python -m ordermill <command> ...``. Exits 0 on success, else 1."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordermill import queries
from ordermill.errors import CheckError, InputError
from ordermill.filesystem import require_disjoint_paths
from ordermill.operators.clean import clean_orders
from ordermill.plans import (
    audit,
    consolidate,
    gate,
    history,
    ledger,
    publish,
    quarantine,
    refresh,
    retention,
    retry,
    store,
)
from ordermill.reports.comparisons import diff_orders
from ordermill.rules import RULE_SETS, Rules, rules_from_json
from ordermill.schema import EXPORT_SCHEMA, FEED_SCHEMA
from ordermill.scratch import staged
from ordermill.settings import RECOMMENDED_SPARK_CONF
from ordermill.sources import csv_files, deliveries
from ordermill.sources.archive import read_parquet
from ordermill.sources.feed import watch_feed
from ordermill.streaming import bursts, monitor, orders, shipments

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], object]

_STREAMS = {
    "clean-orders": orders.CleanOrderStream,
    "daily-revenue": orders.DailyRevenueStream,
    "status-totals": orders.StatusTotalsStream,
    "delivery-folder": orders.DeliveryFolderStream,
    "shipments": shipments.ShipmentTracker,
    "rejects": monitor.RejectMonitor,
    "bursts": bursts.BurstDeduplicator,
}

# Help text for the commands' positional arguments.
_ARGUMENT_HELP = {
    "input": "the raw export: a headered CSV file, or a folder of files with one header",
    "export": "raw orders as Parquet with row_seq, or as CSV with --sequence-column",
    "reissue": "a corrected export of a period, in the same form as the export",
    "feed": "feed messages as Parquet",
    "deliveries": "a folder of CSV files, each with a header of its own",
    "clean": "the CSV folder of the clean orders",
    "summary": "the CSV folder of revenue per day",
    "set_aside": "the Parquet folder for files that lack a required column",
    "old": "a clean table as CSV, such as an earlier job's",
    "new": "the clean table to compare with it",
    "report": "the CSV folder for the findings, which is replaced",
    "output": "the Parquet folder to write, which is replaced",
    "store": "the folder of the stored tables",
    "first_day": "the period's first day, as yyyy-MM-dd",
    "last_day": "the period's last day, which is included",
    "cutoff": "the first day on which an order counts as activity, as yyyy-MM-dd",
    "released": "the Parquet folder for the valid messages of good days",
    "held": "the Parquet folder for all messages of bad days",
}


def _parse_rules_arg(name_or_file: str) -> Rules:
    if name_or_file in RULE_SETS:
        return RULE_SETS[name_or_file]
    try:
        return rules_from_json(Path(name_or_file).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_rules(args: Arguments) -> Rules:
    return args.rules.with_date_forms(*args.date_form)


def _read_export(
    spark: SparkSession, args: Arguments, path: str | None = None
) -> DataFrame:
    if args.sequence_column:
        return csv_files.read_export(spark, path or args.export, args.sequence_column)
    return read_parquet(spark, path or args.export, EXPORT_SCHEMA)


def _read_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_parquet(spark, args.feed, FEED_SCHEMA)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the clean table and the daily summary from a CSV export."""
    refresh.full_refresh(
        spark,
        args.input,
        args.clean,
        args.summary,
        rules=_resolve_rules(args),
        sequence_column=args.sequence_column,
        in_source_order=args.in_source_order,
    )


def _refresh_files(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the clean table and the daily summary from a folder of delivered files."""
    paths = (args.deliveries, args.clean, args.summary, args.set_aside)
    refresh.full_refresh_from_files(
        spark, *paths, rules=_resolve_rules(args), in_source_order=args.in_source_order
    )


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Reconcile the written summary against the written clean orders, and fail on a mismatch."""
    refresh.validate_output_consistency(
        spark, args.clean, args.summary, _resolve_rules(args)
    )


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Audit a clean table and its summary, write a CSV report, and fail on any finding."""
    require_disjoint_paths(spark, args.export, args.clean, args.summary, args.report)
    result = audit.audit_outputs(
        _read_export(spark, args), args.clean, args.summary, _resolve_rules(args)
    )
    csv_files.write_csv(result.findings, args.report)
    if not result.passed:
        raise CheckError(
            f"{sum(result.counts.values())} findings; {args.report} lists them"
        )


def _compare(spark: SparkSession, args: Arguments) -> None:
    """Diff two clean tables, write a CSV report, and fail if any orders differ."""
    require_disjoint_paths(spark, args.old, args.new, args.report)
    old_df, new_df = (
        csv_files.read_clean_orders(spark, path) for path in (args.old, args.new)
    )
    with staged(diff_orders(old_df, new_df)) as diff_df:
        csv_files.write_csv(diff_df, args.report)
        if count := diff_df.count():
            raise CheckError(f"{count} orders differ; {args.report} lists them")


def _check_files(spark: SparkSession, args: Arguments) -> None:
    """Write a CSV report on the headers and field counts of delivered files."""
    require_disjoint_paths(spark, args.deliveries, args.report)
    report_df = deliveries.check_files(deliveries.scan_folder(spark, args.deliveries))
    csv_files.write_csv(report_df, args.report)


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write an export's rejected rows with their rejection reasons."""
    require_disjoint_paths(spark, args.export, args.output)
    quarantine.quarantine_rejects(
        _read_export(spark, args), args.output, _resolve_rules(args)
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Audit an export's clean orders and publish them as a Parquet table partitioned by month."""
    require_disjoint_paths(spark, args.export, args.output)
    rules = _resolve_rules(args)
    publish.publish_clean_table(
        clean_orders(_read_export(spark, args), rules), args.output, rules
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Initialize an order store with an export's clean orders, summary and quarantine."""
    order_store = store.OrderStore(spark, args.store)
    raw_df = _read_export(spark, args)
    store.load_export(order_store, raw_df, _resolve_rules(args))
    quarantine.load_quarantine(order_store, raw_df, _resolve_rules(args))
    if args.keep_export:
        store.keep_export(order_store, raw_df)
    order_store.summary.catch_up()


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append the new orders in a feed batch to an order store."""
    order_store = store.OrderStore(spark, args.store)
    store.append_new_orders(order_store, _read_feed(spark, args), _resolve_rules(args))
    order_store.summary.catch_up()


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge the corrections and cancellations in a feed batch into an order store."""
    order_store = store.OrderStore(spark, args.store)
    store.apply_order_changes(
        order_store, _read_feed(spark, args), _resolve_rules(args)
    )
    order_store.summary.catch_up()


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Overwrite a date range in an order store with a corrected export."""
    date_range = date.fromisoformat(args.first_day), date.fromisoformat(args.last_day)
    order_store = store.OrderStore(spark, args.store)
    store.backfill_period(
        order_store, _read_export(spark, args), *date_range, _resolve_rules(args)
    )


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Recover an order store's quarantined rows that parse with additional date formats."""
    order_store = store.OrderStore(spark, args.store)
    changed_df = quarantine.replay_quarantine(
        order_store, _read_export(spark, args), _resolve_rules(args)
    )
    order_store.summary.catch_up()
    log.info("added or replaced %d orders", changed_df.count())


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Snapshot the tables of an order store, and print the superseded folders."""
    _print_superseded_folders(store.compact_store(store.OrderStore(spark, args.store)))


def _print_superseded_folders(folders: Sequence[str]) -> None:
    log.info("%d folders are superseded and may be deleted", len(folders))
    for folder in folders:
        print(folder)


def _erase_inactive_customers(spark: SparkSession, args: Arguments) -> None:
    """Erase the ids of inactive customers from an order store, and fail if old files remain."""
    order_store = store.OrderStore(spark, args.store)
    cutoff = date.fromisoformat(args.cutoff)
    erasure = retention.erase_inactive_customers(
        order_store, _read_feed(spark, args), cutoff, _resolve_rules(args)
    )
    if not erasure.complete:
        _print_superseded_folders(erasure.unexpired)
        raise CheckError(
            "erased ids may lie in the listed folders until you delete them"
        )


def _roll_back_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Roll back the given days' feed deliveries in the order store they were appended to."""
    order_store = store.OrderStore(spark, args.store)
    days = list(map(date.fromisoformat, args.days))
    changed_df = store.roll_back_deliveries(
        order_store, _read_feed(spark, args), days, _resolve_rules(args)
    )
    log.info("removed or replaced %d orders", changed_df.count())


def _consolidate(spark: SparkSession, args: Arguments) -> None:
    """Build one order table and summary from the export, its reissue, the files and the feed."""
    output_paths = (args.output, args.summary, args.set_aside)
    require_disjoint_paths(
        spark, args.export, args.reissue, args.deliveries, args.feed, *output_paths
    )
    sources = consolidate.OrderSources(
        _read_export(spark, args),
        _read_export(spark, args, args.reissue),
        deliveries.scan_folder(spark, args.deliveries),
        _read_feed(spark, args),
    )
    date_range = date.fromisoformat(args.first_day), date.fromisoformat(args.last_day)
    consolidate.consolidate_sources(
        sources, *date_range, *output_paths, _resolve_rules(args)
    )


def _load_files(spark: SparkSession, args: Arguments) -> None:
    """Load the delivered files not yet recorded in a delivery store's ledger."""
    ledger.load_folder_once(
        ledger.DeliveryStore(spark, args.store), args.deliveries, _resolve_rules(args)
    )


def _run_quality_gate(spark: SparkSession, args: Arguments) -> None:
    """Release feed days that pass the quality gate; hold those with too many malformed messages."""
    require_disjoint_paths(spark, args.feed, args.released, args.held)
    feed_df = _read_feed(spark, args)
    rules = _resolve_rules(args)
    results_df = gate.gate_deliveries(feed_df, args.released, args.held, rules=rules)
    if held_count := results_df.filter("NOT passed").count():
        log.warning("held %d days in %s", held_count, args.held)


def _history(spark: SparkSession, args: Arguments) -> None:
    """Write each order's status history with validity intervals."""
    require_disjoint_paths(spark, args.feed, args.output)
    history.write_status_history(
        _read_feed(spark, args), args.output, _resolve_rules(args)
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on an input folder, resuming from the job's checkpoint."""
    options = {}
    if args.lateness_hours is not None:
        options["lateness"] = timedelta(hours=args.lateness_hours)
    read_stream = watch_feed
    if args.job == "delivery-folder":
        read_stream = deliveries.watch_folder
        options = {"inbox": args.inbox}
    job = _STREAMS[args.job](spark, args.folder, _resolve_rules(args), **options)
    if args.compact:
        for table in job.tables():
            table.compact()
        return
    job.start(
        read_stream(spark, args.inbox, args.files_per_batch), args.every
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on an archive folder, and preview the result or write it as Parquet."""
    result_df = queries.get_query_catalog()[args.name](spark, args.archive)
    if args.output:
        result_df.write.parquet(args.output, mode="errorifexists")
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    parser.add_argument(
        "--retries", type=int, default=0, help="further attempts after a failure"
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=retry.RETRY_DELAY_SECONDS,
        help="in seconds",
    )
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *arg_names: str, uses_rules: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, help=_ARGUMENT_HELP[arg_name])
        if uses_rules:
            rules_help = f"{', '.join(RULE_SETS)}, or a JSON file of rules"
            subparser.add_argument(
                "--rules", type=_parse_rules_arg, default="standard", help=rules_help
            )
            subparser.add_argument(
                "--date-form",
                action="append",
                default=[],
                help="a further form, such as d.M.yyyy",
            )
        if "export" in arg_names:
            subparser.add_argument(
                "--sequence-column",
                help="read the export as CSV in this column's order, not as Parquet with row_seq",
            )
        return subparser

    refresh_parser = add_command("refresh", _refresh, "input", "clean", "summary")
    refresh_parser.add_argument(
        "--sequence-column", help="gives the source order; else the file order does"
    )
    refresh_files_parser = add_command(
        "refresh-files", _refresh_files, "deliveries", "clean", "summary", "set_aside"
    )
    for subparser in (refresh_parser, refresh_files_parser):
        subparser.add_argument(
            "--in-source-order", action="store_true", help="sort the output"
        )
    add_command("reconcile", _reconcile, "clean", "summary")
    add_command("audit", _audit, "export", "clean", "summary", "report")
    add_command("compare", _compare, "old", "new", "report", uses_rules=False)
    add_command("check-files", _check_files, "deliveries", "report", uses_rules=False)
    add_command("quarantine", _quarantine, "export", "output")
    add_command("publish", _publish, "export", "output")
    load_parser = add_command("load", _load, "store", "export")
    load_parser.add_argument(
        "--keep-export", action="store_true", help="store the raw rows too"
    )
    add_command("append", _append, "store", "feed")
    add_command("upsert", _upsert, "store", "feed")
    add_command("backfill", _backfill, "store", "export", "first_day", "last_day")
    add_command("replay", _replay, "store", "export")
    add_command("compact", _compact, "store", uses_rules=False)
    add_command("forget", _erase_inactive_customers, "store", "feed", "cutoff")
    withdraw_parser = add_command("withdraw", _roll_back_deliveries, "store", "feed")
    withdraw_parser.add_argument(
        "days", nargs="+", help="as yyyy-MM-dd, those withdrawn before included"
    )
    source_args = ("export", "reissue", "deliveries", "feed", "first_day", "last_day")
    add_command(
        "consolidate", _consolidate, *source_args, "output", "summary", "set_aside"
    )
    add_command("load-files", _load_files, "store", "deliveries")
    add_command("gate", _run_quality_gate, "feed", "released", "held")
    add_command("history", _history, "feed", "output")

    stream_parser = add_command("stream", _run_stream)
    stream_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    job_descriptions = (
        f"{name:17}{job.__doc__.splitlines()[0]}" for name, job in _STREAMS.items()
    )
    stream_parser.epilog = "\n".join(job_descriptions).replace("``", "")
    stream_parser.add_argument(
        "job", choices=_STREAMS, metavar="job", help="one of those listed below"
    )
    stream_parser.add_argument(
        "inbox", help="the folder in which feed or delivered files land"
    )
    stream_parser.add_argument(
        "folder", help="where the job keeps its tables and its checkpoint"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; else stop when the inbox is used up"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="paces the work on a backlog"
    )
    stream_parser.add_argument(
        "--lateness-hours", type=float, help="for the jobs rejects and bursts"
    )
    stream_parser.add_argument(
        "--compact",
        action="store_true",
        help="only snapshot the job's tables; it may be running",
    )

    query_parser = add_command("query", _run_query, uses_rules=False)
    query_parser.add_argument(
        "name",
        choices=queries.get_query_catalog(),
        metavar="name",
        help="see 'queries'",
    )
    query_parser.add_argument("archive", help="a folder of the archived Parquet tables")
    query_parser.add_argument("--output", help="a folder that doesn't exist yet")
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _create_spark_session(ui_enabled: bool) -> SparkSession:
    return (
        SparkSession.builder.appName("ordermill")
        .config(map=RECOMMENDED_SPARK_CONF)
        .config("spark.ui.enabled", ui_enabled)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .getOrCreate()
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. A caller-provided session is left running."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in queries.get_query_catalog().items():
            print(f"{name:32}{query.__doc__}")
        return 0
    if args.command == "stream":
        if args.job == "bursts" and args.lateness_hours is None:
            parser.error("the job bursts needs --lateness-hours")
        if args.job not in ("rejects", "bursts") and args.lateness_hours is not None:
            parser.error(f"the job {args.job} accepts any lateness")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    session = spark or _create_spark_session(args.ui)
    try:
        retry.run_with_retries(
            lambda: args.run(session, args), args.retries, args.retry_delay
        )
    except (InputError, CheckError, ValueError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    finally:
        if spark is None:
            session.stop()
    log.info("%s succeeded", args.command)
    return 0
