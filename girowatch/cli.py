"""Command-line interface with one subcommand per routine job, plus ``query`` for the predefined queries."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from girowatch.jobs.file_balances import merge_transfer_files
from girowatch.jobs.maintenance import peek
from girowatch.jobs.publishing import (
    line_log,
    publish_transfer_files,
    publish_user_files,
)
from girowatch.jobs.retention import (
    carried_balance_table,
    compact_in_place,
    expire_transfers,
)
from girowatch.jobs.system import run_pipeline
from girowatch.operators.alerts import (
    BIG_AMOUNT_THRESHOLD,
    BURST_MIN_OPERATIONS,
    BURST_WINDOW,
)
from girowatch.operators.frames import TRANSFER_FRAMES, USER_FRAMES
from girowatch.operators.lines import TRANSFER_LINES, USER_LINES, TimeField
from girowatch.plans.catalog import QUERIES, writes_output
from girowatch.session import build_session
from girowatch.sources.logs import PARTITIONS
from girowatch.streaming.alerts import watch_big_amounts, watch_bursts, watch_locations
from girowatch.streaming.balances import (
    balance_changelog,
    get_client_balance,
    keep_balances,
    restore_balances,
)
from girowatch.streaming.run import StreamRun
from girowatch.streaming.tail import tail_transfers
from girowatch.streaming.wire import decode_frames_to_log

Command = Callable[[SparkSession, Namespace], None]


def _build_stream_run(spark: SparkSession, args: Namespace) -> StreamRun:
    return StreamRun(
        spark,
        args.progress,
        args.quarantine,
        args.files_per_batch,
        args.every,
        args.schema_report,
    )


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=40)


def _publish_users(spark: SparkSession, args: Namespace) -> None:
    """Publish a folder of name;city files to the user log."""
    publish_user_files(
        spark,
        args.files,
        args.user_log,
        args.quarantine,
        args.partitions,
        args.new_only,
    )


def _publish_transfers(spark: SparkSession, args: Namespace) -> None:
    """Publish a folder of credit;debtor;amount;location files to the transfer log."""
    options = args.quarantine, args.partitions, args.new_only, args.time_field
    publish_transfer_files(spark, args.files, args.transfer_log, *options)


def _decode(spark: SparkSession, args: Namespace) -> None:
    """Follow a log of wire frames and append the decoded records to a log."""
    with _build_stream_run(spark, args) as run:
        decode_frames_to_log(
            run,
            args.frame_log,
            args.log,
            USER_FRAMES if args.users else TRANSFER_FRAMES,
        )


def _peek(spark: SparkSession, args: Namespace) -> None:
    """Print the key and value of the first records of a transfer log."""
    peek(spark, args.transfer_log, count=args.count, echo=True)


def _tail(spark: SparkSession, args: Namespace) -> None:
    """Follow a transfer log and print the first records of each batch."""
    with StreamRun(
        spark, args.progress, None, args.files_per_batch, args.every, args.schema_report
    ) as run:
        tail_transfers(run, args.transfer_log, args.count)


def _alert_large_amounts(spark: SparkSession, args: Namespace) -> None:
    """Follow the transfer log and alert on every amount above the threshold."""
    with _build_stream_run(spark, args) as run:
        watch_big_amounts(run, args.transfer_log, args.alerts, args.threshold)


def _alert_bursts(spark: SparkSession, args: Namespace) -> None:
    """Follow the transfer log and alert on users with too many operations in one window."""
    with _build_stream_run(spark, args) as run:
        watch_bursts(run, args.transfer_log, args.alerts, args.window, args.minimum)


def _alert_location_mismatches(spark: SparkSession, args: Namespace) -> None:
    """Join the transfer log to the users and alert on transfers made away from home."""
    with _build_stream_run(spark, args) as run:
        watch_locations(
            run, args.transfer_log, args.user_log, args.enriched, args.alerts
        )


def _update_balances(spark: SparkSession, args: Namespace) -> None:
    """Follow the transfer log and keep every client's balance in a view."""
    if args.restore_from:
        print(
            f"restored {restore_balances(spark, args.restore_from, args.view)} balances"
        )
    with _build_stream_run(spark, args) as run:
        keep_balances(
            run,
            args.transfer_log,
            args.view,
            args.publish_to,
            compact_every=args.compact_every,
        )


def _show_balance(spark: SparkSession, args: Namespace) -> None:
    """Print one client's balance from a view."""
    balance_row = get_client_balance(spark, args.view, args.client).first()
    if balance_row is None:
        raise SystemExit(f"no balance for {args.client!r}")
    print(f"{balance_row.amount:.2f}")


def _merge_files(spark: SparkSession, args: Namespace) -> None:
    """Add the transfer files that are new in a folder to a table of balances."""
    merge_transfer_files(spark, args.files, args.balances, args.quarantine)


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Publish new files, update all alerts and balances, and summarize them per client."""
    files = args.user_files, args.transfer_files
    _save_or_show(
        run_pipeline(
            spark, *files, args.output, args.progress, args.quarantine, args.time_field
        ),
        args,
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a published changelog in place, and print the folders that can then be removed."""
    log = (
        line_log(spark, args.log, USER_LINES)
        if args.users
        else balance_changelog(spark, args.log)
    )
    print(*compact_in_place(log, datetime.now(UTC)), sep="\n")


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Carry old transfers of a published log forward as sums, and print the folders that can then be removed."""
    log = line_log(spark, args.transfer_log, TRANSFER_LINES)
    carried_balances = carried_balance_table(spark, args.carried)
    print(
        *expire_transfers(
            log, carried_balances, timedelta(days=args.days), datetime.now(UTC)
        ),
        sep="\n",
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of the bank's tables."""
    options = {"out_dir": args.out_dir} if writes_output(args.name) else {}
    _save_or_show(QUERIES[args.name](spark, args.data_dir, **options), args)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_time_field(text: str) -> TimeField:
    return TimeField(int(text))


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    parents = {
        name: ArgumentParser(add_help=False)
        for name in ("screens", "publishes", "dates", "follows", "reports")
    }
    parents["dates"].add_argument(
        "--time-field",
        type=_parse_time_field,
        metavar="N",
        help="place, from 0, of a further field with epoch milliseconds",
    )
    parents["screens"].add_argument(
        "--quarantine", help="folder for bad input, which otherwise fails the job"
    )
    parents["publishes"].add_argument("--partitions", type=int, default=PARTITIONS)
    parents["publishes"].add_argument(
        "--new-only", action="store_true", help="publish each file name only once"
    )
    parents["follows"].add_argument(
        "--progress", required=True, help="folder from which a later run resumes"
    )
    parents["follows"].add_argument(
        "--every",
        type=_parse_seconds,
        metavar="SECONDS",
        help="keep looking for new files",
    )
    parents["follows"].add_argument("--files-per-batch", type=int, metavar="N")
    parents["follows"].add_argument(
        "--schema-report",
        metavar="FOLDER",
        help="list files of another schema, and go on",
    )
    parents["reports"].add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet"
    )
    parents["reports"].add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print otherwise"
    )
    return parents


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``command`` to its handler; ``list`` sets it to ``None``."""
    parser = ArgumentParser(
        prog="girowatch", description="Alerts and balances over bank transfers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parents = _build_parent_parsers()

    def add_command(
        name: str, handler: Command, positionals: str, *parent_keys: str
    ) -> ArgumentParser:
        doc = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name,
            help=doc,
            description=doc,
            parents=[parents[key] for key in parent_keys],
        )
        subparser.set_defaults(command=handler)
        for positional in positionals.split():
            subparser.add_argument(positional)
        return subparser

    add_command(
        "publish-users", _publish_users, "files user_log", "publishes", "screens"
    )
    add_command(
        "publish-transfers",
        _publish_transfers,
        "files transfer_log",
        "publishes",
        "dates",
        "screens",
    )
    decode = add_command("decode", _decode, "frame_log log", "follows", "screens")
    decode.add_argument(
        "--users", action="store_true", help="the frames hold users, not transfers"
    )
    add_command("peek", _peek, "transfer_log").add_argument(
        "--count", type=int, default=20
    )
    add_command("tail", _tail, "transfer_log", "follows").add_argument(
        "--count", type=int, default=20
    )

    big_amounts = add_command(
        "big-amounts", _alert_large_amounts, "transfer_log alerts", "follows", "screens"
    )
    big_amounts.add_argument("--threshold", type=float, default=BIG_AMOUNT_THRESHOLD)
    bursts = add_command(
        "bursts", _alert_bursts, "transfer_log alerts", "follows", "screens"
    )
    bursts.add_argument(
        "--window", type=_parse_seconds, default=BURST_WINDOW, metavar="SECONDS"
    )
    bursts.add_argument("--minimum", type=int, default=BURST_MIN_OPERATIONS)
    add_command(
        "locations",
        _alert_location_mismatches,
        "transfer_log user_log enriched alerts",
        "follows",
        "screens",
    )

    balances = add_command(
        "balances", _update_balances, "transfer_log view", "follows", "screens"
    )
    balances.add_argument(
        "--publish-to", metavar="LOG", help="balance log to publish each change to"
    )
    balances.add_argument(
        "--restore-from",
        metavar="LOG",
        help="balance log to take the opening balances from",
    )
    balances.add_argument(
        "--compact-every",
        type=int,
        metavar="BATCHES",
        help="keep the published log compact",
    )
    add_command("balance", _show_balance, "view client")
    add_command("merge-files", _merge_files, "files balances", "screens")
    add_command("compact", _compact, "log").add_argument(
        "--users", action="store_true", help="the log holds users"
    )
    add_command("expire", _expire, "transfer_log carried").add_argument(
        "--days", type=float, default=7, help="the retention"
    )

    system = add_command(
        "system",
        _run_pipeline,
        "user_files transfer_files output",
        "dates",
        "screens",
        "reports",
    )
    system.add_argument(
        "--progress", required=True, help="folder from which a later run resumes"
    )
    query = add_command("query", _run_query, "", "reports")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--out-dir",
        help="folder for the tables that the query keeps; a stream resumes from it",
    )
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session, or in the application's default session if none is given."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(spark or build_session(), args)
