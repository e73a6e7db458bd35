"""Command-line interface with one subcommand per job. Each prints the first rows of the job's report."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeweir import plans
from lakeweir.feeds import EXPENSES, FEEDS
from lakeweir.functions import utc
from lakeweir.jobs import (
    arrivals,
    compaction,
    crawler,
    intake,
    promotion,
    refresh,
    relocation,
    replay,
    silver,
    validation,
    withdrawal,
)
from lakeweir.lake import Lake
from lakeweir.object_store import ObjectStore
from lakeweir.session import build_session
from lakeweir.sinks.file_moves import FileMover
from lakeweir.sources.inputs import read_stream
from lakeweir.storage import scratch_scope
from lakeweir.streaming.intake import decisions_table, start_routing

log = logging.getLogger("lakeweir")

Options = argparse.Namespace


def run_arrivals(lake: Lake, options: Options) -> DataFrame:
    """Run intake, promotion and validation on the files in the landing zone."""
    file_outcomes_df = arrivals.run_arrivals(
        lake,
        _load_allowed_sources(lake, options),
        options.run_time,
        list(FEEDS.values()),
        options.delay,
        _build_intake_policy(options),
    )
    return file_outcomes_df.dropna(subset="zone").groupBy("zone").count()


def run_intake(lake: Lake, options: Options) -> DataFrame:
    """Run intake on a table of object-created notifications, using the given listing or the lake's latest one."""
    listing_df = (
        lake.spark.read.parquet(options.listing)
        if options.listing
        else lake.listing().read()
    )
    notifications_df = lake.spark.read.parquet(options.notifications)
    allowed_sources_df = _load_allowed_sources(lake, options)
    result = intake.run_intake(
        notifications_df,
        listing_df,
        allowed_sources_df,
        lake,
        _get_run_id(options),
        _build_intake_policy(options),
    )
    return result.plan.groupBy("status", "action").count()


def run_routing(lake: Lake, options: Options) -> DataFrame:
    """Stream object-created notifications from a directory, and route, tag and move each referenced file."""
    notifications_df = read_stream(
        lake.spark, "object_notifications", options.notifications
    )
    mover = FileMover(ObjectStore.at(lake.spark, lake.root))
    start_routing(
        notifications_df,
        _load_allowed_sources(lake, options),
        lake,
        options.every,
        _build_intake_policy(options),
        mover,
    ).awaitTermination()
    return decisions_table(lake).read("status string").groupBy("status").count()


def run_promotion(lake: Lake, options: Options) -> DataFrame:
    """Tag and move files under a prefix once the promotion delay has elapsed, or apply promotion to a listing."""
    allowed_sources_df = _load_allowed_sources(lake, options)
    promotion_args = (options.run_time, options.delay, options.match)
    if options.listing:
        plan_df = promotion.run_promotion(
            lake.spark.read.parquet(options.listing),
            allowed_sources_df,
            lake,
            *promotion_args,
        ).plan
    else:
        plan_df = promotion.promote_files(
            lake,
            allowed_sources_df,
            *promotion_args,
            options.prefix or promotion.PENDING_SELECTION_PREFIX,
        )
    return plan_df.groupBy("action").count()


def run_validation(lake: Lake, options: Options) -> DataFrame:
    """Validate a source's new pending files, read from its directory or a catalog table."""
    feed = FEEDS[options.source]
    outputs = validation.ValidationOutputs.of(lake, feed)
    if options.table:
        validation.validate_table(
            lake.spark, options.table, feed, outputs, _get_run_id(options), lake.root
        )
    else:
        validation.validate_pending_folder(lake, feed, _get_run_id(options))
    return outputs.read(validation.ORIGIN_FIELD).groupBy("route").count()


def run_crawler(lake: Lake, options: Options) -> DataFrame:
    """Infer the schema of a source's pending files and register it in the catalog."""
    feed = FEEDS[options.source]
    crawl_args = (lake.spark, lake.pending_folder(feed), lake.pending_table_name(feed))
    return (
        crawler.crawl_sample(*crawl_args, options.sample)
        if options.sample
        else crawler.crawl(*crawl_args)
    )


def run_replay(lake: Lake, options: Options) -> DataFrame:
    """Repair known errors in rejected expenses and release those that pass validation."""
    outputs = validation.ValidationOutputs.of(lake, EXPENSES)
    replayed_df = replay.replay_rejects(
        outputs, EXPENSES, replay.EXPENSE_REPAIRS, f"replay-{_get_run_id(options)}"
    )
    return replayed_df.groupBy("released").count()


def run_compaction(lake: Lake, options: Options) -> DataFrame:
    """Compact a source's valid table into fewer, larger files."""
    return (
        compaction.compact(lake.valid(FEEDS[options.source]))
        .groupBy("_metadata.file_name")
        .count()
    )


def run_zone_move(lake: Lake, options: Options) -> DataFrame:
    """Move all files except placeholders from one zone directory to another."""
    mover = FileMover(ObjectStore.at(lake.spark, lake.root))
    report_df = relocation.ZoneMove(
        mover, options.from_zone, options.to_zone, lake, options.prefix
    ).run(_get_run_id(options))
    return report_df.groupBy("outcome").count()


def run_layers(lake: Lake, options: Options) -> DataFrame:
    """Load new pending files into Bronze, and refresh Silver and Gold from the valid tables."""
    return refresh.count_table_records(refresh.refresh_from_files(lake), lake)


def run_withdrawal(lake: Lake, options: Options) -> DataFrame:
    """Remove the records of incorrectly loaded expense files from the valid table and the current expenses."""
    tables = (lake.valid(EXPENSES), lake.silver(EXPENSES.source_id))
    files_df = lake.spark.read.text(options.files)
    return (
        withdrawal.withdraw_files(
            *tables, files_df.toDF("file_key"), _get_run_id(options)
        )
        .groupBy("change")
        .count()
    )


def run_lookup(lake: Lake, options: Options) -> DataFrame:
    """Show each expense's state as of a given time, from the Silver history table."""
    return silver.get_expenses_as_of(lake.silver("ExpenseHistory").read(), options.time)


def run_sql(lake: Lake, options: Options) -> DataFrame:
    """Register the lake's tables in the session catalog and run a SQL query."""
    for table in lake.tables():
        table.register()
    return lake.spark.sql(options.query)


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_OPTIONS = {
    "--root": {
        "required": True,
        "help": "the folder or bucket that object keys are relative to",
    },
    "--catalog-prefix": {
        "default": "lake",
        "help": "the start of the lake's database names",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless stated; default now. Repeat it to finish a run that stopped",
    },
    "--sources": {
        "required": True,
        "help": "the sources that may deliver, separated by commas",
    },
    "--match": {
        "choices": ["exact", "substring"],
        "default": "exact",
        "help": "how sources are compared",
    },
    "--delay": {
        "type": minutes,
        "default": promotion.PROMOTION_DELAY,
        "help": "minutes that a file must rest",
    },
    "--every": {
        "type": minutes,
        "help": "keep running, with this many minutes between batches",
    },
    "--notifications": {
        "required": True,
        "help": "Parquet table of object-created messages",
    },
    "--listing": {"help": "Parquet table of stored objects"},
    "--prefix": {
        "help": "list only the keys that start like this; default the zone's folder in the hub"
    },
    "--files": {"required": True, "help": "text file with one object key per line"},
    "--source": {"choices": list(FEEDS), "default": EXPENSES.source_id},
    "--table": {"help": "catalog table of pending records"},
    "--sample": {"type": int, "help": "read only this many files per folder"},
    "--from-zone": {"required": True},
    "--to-zone": {"required": True},
    "time": {"type": datetime.fromisoformat, "help": "ISO time, UTC unless stated"},
    "query": {},
}
_COMMANDS: dict[str, tuple[Callable[[Lake, Options], DataFrame], list[str]]] = {
    "arrivals": (run_arrivals, ["--sources", "--match", "--delay"]),
    "intake": (run_intake, ["--notifications", "--listing", "--sources", "--match"]),
    "route": (run_routing, ["--notifications", "--sources", "--match", "--every"]),
    "promote": (
        run_promotion,
        ["--prefix", "--listing", "--sources", "--match", "--delay"],
    ),
    "validate": (run_validation, ["--source", "--table"]),
    "crawl": (run_crawler, ["--source", "--sample"]),
    "replay": (run_replay, []),
    "compact": (run_compaction, ["--source"]),
    "move-zone": (run_zone_move, ["--from-zone", "--to-zone", "--prefix"]),
    "layers": (run_layers, []),
    "withdraw": (run_withdrawal, ["--files"]),
    "as-of": (run_lookup, ["time"]),
    "sql": (run_sql, ["query"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        if options.command == "plan":
            report_df = plans.get_plans_by_name()[options.name](spark, options.data_dir)
        else:
            log.info("Running with --run-time %s", options.run_time.isoformat())
            handler, _ = _COMMANDS[options.command]
            report_df = handler(
                Lake(spark, options.root, options.catalog_prefix), options
            )
        if options.output:
            report_df.write.parquet(options.output)
        else:
            report_df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of the report to print"
    )
    output_parser.add_argument(
        "--output", help="write the whole report to this new Parquet folder instead"
    )
    parser = argparse.ArgumentParser(prog="lakeweir", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, command_options) in _COMMANDS.items():
        command_parser = subparsers.add_parser(
            name,
            parents=[output_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for option in ["--root", "--catalog-prefix", "--run-time", *command_options]:
            command_parser.add_argument(option, **_OPTIONS[option])
        command_parser.set_defaults(run_time=datetime.now(UTC).replace(microsecond=0))

    plan_summaries = [
        f"{name}: {inspect.getdoc(plan).splitlines()[0]}"
        for name, plan in plans.get_plans_by_name().items()
    ]
    plan_parser = subparsers.add_parser(
        "plan",
        parents=[output_parser],
        help="Run a ready-made plan on a folder of Parquet tables.",
        epilog="\n".join(plan_summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    plan_parser.add_argument(
        "name", choices=list(plans.get_plans_by_name()), metavar="name"
    )
    plan_parser.add_argument("data_dir")
    return parser


def _load_allowed_sources(lake: Lake, options: Options) -> DataFrame:
    """Build the source allowlist from a literal, so Spark knows its size when choosing a join strategy."""
    return lake.spark.tvf.explode(lit(options.sources.split(","))).toDF("source_id")


def _build_intake_policy(options: Options) -> intake.IntakePolicy:
    return intake.IntakePolicy(match=options.match)


def _get_run_id(options: Options) -> str:
    return utc.run_id(options.run_time)
