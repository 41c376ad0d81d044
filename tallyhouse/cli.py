"""Command-line interface with one command per job. Exits with status 1 if a load or check fails."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.jobs import analysis, bronze, exports, gold, merges, refresh, silver
from tallyhouse.quality.landing import validate_landing
from tallyhouse.quality.profiles import profile_warehouse
from tallyhouse.runtime import materialize
from tallyhouse.session import build_session
from tallyhouse.sources import catalog
from tallyhouse.sources.folder import UPLOAD_TABLE, stream_table
from tallyhouse.sources.landing import stage_lines, write_extract
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import ingest, trend
from tallyhouse.streaming.sinks import wait_for
from tallyhouse.streaming.uploads import apply_upload

logger = logging.getLogger(__name__)

# A command handler returns True on success.
Command = Callable[[Warehouse, Namespace], bool]

_PREVIEW_ROWS = 100
# Maps each streaming target to its source table and the function that starts its query.
_STREAMS = {
    "sales": (UPLOAD_TABLE, ingest.ingest_sales_lines),
    "customers": ("crm_cust_info", ingest.follow_customers),
    "fact": ("crm_sales_details", ingest.extend_fact),
    "trend": ("crm_sales_details", trend.follow_monthly_trend),
}
_SILVER_STREAMS = ("sales", "customers")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command on a warehouse and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(args.master), args.warehouse, args.prefix)
    succeeded = args.command(warehouse, args)
    if changed_tables := gold.changed_sources(warehouse):
        logger.warning(
            "gold is older than silver's %s; run publish-gold",
            ", ".join(changed_tables),
        )
    return 0 if succeeded else 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the warehouse"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the names of its databases"
    )
    parser.add_argument(
        "--today", type=date.fromisoformat, default=date.today(), help="yyyy-mm-dd"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, **positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    landing_help = "folder of CSV extracts"
    output_help = "folder for the results"
    add_command("init", _init)
    for name, command in (("refresh", _refresh), ("load-bronze", _load_bronze)):
        add_command(name, command, landing=landing_help).add_argument(
            "--check-width",
            action="store_true",
            help="fail on text beyond the declared width",
        )
    add_command("load-upload", _load_upload, landing=landing_help).add_argument(
        "--strict",
        action="store_true",
        help="stop at the first extract with a bad line",
    )
    add_command("merge-upload", _merge_upload, landing=landing_help)
    add_command(
        "apply-upload", _apply_upload, source="data folder that holds the staged upload"
    )
    add_command("validate", _validate, landing=landing_help)
    add_command("load-silver", _load_silver)
    add_command("publish-gold", _publish_gold)
    add_command("check", _check).add_argument(
        "--suite", action="append", choices=refresh.SUITES
    )
    add_command("explore", _explore, output=output_help)
    add_command("analyze", _analyze, output=output_help)
    add_command("catalog", _catalog)
    add_command("profile", _profile)
    add_command("export", _export, output=output_help).add_argument(
        "result", choices=exports.EXPORTS
    )
    add_command(
        "sql", _sql, statement="Spark SQL over tables such as gold.fact_sales"
    ).add_argument("--output", help="new folder for the whole result, as CSV files")
    stream_parser = add_command(
        "stream", _stream, source="data folder whose tables receive new files"
    )
    stream_parser.add_argument("--into", required=True, choices=_STREAMS)
    stream_parser.add_argument(
        "--interval", help='keep running with this pause, such as "1 minute"'
    )
    return parser


def _init(warehouse: Warehouse, _: Namespace) -> bool:
    """Create the three layers and their tables if they do not exist; nothing is dropped."""
    for layer in schemas.LAYERS:
        warehouse.create_layer(layer)
    return True


def _refresh(warehouse: Warehouse, args: Namespace) -> bool:
    """Load all three layers from CSV extracts and run the checks."""
    run = refresh.refresh_warehouse(
        warehouse, args.landing, args.today, args.check_width
    )
    if run.succeeded:
        _show_summary(refresh.warehouse_summary(warehouse, run.verdicts))
    return run.succeeded


def _load_bronze(warehouse: Warehouse, args: Namespace) -> bool:
    """Replace the bronze tables with CSV extracts."""
    return bronze.load_bronze(warehouse, args.landing, args.check_width).succeeded


def _load_upload(warehouse: Warehouse, args: Namespace) -> bool:
    """Replace the bronze tables with valid lines from CSV extracts and quarantine invalid lines."""
    lines_df = stage_lines(warehouse.spark, args.landing)
    if args.strict:
        return bronze.load_upload_strictly(warehouse, lines_df).succeeded
    _show_summary(
        bronze.load_upload(warehouse, lines_df)
        .groupBy("extract_name", "reason")
        .count()
    )
    return True


def _merge_upload(warehouse: Warehouse, args: Namespace) -> bool:
    """Merge customers and product versions from CSV extracts, then sync gold."""
    lines_df = stage_lines(warehouse.spark, args.landing)
    changes_df = merges.merge_customers(warehouse, lines_df)
    merges.merge_product_versions(warehouse, lines_df)
    gold.sync_gold_with_silver(warehouse, args.today)
    _show_summary(changes_df.groupBy("change_type").count())
    return True


def _apply_upload(warehouse: Warehouse, args: Namespace) -> bool:
    """Add a staged upload's CRM records and replace the ERP tables, then sync gold."""
    apply_upload(warehouse, args.source, args.today)
    return True


def _validate(warehouse: Warehouse, args: Namespace) -> bool:
    """Validate CSV extracts line by line without loading them."""
    report_df = materialize(
        validate_landing(warehouse.spark, args.landing), "validation"
    )
    _show_summary(report_df.orderBy("extract_name", "file_name"))
    return report_df.filter("bad_lines > 0").isEmpty()


def _load_silver(warehouse: Warehouse, args: Namespace) -> bool:
    """Replace the silver tables with the cleaned bronze tables, then sync gold."""
    load_log = silver.load_silver(warehouse, args.today)
    if load_log.succeeded:
        gold.sync_gold_with_silver(warehouse, args.today)
    return load_log.succeeded


def _publish_gold(warehouse: Warehouse, args: Namespace) -> bool:
    """Replace the star schema and both reports."""
    return gold.publish_gold(warehouse, args.today).succeeded


def _check(warehouse: Warehouse, args: Namespace) -> bool:
    """Run the data quality suites and store the failing rows."""
    suite_results = refresh.run_checks(warehouse, args.today, args.suite).values()
    for results_df in suite_results:
        _show_summary(results_df)
    return all(
        results_df.filter("NOT passed").isEmpty() for results_df in suite_results
    )


def _explore(warehouse: Warehouse, args: Namespace) -> bool:
    """Store the exploratory results: values, dates, measures, magnitudes and rankings."""
    _show_summary(analysis.run_exploration(warehouse, args.output, args.today))
    return True


def _analyze(warehouse: Warehouse, args: Namespace) -> bool:
    """Store rankings, trends, segments, shares and both reports."""
    _show_summary(analysis.run_analytics(warehouse, args.output, args.today))
    return True


def _catalog(warehouse: Warehouse, _: Namespace) -> bool:
    """List the tables of all layers and the columns of the gold layer."""
    _show_summary(catalog.list_objects(warehouse))
    _show_summary(catalog.list_columns(warehouse))
    return True


def _profile(warehouse: Warehouse, _: Namespace) -> bool:
    """Show the null count, distinct count, range and most frequent value of every column."""
    _show_summary(
        profile_warehouse(warehouse).orderBy("layer", "object_name", "column_name")
    )
    return True


def _export(warehouse: Warehouse, args: Namespace) -> bool:
    """Export a full report, list or trend as sorted CSV files and print the output folder."""
    exports.export_result(warehouse, args.result, args.output)
    print(TableStore(warehouse.spark, args.output).current_folder(args.result))
    return True


def _sql(warehouse: Warehouse, args: Namespace) -> bool:
    """Run an ad hoc SQL query and either write the full result or preview its first rows."""
    result_df = warehouse.spark.sql(args.statement)
    if args.output:
        write_extract(result_df, args.output)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=False)
    return True


def _stream(warehouse: Warehouse, args: Namespace) -> bool:
    """Process new files once or continuously; sync gold when a stream into silver ends."""
    table, start_query = _STREAMS[args.into]
    stream_df = stream_table(warehouse.spark, args.source, table)
    wait_for(start_query(warehouse, stream_df, interval=args.interval))
    if args.into in _SILVER_STREAMS:
        gold.sync_gold_with_silver(warehouse, args.today)
    return True


def _show_summary(summary_df: DataFrame) -> None:
    """Print a summary in full. Summaries have one row per table, column, check or file."""
    arrow_table = summary_df.toArrow()
    summary_df.sparkSession.createDataFrame(arrow_table).show(
        len(arrow_table), truncate=False
    )
