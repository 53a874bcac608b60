"""Run Tillwright's jobs, streams and queries."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwright.jobs import intake, loads, store_setup, store_update, sync, updates
from tillwright.jobs.dashboard_export import export_dashboard
from tillwright.jobs.landing import PARSERS, ingest_files
from tillwright.jobs.quality_check import run_quality_check
from tillwright.jobs.sales_analysis import run_sales_analysis
from tillwright.operators.generate import DEFAULT_SEED
from tillwright.plans import all_queries
from tillwright.schemas import (
    DOUBLE,
    INCOMING_PRODUCTS,
    INT,
    PRODUCTS,
    SALES,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    build_schema,
)
from tillwright.session import build_session
from tillwright.sources.collections import read_collection, read_table
from tillwright.sources.document_database import DocumentDatabase
from tillwright.sources.lookups import Range, lookup_rows
from tillwright.sources.store import STORE_TABLES, SalesStore
from tillwright.streaming import clusters, documents, sales

Command = Callable[[SparkSession, Namespace], DataFrame | None]

STREAMS = {
    "sales-by-region": sales.SalesByRegion,
    "monthly-trends": sales.MonthlyTrends,
    "customer-segments": sales.CustomerSegments,
    "category-hourly": sales.CategoryHourly,
    "corrected-revenue": sales.CorrectedRevenue,
    "quality-monitor": sales.QualityMonitor,
    "load-documents": documents.DocumentLoader,
    "cluster-health": clusters.ClusterHealth,
    "cluster-metrics": clusters.ClusterMetrics,
    "status-changes": clusters.StatusChanges,
    "error-rates": clusters.ErrorRates,
}

_REPORT_JOBS = {
    "sales-analysis": (run_sales_analysis, "Write the five sales reports."),
    "quality-check": (
        run_quality_check,
        "Check the sales and write the completeness report.",
    ),
    "dashboard-export": (
        export_dashboard,
        "Export the dashboard's three sales datasets.",
    ),
}
_STORE_TABLE_NAMES = {
    "products": "product_data",
    "customers": "customer_data",
    "sales": "sales_data",
}
_UPSERTS = {"products": updates.upsert_products, "sales": updates.upsert_sales}


def _read_incoming_batch(spark: SparkSession, path: str, entity: str) -> DataFrame:
    return read_collection(
        spark, path, build_schema(TABLE_SCHEMAS[f"incoming_{entity}"], feed=STRING)
    )


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    job, _ = _REPORT_JOBS[args.command]
    return job(spark, args.source, args.out_dir, args.format, **dict(args.option))


def _init_store(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize a store from the product, customer and sales tables in a data directory."""
    sources = {
        table_name: read_table(spark, args.data_dir, table_name)
        for table_name in STORE_TABLES
    }
    return store_setup.init_store(
        SalesStore(spark, args.store),
        sources,
        database=args.database,
        strict=args.strict,
    )


def _load_sample_data(spark: SparkSession, args: Namespace) -> DataFrame:
    """Populate a store with synthetic products, customers and sales."""
    store = SalesStore(spark, args.store)
    return store_setup.load_sample_data(
        store, args.products, args.customers, args.sales, args.seed
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append an incoming batch to a store and quarantine rows that violate its constraints."""
    store = SalesStore(spark, args.store)
    table_name = _STORE_TABLE_NAMES[args.kind]
    batch_df = _read_incoming_batch(spark, args.batch, args.kind)
    outcomes_df = loads.validate_and_load(
        batch_df,
        store.table(table_name),
        store.rejects_path(table_name),
        store.constraints(table_name),
    )
    return loads.count_load_outcomes(outcomes_df)


def _intake(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new sales into a store from a landing directory, raw documents and a typed batch."""
    documents_df = args.documents and read_collection(
        spark, args.documents, TABLE_SCHEMAS["sale_documents"]
    )
    batch_df = args.batch and _read_incoming_batch(spark, args.batch, "sales")
    return intake.ingest_sales(
        SalesStore(spark, args.store), args.landing, documents_df, batch_df, args.format
    )


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a period's product updates, new customers and sale corrections to a store."""
    store = SalesStore(spark, args.store)
    store_update.update_store(
        store,
        *(
            _read_incoming_batch(spark, getattr(args, entity), entity)
            for entity in _STORE_TABLE_NAMES
        ),
    )
    store.publish_views()
    return store_update.get_store_metrics(store)


def _lookup(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Look up a store's current sales, customers or products by value and range filters."""
    table_name = _STORE_TABLE_NAMES[args.kind]

    def parse_value(field: str, raw_value: str) -> object:
        return {TIMESTAMP: datetime.fromisoformat, DOUBLE: float, INT: int}.get(
            TABLE_SCHEMAS[table_name][field].dataType, str
        )(raw_value)

    criteria = [
        (field, [parse_value(field, raw_value) for raw_value in raw_values])
        for field, *raw_values in args.values
    ]
    for field, *bounds in args.range:
        criteria.append(
            (
                field,
                Range(
                    *(parse_value(field, bound) if bound else None for bound in bounds)
                ),
            )
        )
    if len(dict(criteria)) < len(criteria):
        raise ValueError("give each field once")
    matched_df = lookup_rows(
        SalesStore(spark, args.store), table_name, **dict(criteria)
    )
    return matched_df.write.parquet(args.out) if args.out else matched_df


def _upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a batch of new and corrected rows into a store."""
    store = SalesStore(spark, args.store)
    table_name = _STORE_TABLE_NAMES[args.kind]
    batch_df = _read_incoming_batch(spark, args.batch, args.kind)
    merged_df = _UPSERTS[args.kind](
        batch_df,
        store.table(table_name),
        store.rejects_path(table_name),
        store.constraints(table_name).rules,
    )
    if args.database:
        store.publish_views(args.database)
    return merged_df.groupBy("origin").count()


def _update_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the total purchases of a store's customers."""
    store = SalesStore(spark, args.store)
    return updates.update_total_purchases(
        store.table("customer_data"), store.table("sales_data").read()
    )


def _refresh_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh a store's monthly summary after loading a batch of sales."""
    sales_df = SalesStore(spark, args.store).table("sales_data").read()
    summary = updates.get_or_create_monthly_summary(
        sales_df, f"{args.store}/monthly_summary"
    )
    return updates.refresh_monthly_summary(
        summary, sales_df, read_collection(spark, args.batch, SALES)
    )


def _update_price_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a batch of product updates to a store's price history. Run this before the first product upsert."""
    products_df = SalesStore(spark, args.store).table("product_data").read()
    batch_df = read_collection(spark, args.batch, INCOMING_PRODUCTS)
    return updates.update_price_history(
        products_df, batch_df, f"{args.store}/price_history"
    )


def _dedupe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate sales and write them to another table."""
    return updates.write_deduplicated_sales(
        read_collection(spark, args.source, SALES), args.target
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new files from a landing directory into a typed table."""
    return ingest_files(spark, args.landing, args.target, format=args.format)


def _sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize a store from a document database if needed, and write subsequently loaded rows back."""
    connect = DocumentDatabase.json_folder if args.json else DocumentDatabase.mongodb
    database = connect(spark, args.document_database)
    store = SalesStore(spark, args.store)
    return sync.sync_store(store, database)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job that updates its result table as Parquet files arrive in a directory."""
    extra_args = (
        [read_collection(spark, args.catalogue, PRODUCTS)] if args.catalogue else []
    )
    job = STREAMS[args.job](spark, args.folder, *extra_args)
    if args.once:
        return job.catch_up(args.source)
    job.start(args.source, args.interval).awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a built-in query on a data directory."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    return result_df.write.parquet(args.out) if args.out else result_df


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the selected subcommand's handler as ``run``."""
    parser = ArgumentParser(prog="tillwright", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str,
        handler: Command,
        description: str = "",
        /,
        **positionals: str | Sequence[str],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=description or handler.__doc__,
            description=description or handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_or_choices in positionals.items():
            if isinstance(help_or_choices, str):
                subparser.add_argument(arg_name, help=help_or_choices)
            else:
                subparser.add_argument(
                    arg_name,
                    choices=help_or_choices,
                    metavar=arg_name,
                    help=", ".join(help_or_choices),
                )
        return subparser

    source_help = "sales files, or a store's table"
    store_help = "the store's folder"
    batch_help = "the deliveries, as Parquet"
    for name, (_, description) in _REPORT_JOBS.items():
        subparser = add_command(
            name,
            _run_report,
            description,
            source=source_help,
            out_dir="the output folder",
        )
        subparser.add_argument(
            "--format", default="parquet", help="json, or any other Spark data source"
        )
        subparser.add_argument(
            "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
        )

    init_parser = add_command(
        "store-init", _init_store, data_dir="the data folder", store=store_help
    )
    init_parser.add_argument(
        "--strict", action="store_true", help="stop if the sources repeat a unique key"
    )
    sample_parser = add_command("sample-data", _load_sample_data, store=store_help)
    for option, default in {
        "products": 50,
        "customers": 500,
        "sales": 5000,
        "seed": DEFAULT_SEED,
    }.items():
        sample_parser.add_argument(
            f"--{option}", type=int, default=default, help="default: %(default)s"
        )
    add_command(
        "load", _load, kind=list(_STORE_TABLE_NAMES), batch=batch_help, store=store_help
    )
    upsert_parser = add_command(
        "upsert", _upsert, kind=list(_UPSERTS), batch=batch_help, store=store_help
    )
    for subparser in (init_parser, upsert_parser):
        subparser.add_argument(
            "--database", help="keep the views in this database of the Spark catalogue"
        )
    intake_parser = add_command("intake", _intake, store=store_help)
    intake_parser.add_argument("--landing", help="a landing folder")
    intake_parser.add_argument(
        "--format", choices=list(PARSERS), default="csv", help="of the landing files"
    )
    intake_parser.add_argument(
        "--documents", help="messages with a raw JSON body, as Parquet"
    )
    intake_parser.add_argument("--batch", help=batch_help)
    add_command(
        "update",
        _update,
        **dict.fromkeys(_STORE_TABLE_NAMES, batch_help),
        store=store_help,
    )
    lookup_parser = add_command(
        "lookup", _lookup, kind=list(_STORE_TABLE_NAMES), store=store_help
    )
    lookup_parser.add_argument(
        "--values", nargs="+", action="append", default=[], metavar=("FIELD", "VALUE")
    )
    lookup_parser.add_argument(
        "--range",
        nargs=3,
        action="append",
        default=[],
        metavar=("FIELD", "START", "END"),
    )
    add_command("update-totals", _update_totals, store=store_help)
    add_command("refresh-summary", _refresh_summary, batch=batch_help, store=store_help)
    add_command(
        "price-history", _update_price_history, batch=batch_help, store=store_help
    )
    add_command("dedupe", _dedupe, source=source_help, target="the new table's folder")
    ingest_parser = add_command(
        "ingest",
        _ingest,
        landing="the landing folder",
        target="the typed table's folder",
    )
    ingest_parser.add_argument("--format", choices=list(PARSERS), default="csv")
    sync_parser = add_command(
        "sync", _sync, document_database="the database's name", store=store_help
    )
    sync_parser.add_argument(
        "--json", action="store_true", help="the database is a folder of JSON lines"
    )

    stream_parser = add_command(
        "stream",
        _stream,
        job=list(STREAMS),
        source="where files arrive",
        folder="the job's own folder",
    )
    stream_parser.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )
    stream_parser.add_argument(
        "--interval", type=int, metavar="SECONDS", help="the time between micro-batches"
    )
    stream_parser.add_argument(
        "--catalogue", help="the product table, for category-hourly"
    )
    query_parser = add_command(
        "query", _query, name=sorted(all_queries()), data_dir="the data folder"
    )
    for subparser in (lookup_parser, query_parser):
        subparser.add_argument(
            "--out", help="write the result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is _stream and (STREAMS[args.job] is sales.CategoryHourly) != bool(
        args.catalogue
    ):
        parser.error("--catalogue is needed by category-hourly, and by no other job")
    result_df = args.run(
        SparkSession.getActiveSession() or build_session(master=args.master), args
    )
    if result_df is not None and args.show:
        result_df.show(args.show, truncate=False)
