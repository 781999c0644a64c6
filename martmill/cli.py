"""Load sales files, build the warehouse, publish the marts, and check the result."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from martmill.audits.reconcile import reconcile_raw_with_fact
from martmill.operators.scratch import scratch_scope
from martmill.plans import etl
from martmill.plans.settings import Targets, get_default_home, open_targets, read_source
from martmill.plans.verification import verify_targets
from martmill.publishing import exports, graph
from martmill.publishing.marts import MARTS
from martmill.publishing.partitioned_store import PartitionedStore
from martmill.ready_made import discover_queries
from martmill.schemas import RAW_SALES_SCHEMA
from martmill.session import start_session
from martmill.sources import csv
from martmill.sources.files import FILES_PER_BATCH, read_records
from martmill.sources.folder import BatchFolder, Folder, list_batch_names
from martmill.streaming.ingest import ingest_path
from martmill.warehouse import fact
from martmill.warehouse.model import open_warehouse, register_views

log = logging.getLogger("martmill")

Command = Callable[[SparkSession, argparse.Namespace], None]

_PREVIEW_ROWS = 50
_OUTPUT_HELP = "write the whole result here as Parquet instead of showing its start"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 if it succeeded and 1 if not."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session()
    try:
        with scratch_scope(spark):
            args.command(spark, args)
    except Exception:
        log.exception("The command failed")
        return 1
    return 0


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put the sound files of a delivery into the raw table, replacing one of the same name."""
    batch = BatchFolder(_get_raw_folder(spark, args), args.name)
    loaded = csv.load_records(read_records(spark, args.files), batch)
    loaded.report.filter("NOT accepted").show(_PREVIEW_ROWS, truncate=False)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add to the raw table the delivered files that no earlier ingest has seen."""
    folder = _get_raw_folder(spark, args)
    ingest_path(args.files, folder, args.every, args.files_per_batch).awaitTermination()


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the warehouse from the whole raw table and publish the six marts."""
    raw = _read_raw_table(spark, args)
    targets = _targets(spark, args)
    deliveries = list_batch_names(_get_raw_folder(spark, args), csv.RAW_TABLE)
    totals = etl.run_etl(raw, targets, args.run_id, deliveries)
    etl.summarize_run(raw, targets, totals).orderBy("table_name").show(truncate=False)


def add(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add one loaded delivery to the warehouse, keeping all ids, and publish the six marts."""
    raw = BatchFolder(_get_raw_folder(spark, args), args.name).read(
        csv.RAW_TABLE, RAW_SALES_SCHEMA
    )
    etl.run_incremental_load(raw, _targets(spark, args), args.name)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the six marts from the saved warehouse, without rebuilding it."""
    etl.run_publication(_targets(spark, args))


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that the last run finished, every link holds and the stores have the same marts."""
    targets = _targets(spark, args)
    verify_targets(targets)
    reconcile_raw_with_fact(
        _read_raw_table(spark, args), open_warehouse(targets.warehouse)["fact_sales"]
    ).show()


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the raw sales that match no fact row beside the raw table, and count them by reason."""
    warehouse = open_warehouse(_targets(spark, args).warehouse)
    rejected = fact.rejected_sales(_read_raw_table(spark, args), warehouse)
    saved = _get_raw_folder(spark, args).save(fact.QUARANTINE_TABLE, rejected)
    saved.groupBy(*fact.REJECTION_FLAGS).count().orderBy("count", ascending=False).show(
        _PREVIEW_ROWS
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the marts of the saved warehouse as documents, key-value records or a graph."""
    warehouse = open_warehouse(_targets(spark, args).warehouse)
    folder = Folder(spark, args.output)
    if args.shape == "documents":
        exports.export_documents(warehouse, folder)
    elif args.shape == "key-values":
        exports.export_key_values(warehouse, folder)
    else:
        nodes = graph.build_mart_graph(warehouse)
        graph.export_nodes(nodes, folder)
        graph.export_edges(nodes, folder)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over the warehouse tables and the published marts, under their names."""
    targets = _targets(spark, args)
    register_views(open_warehouse(targets.warehouse))
    store = targets.stores[args.store]
    read = store.prunable if isinstance(store, PartitionedStore) else store.read
    register_views({mart.name: read(mart) for mart in MARTS})
    _write_or_show(spark.sql(args.statement), args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a dataset folder."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)


def _get_home_folder(spark: SparkSession, args: argparse.Namespace) -> Folder:
    return Folder(spark, args.home or get_default_home(spark))


def _targets(spark: SparkSession, args: argparse.Namespace) -> Targets:
    return open_targets(_get_home_folder(spark, args))


def _get_raw_folder(spark: SparkSession, args: argparse.Namespace) -> Folder:
    return _get_home_folder(spark, args) / "raw"


def _read_raw_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_source(spark, _get_raw_folder(spark, args).path(csv.RAW_TABLE))


def _delivery_name(text: str) -> str:
    if text.isdigit():
        raise argparse.ArgumentTypeError(
            "plain numbers are kept for the batches of ingest"
        )
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martmill", description=__doc__)
    parser.add_argument(
        "--home",
        default=os.environ.get("MARTMILL_HOME"),
        help="shared folder for the raw table, the run status and every target not set otherwise "
        "(default: MARTMILL_HOME, or martmill/ in Spark's warehouse folder)",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def parser_of(command: Command) -> argparse.ArgumentParser:
        summary = command.__doc__
        own = commands.add_parser(command.__name__, help=summary, description=summary)
        own.set_defaults(command=command)
        return own

    own = parser_of(load)
    own.add_argument("files", help="folder or glob of CSV files")
    own.add_argument(
        "--name", type=_delivery_name, default="initial", help="the delivery's name"
    )

    own = parser_of(ingest)
    own.add_argument("files", help="folder or glob of CSV files")
    own.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    own.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, help="the rest waits"
    )

    parser_of(run).add_argument(
        "--run-id", help="repeat an id to resume that run after a failure"
    )
    parser_of(add).add_argument(
        "name", help="as given to load, or the number of a batch"
    )
    parser_of(publish)
    parser_of(verify)
    parser_of(quarantine)

    own = parser_of(export)
    own.add_argument("shape", choices=["documents", "key-values", "graph"])
    own.add_argument("output", help="folder for the export")

    own = parser_of(sql)
    own.add_argument("statement")
    own.add_argument(
        "--store", choices=["sorted", "keyed"], default="sorted", help="whose marts"
    )
    own.add_argument("--output", help=_OUTPUT_HELP)

    own = parser_of(query)
    names = sorted(discover_queries())
    own.add_argument("name", choices=names, metavar="name", help="%(choices)s")
    own.add_argument("data", help="folder with the dataset's Parquet tables")
    own.add_argument("--output", help=_OUTPUT_HELP)
    return parser
