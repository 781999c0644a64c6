"""The end-to-end ETL pipeline: build the warehouse from raw sales and publish the marts."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martmill.audits.links import validate_fact_integrity
from martmill.incremental.deliveries import ingest_delivery
from martmill.operators.concurrency import map_concurrently
from martmill.operators.scratch import scratch_scope
from martmill.operators.sets import union_all
from martmill.operators.tally import (
    SummaryInput,
    TableTotals,
    summarize_tables,
    compute_totals,
)
from martmill.plans.settings import Targets
from martmill.publishing.marts import MARTS, Mart
from martmill.publishing.publish import PublishResult, copy_mart, publish_marts
from martmill.publishing.sorted_store import SortedStore
from martmill.sources import filesystem
from martmill.sources.folder import Folder, TableStore
from martmill.warehouse.build import build_warehouse
from martmill.warehouse.model import Warehouse, open_warehouse

log = logging.getLogger(__name__)

_STATUS_FILE = "last_run.json"


@dataclass(frozen=True)
class RunStatus:
    """Progress of the latest run. Only `succeeded` guarantees complete, consistent targets."""

    run_id: str
    built_from: Sequence[str] = ()
    warehouse_saved: bool = False
    published: Sequence[str] = ()
    succeeded: bool = False
    fact_rows: int | None = None
    in_sorted_store: Sequence[str] = ()


def run_etl(
    raw_df: DataFrame,
    targets: Targets,
    run_id: str | None = None,
    deliveries: Sequence[str] = (),
) -> dict[str, TableTotals]:
    """Build and save the warehouse, then publish the six marts from the saved tables.

    Failures propagate to the caller. Every step overwrites its output, so a failed run can be
    retried without cleanup. Reusing a `run_id` requires the same raw data and resumes that run: it
    reuses a saved, validated warehouse and skips marts already published to all stores. A mart
    written only to a folder-backed sorted store is copied from there.

    `deliveries` lists the deliveries included in `raw_df`, so `run_incremental_load` skips them.
    Returns the table totals computed during the run, for use by `summarize_run`.
    """
    run_id = run_id or uuid4().hex
    log.info("Run %s started", run_id)
    status, totals = last_run(targets), {}
    if status and status.run_id == run_id and status.warehouse_saved:
        log.info(
            "Reusing the warehouse and %d marts from this run", len(status.published)
        )
    else:
        status = RunStatus(run_id, built_from=deliveries)
        _save_status(targets, status)
        raw_totals = compute_totals(raw_df, "sale_total_price")
        log.info("Source rows: %d", raw_totals.row_count)
        _, fact_totals = build_and_validate_warehouse(
            raw_df, targets.warehouse, raw_totals.row_count
        )
        totals = {"raw_sales": raw_totals, "fact_sales": fact_totals}
        status = replace(status, warehouse_saved=True, fact_rows=fact_totals.row_count)
        _save_status(targets, status)
    _publish_pending_marts(targets, status)
    return totals


def run_incremental_load(
    raw_df: DataFrame, targets: Targets, delivery_name: str
) -> None:
    """Load a named delivery of raw sales into the saved warehouse and republish the six marts.

    Idempotent: rerunning after a success or a failure does not load duplicates.
    """
    if not isinstance(targets.warehouse, Folder):
        raise ValueError("Only a warehouse in a folder can be extended")
    status = _start_run_on_saved_warehouse(targets)
    if delivery_name not in status.built_from:
        ingest_delivery(targets.warehouse, raw_df, delivery_name)
    _publish_pending_marts(targets, status)


def run_publication(targets: Targets) -> None:
    """Publish the six marts from the saved warehouse without a rebuild, e.g. to a new store."""
    _publish_pending_marts(targets, _start_run_on_saved_warehouse(targets))


def build_and_validate_warehouse(
    raw_df: DataFrame, store: TableStore, row_count: int | None = None
) -> tuple[Warehouse, TableTotals]:
    """Build all sixteen tables, and fail unless each saved fact row matches all six dimensions.

    Returns the warehouse and the saved fact table's totals. `row_count` is for `raw_df`, if known.
    """
    with scratch_scope(raw_df.sparkSession):
        warehouse = build_warehouse(raw_df, store, row_count=row_count)
        return warehouse, validate_fact_integrity(warehouse)


def last_run(targets: Targets) -> RunStatus | None:
    """Return the status of the latest run on these targets, or None if there has been no run."""
    status_json = filesystem.read_text_file(
        targets.home.spark, targets.home.path(_STATUS_FILE)
    )
    return RunStatus(**json.loads(status_json)) if status_json else None


def summarize_run(
    raw_df: DataFrame, targets: Targets, totals: Mapping[str, TableTotals] | None = None
) -> DataFrame:
    """Return row counts and revenue for the raw table, the fact table and the sorted store's marts.

    Tables with precomputed `totals` from the run are not scanned again.
    """
    totals = totals or {}
    tables = [
        ("raw_sales", raw_df, "sale_total_price"),
        ("fact_sales", open_warehouse(targets.warehouse)["fact_sales"], "total_price"),
        *[
            (mart.name, targets.stores["sorted"].read(mart), mart.amount)
            for mart in MARTS
        ],
    ]
    tables_to_scan = [
        SummaryInput({"table_name": name}, df, amount_col)
        for name, df, amount_col in tables
        if name not in totals
    ]
    precomputed_dfs = [
        _build_summary_row(raw_df.sparkSession, name, total)
        for name, total in totals.items()
    ]
    return union_all([*precomputed_dfs, summarize_tables(tables_to_scan)])


def count_target_rows(targets: Targets) -> DataFrame:
    """Return `target, table_name, row_count` for each warehouse table and mart in the targets."""
    warehouse = open_warehouse(targets.warehouse)
    saved_tables = targets.warehouse.tables()
    tables = [
        ("warehouse", name, warehouse[name])
        for name in saved_tables
        if name in warehouse
    ]
    for target, store in targets.stores.items():
        store_tables = store.tables()
        tables += [
            (target, mart.name, store.read(mart))
            for mart in MARTS
            if mart.name in store_tables
        ]
    inputs = [
        SummaryInput({"target": target, "table_name": name}, df)
        for target, name, df in tables
    ]
    return summarize_tables(inputs).drop("revenue")


def _build_summary_row(
    spark: SparkSession, table_name: str, totals: TableTotals
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        lit(table_name).alias("table_name"),
        lit(totals.row_count).cast("long").alias("row_count"),
        lit(totals.revenue).cast("double").alias("revenue"),
    )


def _start_run_on_saved_warehouse(targets: Targets) -> RunStatus:
    previous_status = last_run(targets)
    if not (previous_status and previous_status.warehouse_saved):
        raise ValueError("No run has saved a whole warehouse to these targets")
    status = RunStatus(uuid4().hex, previous_status.built_from, warehouse_saved=True)
    _save_status(targets, status)
    return status


def _publish_pending_marts(targets: Targets, status: RunStatus) -> None:
    """Publish the run's pending marts from the reloaded warehouse and save its final status."""
    warehouse = open_warehouse(targets.warehouse)
    published = list(status.published)
    pending = [mart for mart in MARTS if mart.name not in published]
    in_sorted_store = _find_reusable_sorted_marts(targets, status)
    to_copy = [mart for mart in pending if mart.name in in_sorted_store]
    to_compute = [mart for mart in pending if mart.name not in in_sorted_store]

    def mark_published(mart: Mart) -> None:
        published.append(mart.name)

    def mark_stored(result: PublishResult) -> None:
        if result.store_name == "sorted":
            in_sorted_store.append(result.mart.name)

    def copy_from_sorted_store(mart: Mart) -> None:
        copy_mart(mart, "sorted", targets.stores)
        mark_published(mart)

    try:
        map_concurrently(targets.home.spark, copy_from_sorted_store, to_copy)
        publish_marts(
            warehouse, targets.stores, to_compute, mark_published, mark_stored
        )
        log.info("Fact rows: %d", status.fact_rows or warehouse["fact_sales"].count())
    except Exception:
        _save_status(
            targets,
            replace(status, published=published, in_sorted_store=in_sorted_store),
        )
        raise
    _save_status(targets, replace(status, published=published, succeeded=True))
    log.info("Run %s finished", status.run_id)


def _find_reusable_sorted_marts(targets: Targets, status: RunStatus) -> list[str]:
    """Return the marts this run wrote to the sorted store that can be read back losslessly.

    A database may have cast values to its own column types, so only a folder store qualifies.
    """
    store = targets.stores.get("sorted")
    if not isinstance(store, SortedStore):
        return []
    return [name for name in status.in_sorted_store if store.folder.exists(name)]


def _save_status(targets: Targets, status: RunStatus) -> None:
    path = targets.home.path(_STATUS_FILE)
    filesystem.write_text_file(targets.home.spark, path, json.dumps(asdict(status)))
