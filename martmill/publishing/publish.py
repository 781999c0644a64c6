"""Compute each mart once and write the same rows to every store."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from martmill.operators.concurrency import map_concurrently
from martmill.operators.scratch import materialize, scratch_scope
from martmill.operators.tally import SummaryInput, summarize_tables
from martmill.publishing.marts import MARTS, Mart
from martmill.reports.products import with_shared_products_sold
from martmill.schemas import DOUBLE, LONG, TEXT, conform_to_schema, build_schema
from martmill.warehouse.model import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_SUMMARY_SCHEMA = build_schema(
    report=TEXT, store=TEXT, row_count=LONG, revenue=DOUBLE, rejected_rows=LONG
)


class ReportStore(Protocol):
    """Interface for a store that marts are published to."""

    def replace(self, mart: Mart, df: DataFrame) -> int:
        """Create or overwrite the mart and return the number of rejected rows."""

    def read(self, mart: Mart) -> DataFrame:
        """Read the published mart."""

    def tables(self) -> list[str]:
        """Return the names of the tables in the store."""


@dataclass(frozen=True)
class PublishResult:
    """The result of publishing one mart to one store."""

    mart: Mart
    store_name: str
    store: ReportStore
    rejected_rows: int


def for_each_mart(
    warehouse: Warehouse,
    func: Callable[[Mart, DataFrame], Result],
    marts: Sequence[Mart] = MARTS,
) -> list[Result]:
    """Compute the marts concurrently and call `func` with each mart and its DataFrame."""
    spark = warehouse["fact_sales"].sparkSession
    shared_warehouse = with_shared_products_sold(warehouse)
    return map_concurrently(
        spark, lambda mart: func(mart, mart.compute(shared_warehouse)), marts
    )


def publish_marts(
    warehouse: Warehouse,
    stores: Mapping[str, ReportStore],
    marts: Sequence[Mart] = MARTS,
    on_published: Callable[[Mart], None] = lambda mart: None,
    on_stored: Callable[[PublishResult], None] = lambda result: None,
) -> list[PublishResult]:
    """Overwrite the marts in each store, writing to the stores in the order given.

    Publishing does not depend on a store's previous contents, so it is safe to retry on failure.
    `on_published` is called once a mart is written to all stores and can be skipped on a retry.
    `on_stored` is called after each write to a single store.
    """

    def publish_mart(mart: Mart, df: DataFrame) -> list[PublishResult]:
        observation, results = Observation(), []
        df = materialize(df.observe(observation, count("*").alias("rows")))
        for name, store in stores.items():
            results.append(PublishResult(mart, name, store, store.replace(mart, df)))
            on_stored(results[-1])
        log.info("Published %s: %d rows", mart.name, observation.get["rows"])
        on_published(mart)
        return results

    with scratch_scope(warehouse["fact_sales"].sparkSession):
        return [
            result
            for results in for_each_mart(warehouse, publish_mart, marts)
            for result in results
        ]


def copy_mart(mart: Mart, source: str, stores: Mapping[str, ReportStore]) -> None:
    """Copy a mart from the `source` store to the other stores without recomputing it.

    The `source` store must hold the complete mart.
    """
    df = stores[source].read(mart)
    with scratch_scope(df.sparkSession):
        for name, store in stores.items():
            if name != source:
                store.replace(mart, df)
    log.info("Published %s: %d rows", mart.name, df.count())


def summarize_publish_results(results: Sequence[PublishResult]) -> DataFrame:
    """Return the stored row count, revenue and rejected row count for each mart and store."""

    def to_summary_input(result: PublishResult) -> SummaryInput:
        mart = result.mart
        rejected_count = result.rejected_rows
        labels = {
            "report": mart.name,
            "store": result.store_name,
            "rejected_rows": rejected_count,
        }
        return SummaryInput(labels, result.store.read(mart), mart.amount)

    return conform_to_schema(
        summarize_tables([to_summary_input(result) for result in results]),
        _SUMMARY_SCHEMA,
    )
