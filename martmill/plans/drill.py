"""Fault injection for the worst-case restart: a mart is written to one store but not the other."""

import logging
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame

from martmill.plans.etl import last_run, run_etl
from martmill.plans.settings import Targets
from martmill.publishing.marts import TIME_SALES, Mart
from martmill.publishing.publish import ReportStore

log = logging.getLogger(__name__)


class SimulatedOutageError(RuntimeError):
    """The failure injected during a restart drill."""


@dataclass(frozen=True)
class FaultInjectingStore:
    """A store wrapper that raises an error when `failing_mart` is written."""

    store: ReportStore
    failing_mart: Mart

    def replace(self, mart: Mart, df: DataFrame) -> int:
        if mart is self.failing_mart:
            raise SimulatedOutageError(f"The store did not take {mart.name}")
        return self.store.replace(mart, df)

    def read(self, mart: Mart) -> DataFrame:
        return self.store.read(mart)

    def tables(self) -> list[str]:
        return self.store.tables()


def run_restart_drill(
    raw_df: DataFrame, targets: Targets, mart: Mart = TIME_SALES
) -> None:
    """Fail a run when `mart` is written to the keyed store, then restart it on the same targets."""
    run_id = f"drill-{uuid4().hex}"
    faulty_stores = {
        **targets.stores,
        "keyed": FaultInjectingStore(targets.stores["keyed"], mart),
    }
    try:
        run_etl(raw_df, replace(targets, stores=faulty_stores), run_id)
    except SimulatedOutageError as exc:
        log.info("Run %s stopped as planned: %s", run_id, exc)
    if last_run(targets).succeeded:
        raise RuntimeError("The run reported success although a store had failed")
    run_etl(raw_df, targets, run_id)
