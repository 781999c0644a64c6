"""Post-run verification that the targets are complete and consistent."""

import logging
from collections.abc import Iterator
from itertools import pairwise

from martmill.audits import links, published
from martmill.plans.etl import last_run
from martmill.plans.settings import Targets
from martmill.publishing.marts import MARTS
from martmill.reports.products import with_shared_products_sold
from martmill.warehouse.model import Warehouse, open_warehouse

log = logging.getLogger(__name__)


class VerificationError(RuntimeError):
    """Raised when the targets are incomplete or inconsistent."""


def verify_targets(targets: Targets) -> None:
    """Verify the targets, raising a `VerificationError` that lists every failed check.

    The last run must have succeeded, every foreign key must resolve, and all stores must contain
    identical, non-empty marts.
    """
    status = last_run(targets)
    if not (status and status.succeeded):
        raise VerificationError("The last run did not finish")
    warehouse = with_shared_products_sold(open_warehouse(targets.warehouse))
    if errors := [
        *_find_foreign_key_errors(warehouse),
        *_find_store_errors(targets, warehouse),
    ]:
        raise VerificationError("; ".join(errors))


def _find_foreign_key_errors(warehouse: Warehouse) -> Iterator[str]:
    if orphan_count := links.count_orphan_fact_rows(warehouse).first().broken_fk_rows:
        yield f"fact_sales has {orphan_count} broken rows"
    for row in (
        links.audit_dimension_foreign_keys(warehouse)
        .filter("broken_rows > 0")
        .collect()
    ):
        yield f"{row.link} has {row.broken_rows} broken rows"


def _find_store_errors(targets: Targets, warehouse: Warehouse) -> Iterator[str]:
    non_empty_marts = {mart.name: mart for mart in MARTS}
    for store_name, store in targets.stores.items():
        for row in published.build_mart_inventory(store, warehouse).collect():
            log.info("%s store, %s: %d rows", store_name, row.report, row.row_count)
            if not row.has_rows:
                non_empty_marts.pop(row.report, None)
                yield f"{row.report} has no rows in the {store_name} store"
    for mart in non_empty_marts.values():
        for left_store, right_store in pairwise(targets.stores.values()):
            if diff_count := published.diff_mart_across_stores(
                mart, left_store, right_store
            ).count():
                yield f"{mart.name} differs between the stores in {diff_count} rows"
