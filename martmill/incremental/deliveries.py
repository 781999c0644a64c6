"""Exactly-once loading of raw sales deliveries into the saved warehouse."""

import json
import logging

from pyspark.sql import DataFrame

from martmill.operators.ordering import get_next_id
from martmill.sources import filesystem
from martmill.sources.folder import Folder
from martmill.warehouse.build import extend_warehouse
from martmill.warehouse.model import Warehouse, open_warehouse

log = logging.getLogger(__name__)

# Maps each delivery to its first sale id. Stored with the fact table so that a rebuild resets it.
_LEDGER_PATH = "fact_sales/_deliveries.json"


def ingest_delivery(folder: Folder, raw_df: DataFrame, delivery_name: str) -> Warehouse:
    """Append the raw sales to the warehouse in `folder`, unless the delivery is already loaded.

    The delivery is recorded in the ledger before any data is written, and counts as committed once
    the fact table reaches its first sale id. A failed call is therefore safe to retry, whether it
    failed before or after the fact append.
    """
    warehouse = open_warehouse(folder)
    next_id = get_next_id(warehouse["fact_sales"], "sale_id")
    ledger = json.loads(
        filesystem.read_text_file(folder.spark, folder.path(_LEDGER_PATH)) or "{}"
    )
    committed = {
        name: first_id for name, first_id in ledger.items() if first_id < next_id
    }
    if delivery_name in committed:
        log.info("Delivery %s is in the warehouse already", delivery_name)
        return warehouse

    def record_delivery(first_id: int) -> None:
        ledger_json = json.dumps({**committed, delivery_name: first_id})
        filesystem.write_text_file(folder.spark, folder.path(_LEDGER_PATH), ledger_json)

    record_delivery(next_id)
    warehouse = extend_warehouse(raw_df, folder, delivery=len(committed) + 1)
    # Commit explicitly: if all its sales are deferred, the fact table never reaches the first id.
    record_delivery(0)
    return warehouse
