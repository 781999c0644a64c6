"""Run a handler on each micro-batch with `foreachBatch`, producing replay-safe results.

After a restart, Spark replays the batch that it had not yet committed. Every handler must therefore
be idempotent, either by overwriting the batch's own partition or by storing totals rather than
increments.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martmill.operators.scratch import scratch_scope
from martmill.sources.folder import Folder

_CHECKPOINT_DIR = "_progress"


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: Folder,
    output_mode: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and its ID, checkpointing to `folder`.

    With a `trigger_interval` such as '1 minute', the query runs until it is stopped. Without one,
    it processes all available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(folder.spark):
            if output_mode != "append":
                # Materialize first: each action on an aggregation's output would update its
                # state again.
                batch_df = Folder(folder.spark).save("batch", batch_df)
            batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", folder.path(_CHECKPOINT_DIR))
        .trigger(**trigger)
        .start()
    )
