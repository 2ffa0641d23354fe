"""Write a stream to a store with exactly-once semantics.

Spark may replay a micro-batch after a restart. The batch ID is therefore committed in the same
transaction as the batch's rows, and replaying a committed batch is a no-op.

The jobs accept arbitrarily late data, so no watermark could expire their state. State that grows
with the data is kept in partitioned tables instead of the state store, and each batch reads and
rewrites only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gatecast.sources.store import Store, Transaction


def start_transactional_sink(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch of ``stream``, inside a transaction.

    With a trigger interval such as ``every="1 minute"`` the query keeps running; without one it stops
    after processing all available data. Progress is checkpointed in the store under ``name``.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            if txn.claim(f"stream {name}", batch_id):
                process_batch(txn, batch_df)
            else:
                # Stateful operators commit their state only when the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.root / f"_streams/{name}")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
        .start()
    )
