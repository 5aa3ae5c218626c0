"""Shared streaming helpers for event deduplication and checkpointed query execution."""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.scale import is_valid_rating
from halfstar.session import is_local
from halfstar.sources.dataset import Dataset
from halfstar.sources.tables import Store
from halfstar.sources.workspace import materialize, scratch_scope

BatchHandler = Callable[[int, DataFrame], object]

# An event may be redelivered at any time, so its id is never evicted from state. RocksDB keeps
# that state on disk instead of on the executor heap, and uploads only each batch's changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Starting a query temporarily changes the session config, so only one thread may do it at a time.
_query_start_lock = threading.Lock()


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate an event stream by ``event_id``.

    Streaming deduplication shuffles all duplicates of an event to one task. Each Arrow batch is
    therefore deduplicated map-side first, so a burst of redeliveries never reaches the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["event_id"].to_numpy(), return_index=True)[1]
            )

    return events_df.mapInArrow(deduplicate_batches, events_df.schema).dropDuplicates(
        ["event_id"]
    )


def read_valid_events(dataset: Dataset, files_per_batch: int | None) -> DataFrame:
    """Return a deduplicated stream of valid rating events."""
    return deduplicate_events(
        dataset.stream("rating_events", files_per_batch).filter(is_valid_rating())
    )


def process_available_batches(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Resume from the named checkpoint, pass each available micro-batch to ``handler``, then stop.

    After an interruption the last batch is replayed with the same id, so ``handler`` must write
    idempotently by batch id. A batch of a stateful stream must be consumed exactly once and in
    full; ``with_materialized_batch`` ensures this.
    """
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.path(f"checkpoints/{checkpoint_name}"))
        .trigger(availableNow=True)
    )
    with _query_start_lock, _apply_state_store_defaults(stream_df.sparkSession):
        query = writer.foreachBatch(
            lambda batch_df, batch_id: handler(batch_id, batch_df)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def with_materialized_batch(spark: SparkSession, handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` to run on a materialized copy of each batch in the ``spark`` session.

    The handler can then read the batch repeatedly, and its joins use adaptive query execution,
    which is disabled in the stream's own session. The copy and the handler's intermediate tables
    are deleted after each batch.
    """

    def handle_materialized_batch(batch_id: int, batch_df: DataFrame) -> None:
        with scratch_scope(spark):
            handler(batch_id, materialize(batch_df, spark))

    return handle_materialized_batch


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies them when it starts."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 has no benefit locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
