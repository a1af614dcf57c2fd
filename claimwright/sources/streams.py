"""Helpers for running streams with the `availableNow` trigger and idempotent sinks."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from claimwright.sources.tables import KeyedTable, Table

BatchHandler = Callable[[DataFrame, str], object]

# No job drops late rows, so state grows with the data and belongs on disk rather than the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def drain(
    stream: DataFrame, checkpoint: str, handler: BatchHandler, mode: str = "append"
) -> None:
    """Process all data available since the last checkpoint, then stop.

    `handler` receives each micro-batch and an idempotency token. The token is reused only when that
    batch is replayed, never by a stream with a new checkpoint. If the handler raises, the original
    exception is propagated to the caller and the batch remains uncommitted.
    """
    query_id: Future[str] = Future()
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df, f"{query_id.result()}_{batch_id}")
        except Exception as error:
            errors.append(error)
            raise

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    with _use_state_store_defaults(stream.sparkSession):
        query = writer.option("checkpointLocation", checkpoint).start()
        query_id.set_result(query.id)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise


def drain_into(
    stream: DataFrame,
    checkpoint: str,
    table: Table,
    mode: str = "update",
    then: BatchHandler | None = None,
) -> None:
    """Write all available stream data to `table`, upserting if it is keyed and appending otherwise.

    The `then` callback receives each batch's written rows so it can update derived tables.
    """

    def write_batch(batch_df: DataFrame, token: str) -> None:
        if table.has_write(token):
            # Spark only commits a batch's state if the batch is evaluated, even on replay.
            batch_df.write.format("noop").mode("append").save()
        if isinstance(table, KeyedTable):
            written_df = table.upsert(batch_df, token, check_keys=False)
        else:
            written_df = table.append(batch_df, token)
        if then:
            then(written_df, token)

    drain(stream, checkpoint, write_batch, mode)
    table.compact_if_due()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
