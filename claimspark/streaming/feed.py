"""The streaming source for the claim feed, and the file and snapshot sinks used by its jobs."""

import json
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from claimspark.schemas import CLAIM_FEED
from claimspark.session import temporary_settings, get_unset_defaults
from claimspark.sources.files import SharedPath
from claimspark.sources.formats import scan
from claimspark.sources.store import PendingSnapshot, Store

# Deduplication state grows with the feed, so keep it in RocksDB rather than on the heap, and use
# changelog checkpointing to upload only each batch's changes. Explicit session settings take priority.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


def read_feed(
    spark: SparkSession, input_dir: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream claim messages from Parquet files arriving in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(CLAIM_FEED).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(input_dir)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate on ``message_id``, keeping the first delivery.

    Messages can arrive arbitrarily late, and a watermark would drop them. No watermark is set,
    at the cost of an eight-byte key per message in the state store.
    """
    return messages.dropDuplicates(["message_id"])


def append_to_files(df: DataFrame, out_dir: str, table: str) -> DataStreamWriter:
    """Return a writer that appends Parquet to ``<out_dir>/<table>`` via the exactly-once file sink.

    The schema is saved to a sidecar file so that the table can be read while still empty.
    """
    schema_file = _get_schema_path(df.sparkSession, out_dir, table)
    if not schema_file.exists():
        schema_file.create(df.schema.json().encode())
    return df.writeStream.format("parquet").options(
        path=f"{out_dir}/{table}", checkpointLocation=f"{out_dir}/checkpoints/{table}"
    )


def read_appended_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read the committed rows of a table written by ``append_to_files``."""
    schema = StructType.fromJson(
        json.loads(_get_schema_path(spark, out_dir, table).read_text())
    )
    return scan(spark, f"{out_dir}/{table}", schema)


def publish_each_batch(
    df: DataFrame,
    out_dir: str,
    name: str,
    write_batch: Callable[[PendingSnapshot, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that commits one snapshot per micro-batch to the store at ``out_dir``.

    Each snapshot records its batch ID, so retrying a batch after a crash is idempotent.
    Batch IDs are scoped to a checkpoint, so only one stream can write to a store.
    """
    store: Store | None = None

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal store
        store = store or Store(batch_df.sparkSession, out_dir)
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_query_id, last_batch_id = store.notes.get("last_batch", (query_id, -1))
        if query_id != last_query_id:
            raise RuntimeError(
                f"{out_dir} was written by a stream with another checkpoint."
            )
        if batch_id <= last_batch_id:
            # Already committed, but the batch must still run for Spark to save its state.
            batch_df.write.save(format="noop", mode="append")
            return
        with store.new_edition(last_batch=(query_id, batch_id)) as pending:
            write_batch(pending, batch_df)

    checkpoint_dir = f"{out_dir}/checkpoints/{name}"
    return df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def start(
    spark: SparkSession,
    writers: list[DataStreamWriter],
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start a job's writers on ``trigger_interval``, or with an available-now trigger if unset.

    ``state_partitions`` defaults to the session's shuffle partition count. It cannot be changed
    once the first checkpoint is written.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    # A query copies the session config at startup, so the settings can be restored right after.
    with _QUERY_START_LOCK, temporary_settings(
        spark, get_unset_defaults(spark, _STATE_STORE_SETTINGS) | shuffle_conf
    ):
        return [writer.trigger(**trigger).start() for writer in writers]


def await_queries(queries: list[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _get_schema_path(spark: SparkSession, out_dir: str, table: str) -> SharedPath:
    return SharedPath(spark, f"{out_dir}/{table}.schema.json")
