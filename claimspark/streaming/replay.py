"""Replay an archived feed through a streaming job, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimspark.sources.scratch import create_scratch_dir
from claimspark.streaming.feed import read_feed, start, await_queries

StreamingJob = Callable[..., list[DataStreamWriter]]


def replay(
    archive: DataFrame,
    job: StreamingJob,
    out_dir: str,
    *tables: DataFrame,
    partitions: int | None = None,
) -> None:
    """Run ``job(stream, out_dir, *tables)`` over the archive, in three batches by received date.

    The job is stopped before the last batch and restarted from its checkpoint, so a replay also
    verifies checkpoint recovery. The checkpoint permanently fixes the state partition count at
    ``partitions``, which defaults to the session's shuffle partition count.
    """
    spark = archive.sparkSession
    input_dir = create_scratch_dir(spark, "inbox")
    *initial_filters, final_filter = _build_receipt_batch_filters(archive)

    def start_job(trigger_interval: str | None = None) -> list[StreamingQuery]:
        return start(
            spark,
            job(read_feed(spark, input_dir), out_dir, *tables),
            trigger_interval,
            partitions,
        )

    def write_input_batch(batch_filter: Column) -> None:
        archive.filter(batch_filter).write.parquet(input_dir, mode="append")

    queries = start_job(trigger_interval="0 seconds")
    try:
        for batch_filter in initial_filters:
            write_input_batch(batch_filter)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    write_input_batch(final_filter)
    await_queries(start_job())


def _build_receipt_batch_filters(archive: DataFrame) -> list[Column]:
    day = F.expr("unix_date(CAST(received_at AS DATE))")
    cutoffs = archive.agg(F.percentile_approx(day, [1 / 3, 2 / 3], 100)).first()[0]
    first_cutoff, second_cutoff = cutoffs or (0, 0)
    return [
        day <= first_cutoff,
        (day > first_cutoff) & (day <= second_cutoff),
        day > second_cutoff,
    ]
