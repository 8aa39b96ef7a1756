"""Named queries that replay the claim feed through a streaming job and return its output."""

from math import isqrt

from pyspark.sql import DataFrame, SparkSession

from claimspark.session import estimate_size_bytes, get_shuffle_partitions
from claimspark.sources.scratch import create_scratch_dir
from claimspark.sources.store import Store
from claimspark.sources.tables import read_tables
from claimspark.streaming import landing, monitors
from claimspark.streaming.feed import read_appended_table
from claimspark.streaming.replay import StreamingJob, replay

_PARTITION_BYTES = 512 * 1024


def stream_ingest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every claim message exactly once, with its received date."""
    out_dir = _run_replay(spark, data_dir, landing.land_messages)
    return read_appended_table(spark, out_dir, "messages")


def stream_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming claim to its provider and append it to the flat export."""
    out_dir = _run_replay(
        spark, data_dir, landing.export_flat_claims, "providers", "claim_feed"
    )
    return read_appended_table(spark, out_dir, "claims_flat")


def stream_charge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming claims whose charges exceed three times the stored mean for their DRG."""
    out_dir = _run_replay(spark, data_dir, landing.raise_charge_alerts, "claims")
    return read_appended_table(spark, out_dir, "alerts")


def stream_state_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the readmissions-by-state report, retracting corrected or voided claims."""
    out_dir = _run_replay(
        spark, data_dir, monitors.track_state_readmissions, "providers"
    )
    return Store(spark, out_dir).read("readmissions_by_state")


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages, voids, late arrivals, providers and payments by submission date."""
    out_dir = _run_replay(spark, data_dir, monitors.track_daily_intake)
    return Store(spark, out_dir).read("daily_intake")


def stream_rolling_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each diagnosis category's readmission rate over sliding seven-day windows."""
    out_dir = _run_replay(spark, data_dir, monitors.track_rolling_readmissions)
    return Store(spark, out_dir).read("rolling_readmissions")


def _run_replay(
    spark: SparkSession, data_dir: str, job: StreamingJob, *static_tables: str
) -> str:
    feed, *tables = read_tables(spark, data_dir, "claim_feed", *static_tables)
    out_dir = create_scratch_dir(spark, "stream")
    # This checkpoint is never resumed with a larger feed, so a small feed needs few state partitions.
    replay(feed, job, out_dir, *tables, partitions=_choose_state_partitions(feed))
    return out_dir


def _choose_state_partitions(feed: DataFrame) -> int:
    """Choose enough state partitions to use all cores, then scale with the square root of feed size.

    Every stateful task reports a metric for every state partition, so per-batch metrics grow
    quadratically with the partition count. The square root keeps them linear in the feed size.
    """
    spark = feed.sparkSession
    partitions_by_size = estimate_size_bytes(feed) // _PARTITION_BYTES + 1
    target_partitions = max(
        spark.sparkContext.defaultParallelism, isqrt(partitions_by_size)
    )
    return min(target_partitions, partitions_by_size, get_shuffle_partitions(spark))
