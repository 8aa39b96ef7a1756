"""Streaming reports over the claim feed, each committed to a store after every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimspark.functions.aggregates import group_total, pooled_rate, weighted_total
from claimspark.operators.totals import (
    to_signed_totals,
    aggregate_totals,
    aggregate_totals_by_attribute,
)
from claimspark.operators.versions import CLAIM_VERSION_COLUMNS, IS_LATE
from claimspark.plans.reports import state_readmissions
from claimspark.schemas import AMOUNT_COLUMNS
from claimspark.sources.store import PendingSnapshot
from claimspark.streaming.feed import deduplicate_messages, publish_each_batch

_SUBMITTED_DATE = "CAST(submitted_at AS DATE) AS submitted_date"
_NUM_SALTS = 61


def track_state_readmissions(
    messages: DataFrame, out_dir: str, providers: DataFrame
) -> list[DataStreamWriter]:
    """Incrementally maintain ``readmissions_by_state`` from the latest version of each claim.

    The state store holds each claim's versions. A batch reads only its own claims, retracts the
    versions it supersedes, and applies the delta to one row of totals per US state, so its cost
    does not grow with the feed's history. ``providers`` must not change across restarts.
    """

    def apply_deltas(pending: PendingSnapshot, deltas: DataFrame) -> None:
        signed_totals = to_signed_totals(deltas, "sign", "provider_id")
        totals = aggregate_totals_by_attribute(signed_totals, providers, "state")
        if "state_totals" in pending:
            totals = aggregate_totals(
                totals.unionByName(pending.read("state_totals")), "state"
            )
        # Avoid coalesce(1): one task would aggregate every partition, with a buffer for each.
        pending.write("state_totals", totals.filter("claims > 0").repartition(1))
        pending.write(
            "readmissions_by_state", state_readmissions(pending.read("state_totals"))
        )

    writer = publish_each_batch(
        _build_signed_deltas(messages), out_dir, "readmissions_by_state", apply_deltas
    )
    return [writer.outputMode("update")]


def _build_signed_deltas(messages: DataFrame) -> DataFrame:
    """For each claim in a batch, emit its latest version (``sign`` 1) and retract the prior one (-1)."""
    value_columns = (
        "is_void",
        "provider_id",
        "total_discharges",
        "readmitted_30day",
        *AMOUNT_COLUMNS,
    )
    version = F.struct(*CLAIM_VERSION_COLUMNS, *value_columns).alias("version")
    # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
    delivery = F.struct(version, F.current_timestamp().alias("batch"))
    return (
        messages.filter("claim_id IS NOT NULL")
        .select("claim_id", delivery.alias("delivery"))
        .groupBy("claim_id")
        .agg(F.collect_set("delivery").alias("seen"))
        .selectExpr(
            "array_max(seen.version) AS latest",
            "array_max(filter(seen, one -> one.batch != current_timestamp()).version) AS displaced",
        )
        .selectExpr("stack(2, 1, latest, -1, displaced) AS (sign, version)")
        .filter("NOT version.is_void")
        .select("sign", "version.*")
    )


def track_daily_intake(messages: DataFrame, out_dir: str) -> list[DataStreamWriter]:
    """Maintain ``daily_intake``: totals per submission date, including all late arrivals.

    A message is late if it was received more than 24 hours after it was submitted.
    """
    unique_messages = deduplicate_messages(
        messages.selectExpr(
            "message_id",
            _SUBMITTED_DATE,
            "is_void",
            f"{IS_LATE} AS is_late",
            "IF(is_void, NULL, avg_total_payments) AS payment",
            "total_discharges",
        )
    )
    # Streaming does not support distinct counts, so emit one row per provider and day instead.
    # Streaming deduplication has no map-side combine, so a salted first pass mitigates key skew.
    unique_provider_days = (
        messages.selectExpr(
            _SUBMITTED_DATE, "provider_id", f"pmod(message_id, {_NUM_SALTS}) AS salt"
        )
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )
    intake = (
        unique_messages.unionByName(unique_provider_days, allowMissingColumns=True)
        .groupBy("submitted_date")
        .agg(
            F.count("message_id").alias("messages"),
            F.count_if("is_void").alias("voids"),
            F.count_if("is_late").alias("late_messages"),
            F.count("provider_id").alias("active_providers"),
            weighted_total("payment", "total_discharges").alias("submitted_payments"),
        )
    )

    def overwrite_report(pending: PendingSnapshot, days: DataFrame) -> None:
        pending.write("daily_intake", days)

    return [
        publish_each_batch(
            intake, out_dir, "daily_intake", overwrite_report
        ).outputMode("complete")
    ]


def track_rolling_readmissions(
    messages: DataFrame, out_dir: str, days: int = 7
) -> list[DataStreamWriter]:
    """Maintain ``rolling_readmissions``: each category's rate over windows that slide by one day.

    The state store holds one row per day and category. These daily totals, rather than individual
    messages, are exploded into the overlapping windows.
    """
    submissions = messages.filter("NOT is_void").selectExpr(
        "message_id",
        _SUBMITTED_DATE,
        "diagnosis_category",
        "total_discharges",
        "readmitted_30day",
    )
    daily_totals = (
        deduplicate_messages(submissions)
        .groupBy("submitted_date", "diagnosis_category")
        .agg(
            F.count("*").alias("messages"),
            group_total("total_discharges").alias("patients"),
            group_total("readmitted_30day").alias("readmissions"),
        )
    )

    def overwrite_report(pending: PendingSnapshot, totals: DataFrame) -> None:
        window_starts = F.expr(
            f"explode(sequence(submitted_date - {days - 1}, submitted_date))"
        )
        rolling_rates = (
            totals.withColumn("window_start", window_starts)
            .groupBy("window_start", "diagnosis_category")
            .agg(
                group_total("messages").alias("messages"),
                group_total("patients").alias("total_patients"),
                pooled_rate("readmissions", "patients").alias("readmit_rate_pct"),
            )
        )
        pending.write("rolling_readmissions", rolling_rates)

    writer = publish_each_batch(
        daily_totals, out_dir, "rolling_readmissions", overwrite_report
    )
    return [writer.outputMode("complete")]
