"""Append-only streaming jobs: message ingestion, the flat export and charge alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimspark.functions.aggregates import group_mean
from claimspark.functions.scalars import to_cents
from claimspark.operators.joins import join_dimension
from claimspark.plans.reports import select_flat_columns
from claimspark.sources.store import Store
from claimspark.streaming.feed import append_to_files, deduplicate_messages

_MESSAGES_PER_CHUNK = 250_000


def land_messages(messages: DataFrame, out_dir: str) -> list[DataStreamWriter]:
    """Append deduplicated messages to the ``messages`` table, partitioned by ``received_date``.

    Messages with a null claim ID go to ``unkeyed_messages``.
    """
    keyed_df = (
        deduplicate_messages(messages.filter("claim_id IS NOT NULL")).withColumn(
            "received_date", F.col("received_at").cast("date")
        )
        # Write one file for a low-volume day, and spread a high-volume day across tasks by chunk.
        .repartition("received_date", F.expr(f"message_id div {_MESSAGES_PER_CHUNK}"))
    )
    unkeyed_df = deduplicate_messages(messages.filter("claim_id IS NULL"))
    return [
        append_to_files(keyed_df, out_dir, "messages").partitionBy("received_date"),
        append_to_files(unkeyed_df, out_dir, "unkeyed_messages"),
    ]


def export_flat_claims(
    messages: DataFrame, out_dir: str, providers: DataFrame, earlier_claims: DataFrame
) -> list[DataStreamWriter]:
    """Append each non-void claim version with a matching provider to ``claims_flat``.

    ``earlier_claims`` is only used to detect skewed provider keys, for salting the join if
    ``providers`` is too large to broadcast.
    """
    claim_versions = deduplicate_messages(
        messages.filter("NOT is_void AND claim_id IS NOT NULL")
    )
    joined_df = join_dimension(
        claim_versions,
        providers,
        ["provider_id"],
        spread_by="message_id",
        typical_facts=earlier_claims,
    )
    flat_df = select_flat_columns(joined_df, "message_id", "submitted_at")
    return [append_to_files(flat_df, out_dir, "claims_flat")]


def raise_charge_alerts(
    messages: DataFrame, out_dir: str, claims: DataFrame, multiple: int = 3
) -> list[DataStreamWriter]:
    """Append messages whose charges exceed ``multiple`` times their DRG's baseline to ``alerts``.

    The baseline is the mean positive charge in ``claims``. It is persisted on the first run and
    reused across restarts. Only alerts are deduplicated, which keeps the state small.
    """
    store = Store(claims.sparkSession, out_dir)
    if "baselines" not in store:
        billed_claims = claims.filter(
            "drg_code IS NOT NULL AND avg_covered_charges > 0"
        )
        mean_charge = group_mean("avg_covered_charges").alias("baseline")
        store.publish({"baselines": billed_claims.groupBy("drg_code").agg(mean_charge)})
    alerts = (
        messages.filter("NOT is_void")
        .join(store.read("baselines"), "drg_code")
        .filter(to_cents("avg_covered_charges") > to_cents("baseline") * multiple)
        .select(
            "message_id",
            "claim_id",
            "provider_id",
            "drg_code",
            "avg_covered_charges",
            "baseline",
        )
    )
    return [append_to_files(deduplicate_messages(alerts), out_dir, "alerts")]
