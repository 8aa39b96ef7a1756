"""Claim feed health checks: data quality per sender and distribution drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.scalars import percent
from claimspark.operators.versions import (
    CLAIM_VERSION_COLUMNS,
    IS_LATE,
    get_latest_claim_messages,
)
from claimspark.schemas import CLAIMS

# Binning expression for each monitored column. Numeric columns use power-of-two bins.
DRIFT_BINS = {
    "drg_code": "drg_code",
    "diagnosis_category": "diagnosis_category",
    "patient_age_group": "patient_age_group",
    **{
        column: f"length(bin(floor({column})))"
        for column in ("total_discharges", "avg_covered_charges", "avg_total_payments")
    },
}


def sender_quality(messages: DataFrame) -> DataFrame:
    """Count each provider's messages that are duplicated, late or missing a claim id.

    A redelivery repeats a message id. A resend repeats a submission under a new message id.
    """
    submission_struct = f"struct(submitted_at, is_void, {', '.join(CLAIMS.names)})"
    return (
        messages.groupBy(*messages.columns)
        .count()
        .groupBy("provider_id")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("sum(count - 1) AS redeliveries"),
            F.expr(f"count(*) - count(DISTINCT {submission_struct}) AS resends"),
            F.expr("count_if(claim_id IS NULL) AS unkeyed_messages"),
            F.expr(f"count_if({IS_LATE}) AS late_messages"),
        )
        .withColumn("late_pct", percent("late_messages", "messages"))
    )


def feed_drift(claims: DataFrame, messages: DataFrame) -> DataFrame:
    """Measure drift between the feed's latest claims and the stored claims, per monitored column.

    ``stability_index`` is the population stability index over ``DRIFT_BINS``, smoothed by adding
    0.5 to every bin count. By convention, below 0.1 is stable and above 0.25 needs investigation.
    """
    bin_exprs = [
        f"CAST({expr} AS STRING) AS {name}" for name, expr in DRIFT_BINS.items()
    ]
    versions = messages.selectExpr(
        "claim_id", *CLAIM_VERSION_COLUMNS, "is_void", *bin_exprs
    )
    incoming = get_latest_claim_messages(versions).filter("NOT is_void")
    combined = claims.selectExpr("false AS is_new", *bin_exprs).union(
        incoming.selectExpr("true", *DRIFT_BINS)
    )
    return (
        combined.unpivot("is_new", list(DRIFT_BINS), "column_name", "bin")
        .groupBy("column_name", "bin")
        .agg(
            F.expr("count_if(NOT is_new) + 0.5D AS old"),
            F.expr("count_if(is_new) + 0.5D AS new"),
        )
        .groupBy("column_name")
        .agg(
            F.expr("count(*) AS bins"),
            # The totals in the log term cancel out, so no extra pass is needed to compute shares.
            F.expr(
                """sum(new * ln(new / old)) / sum(new) - sum(old * ln(new / old)) / sum(old)
                   AS stability_index"""
            ),
        )
    )
