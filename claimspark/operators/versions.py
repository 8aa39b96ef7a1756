"""Resolve the latest version of a claim or provider, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that define version order, most significant first.
CLAIM_VERSION_COLUMNS = ("submitted_at", "message_id")
PROVIDER_VERSION_COLUMNS = ("changed_at", "change_id")

IS_LATE = "received_at > submitted_at + INTERVAL 24 HOURS"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_cols``. Null versions are the oldest.

    Partial aggregation keeps one row per key in each task before the shuffle, however many versions
    a key has.
    """
    non_key_cols = ", ".join(column for column in df.columns if column not in keys)
    latest_row = F.expr(
        f"max_by(struct({non_key_cols}), struct({', '.join(version_cols)})) AS latest"
    )
    return df.groupBy(*keys).agg(latest_row).selectExpr(*keys, "latest.*")


def get_latest_claim_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each claim, which may be a void message."""
    return get_latest_per_key(
        messages.filter("claim_id IS NOT NULL"), ["claim_id"], CLAIM_VERSION_COLUMNS
    )


def get_superseding_messages(
    messages: DataFrame, applied_messages: DataFrame
) -> DataFrame:
    """Return each claim's latest message, unless the same or a newer version is already applied."""
    latest_df = get_latest_claim_messages(messages)
    version_expr = f"struct({', '.join(CLAIM_VERSION_COLUMNS)})"
    applied_versions_df = filter_to_affected_claims(
        applied_messages, latest_df
    ).selectExpr("claim_id AS seen_id", f"{version_expr} AS seen")
    return latest_df.join(
        applied_versions_df,
        F.expr(f"seen_id = claim_id AND seen >= {version_expr}"),
        "left_anti",
    )


def filter_to_affected_claims(df: DataFrame, messages: DataFrame) -> DataFrame:
    """Filter ``df`` to claims in ``messages``. Avoids shuffling ``df`` if ``messages`` is small."""
    return df.join(messages.select("claim_id"), "claim_id", "left_semi")
