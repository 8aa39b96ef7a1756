"""Change logs, SCD Type 2 history and point-in-time joins over the claim and provider feeds."""

from pyspark.sql import DataFrame

from claimspark.functions import exact
from claimspark.operators.running import (
    forward_fill,
    lead_value,
    lag_value,
    row_number,
    with_window_columns,
)
from claimspark.operators.skew import HotKeys
from claimspark.operators.versions import (
    get_latest_claim_messages,
    get_latest_per_key,
    filter_to_affected_claims,
)
from claimspark.schemas import CLAIMS, PROVIDERS


def claim_change_log(claims: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each claim that the feed inserts, updates or deletes, with its payment delta.

    No-op messages, which match the stored claim or void one that was never stored, are omitted.
    """
    non_key_cols = CLAIMS.names[1:]
    row_expr = f"struct({', '.join(non_key_cols)})"
    payment_expr = f"coalesce({exact.CLAIM_PAYMENT_CENTS}, 0)"
    latest_df = get_latest_claim_messages(messages)
    after_df = latest_df.selectExpr(
        "claim_id",
        f"IF(is_void, NULL, {row_expr}) AS new",
        f"IF(is_void, 0, {payment_expr}) AS new_cents",
    )
    before_df = filter_to_affected_claims(claims, latest_df).selectExpr(
        "claim_id", f"{row_expr} AS old", f"{payment_expr} AS old_cents"
    )
    changed_col_exprs = ", ".join(
        f"IF(old.{c} <=> new.{c}, NULL, '{c}')" for c in non_key_cols
    )
    return (
        after_df.join(before_df, "claim_id", "left")
        .filter("NOT (old <=> new)")
        .selectExpr(
            "claim_id",
            """CASE WHEN old IS NULL THEN 'insert'
                    WHEN new IS NULL THEN 'delete'
                    ELSE 'update' END AS change""",
            f"IF(change = 'update', concat_ws(',', {changed_col_exprs}), NULL) AS changed_columns",
            f"{exact.dollars('new_cents - coalesce(old_cents, 0)')} AS payment_delta",
        )
    )


def provider_history(providers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension of every provider version and its validity interval.

    The stored version has a null ``valid_from`` and the current version a null ``valid_to``. No-op
    changes do not create a new version.
    """
    hot_keys = HotKeys.of(changes, ["provider_id"])
    order_by = ["valid_from"]
    versions_df = _build_provider_versions(providers, changes, PROVIDERS.names[1:])
    deduplicated_df = (
        with_window_columns(
            versions_df, hot_keys, order_by, earlier=lag_value("version")
        )
        .filter("NOT (earlier <=> version)")
        .drop("earlier")
    )
    return with_window_columns(
        deduplicated_df,
        hot_keys,
        order_by,
        version_no=row_number(),
        valid_to=lead_value("valid_from"),
    ).selectExpr(
        "provider_id",
        "version.*",
        "version_no",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def claims_as_of_provider(
    messages: DataFrame, providers: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each non-void claim message to its provider's version as of ``submitted_at``.

    ``source`` gives the origin of that version: 'feed', 'stored' or 'unknown'. Messages and
    versions are unioned into one timeline per provider and the versions are forward-filled, which
    avoids joining each message to every version of its provider.
    """
    versions_df = _build_provider_versions(
        providers, changes, ["state", "provider_type", "bed_count"]
    )
    submissions_df = (
        messages.filter("NOT is_void")
        .selectExpr("provider_id", "submitted_at AS at", "message_id", "claim_id")
        .distinct()
    )
    timeline_df = versions_df.selectExpr(
        "provider_id",
        "valid_from AS at",
        "struct(version, IF(valid_from IS NULL, 'stored', 'feed') AS source) AS entry",
    ).unionByName(submissions_df, allowMissingColumns=True)
    # Nulls sort first, so the stored version starts the timeline, and a change (null message_id)
    # precedes messages with the same timestamp.
    order_by = ["at", "message_id"]
    provider_ids = messages.select("provider_id").union(changes.select("provider_id"))
    hot_keys = HotKeys.of(provider_ids, ["provider_id"])
    return (
        with_window_columns(
            timeline_df, hot_keys, order_by, valid=forward_fill("entry")
        )
        .filter("message_id IS NOT NULL")
        .selectExpr(
            "message_id",
            "claim_id",
            "provider_id",
            "at AS submitted_at",
            "valid.version.*",
            "coalesce(valid.source, 'unknown') AS source",
        )
    )


def _build_provider_versions(
    providers: DataFrame, changes: DataFrame, columns: list[str]
) -> DataFrame:
    """Return one ``version`` struct per provider and ``valid_from`` (null for the stored row)."""
    version_expr = f"struct({', '.join(columns)}) AS version"
    feed_versions_df = changes.filter("provider_id IS NOT NULL").selectExpr(
        "provider_id", "changed_at AS valid_from", "change_id", version_expr
    )
    return (
        get_latest_per_key(
            feed_versions_df, ["provider_id", "valid_from"], ["change_id"]
        )
        .drop("change_id")
        .unionByName(
            providers.selectExpr("provider_id", version_expr), allowMissingColumns=True
        )
    )
