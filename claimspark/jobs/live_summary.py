"""Maintain the state summary incrementally instead of re-aggregating all claims.

The summary directory stores totals per provider, including unknown providers. A claim correction
retracts the previous version from the totals and adds the new one. When a provider moves or
becomes known, only the state that its totals roll up to changes.
"""

from pyspark.sql import DataFrame, SparkSession

from claimspark.jobs.message_log import log_winners
from claimspark.operators.totals import to_signed_totals, aggregate_totals
from claimspark.operators.versions import (
    CLAIM_VERSION_COLUMNS,
    PROVIDER_VERSION_COLUMNS,
    get_latest_per_key,
    filter_to_affected_claims,
)
from claimspark.plans.reports import state_summary
from claimspark.schemas import AMOUNT_COLUMNS
from claimspark.sources.store import PendingSnapshot, Store
from claimspark.sources.tables import compute_files_fingerprint, read_tables

_SUMMARY_INPUT_COLUMNS = (
    "claim_id",
    "provider_id",
    "total_discharges",
    "readmitted_30day",
    *AMOUNT_COLUMNS,
)


class LiveStateSummary:
    """Maintains ``summary_by_state`` under ``out_dir`` for ``claims`` and all later changes.

    ``claims`` must remain the table that the summary was initialized from. Changes may arrive out
    of order and more than once.
    """

    def __init__(self, claims: DataFrame, out_dir: str):
        self.claims = claims
        self.store = Store(claims.sparkSession, out_dir)

    def start(self, providers: DataFrame, **metadata: object) -> None:
        """Initialize the summary from the stored tables, discarding previously applied changes."""
        with self.store.new_edition(**metadata) as snapshot:
            snapshot.drop("counted_messages")
            snapshot.write_all(
                {
                    "provider_totals": aggregate_totals(self.claims, "provider_id"),
                    "provider_states": providers.select("provider_id", "state"),
                }
            )
            self._summarize(snapshot)

    def apply_claim_changes(self, messages: DataFrame) -> None:
        """Apply new, corrected and voided claims, and publish the updated summary."""
        with self.store.new_edition() as snapshot:
            _update_provider_totals(snapshot, messages, self.claims)
            self._summarize(snapshot)

    def apply_provider_changes(self, changes: DataFrame) -> None:
        """Upsert new and changed providers, and publish the updated summary."""
        versions = (
            changes.filter("provider_id IS NOT NULL")
            .select("provider_id", "state", *PROVIDER_VERSION_COLUMNS)
            .unionByName(self.store.read("provider_states"), allowMissingColumns=True)
        )
        with self.store.new_edition() as snapshot:
            snapshot.write(
                "provider_states",
                get_latest_per_key(versions, ["provider_id"], PROVIDER_VERSION_COLUMNS),
            )
            self._summarize(snapshot)

    def read(self) -> DataFrame:
        """Return the latest published summary, ordered by descending readmission rate."""
        return self.store.read_in_order("summary_by_state")

    @staticmethod
    def _summarize(snapshot: PendingSnapshot) -> None:
        summary = state_summary(
            snapshot.read("provider_totals"), snapshot.read("provider_states")
        )
        snapshot.write("summary_by_state", summary)


def refresh_state_summary(
    spark: SparkSession, store_dir: str, feed_dir: str, out_dir: str
) -> LiveStateSummary:
    """Apply both feeds to the summary, reinitializing it first if a stored file has changed."""
    claims, providers = read_tables(spark, store_dir, "claims", "providers")
    messages, changes = read_tables(spark, feed_dir, "claim_feed", "provider_feed")
    summary = LiveStateSummary(claims, out_dir)
    fingerprint = compute_files_fingerprint(claims, providers)
    if summary.store.notes.get("started_from") != fingerprint:
        summary.start(providers, started_from=fingerprint)
    summary.apply_claim_changes(messages)
    summary.apply_provider_changes(changes)
    return summary


def _update_provider_totals(
    snapshot: PendingSnapshot, messages: DataFrame, stored_claims: DataFrame
) -> None:
    """Apply claim messages to ``provider_totals`` in the pending snapshot.

    ``counted_messages`` logs every applied message and is used to find the version to retract.
    For a claim that is not in the log, that version is its row in ``stored_claims``, if any.
    """
    incoming = messages.selectExpr(
        *_SUMMARY_INPUT_COLUMNS, *CLAIM_VERSION_COLUMNS, "is_void"
    )
    latest, previous = log_winners(snapshot, "counted_messages", incoming)
    originals = stored_claims.selectExpr(*_SUMMARY_INPUT_COLUMNS, "false AS is_void")
    previous = previous.unionByName(originals, allowMissingColumns=True)
    superseded = get_latest_per_key(
        filter_to_affected_claims(previous, latest), ["claim_id"], CLAIM_VERSION_COLUMNS
    )

    signed_totals = to_signed_totals(
        latest.filter("NOT is_void"), 1, "provider_id"
    ).union(to_signed_totals(superseded.filter("NOT is_void"), -1, "provider_id"))
    signed_totals = signed_totals.unionByName(snapshot.read("provider_totals"))
    snapshot.write(
        "provider_totals",
        aggregate_totals(signed_totals, "provider_id").filter("claims > 0"),
    )
