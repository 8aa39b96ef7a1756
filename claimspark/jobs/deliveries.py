"""Load delivered CSV files into the store and assign an outcome to every claim line."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.jobs.ingest import split_roster
from claimspark.operators.joins import join_providers
from claimspark.operators.versions import filter_to_affected_claims
from claimspark.plans.quality import CLAIM_RULES
from claimspark.plans.repairs import repair_claims
from claimspark.schemas import CLAIMS
from claimspark.session import run_concurrently
from claimspark.sources.csv_lines import is_blank_or_header, parse_lines
from claimspark.sources.scratch import materialize
from claimspark.sources.store import PendingSnapshot, Store

_LINE_COLUMNS = ("line_id", "file_name", "line")
_IS_APPENDED = "outcome IN ('loaded', 'loaded_orphan')"


def load_deliveries(
    store: Store, claim_lines: DataFrame, provider_lines: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Upsert providers and append claims atomically; return line counts by file and outcome.

    Claims are repaired against the updated providers. Each line is then assigned the first
    matching outcome: 'skipped' (blank or a header), 'malformed', 'no_key', 'unsound' (violates a
    data quality rule), 'repeated_key' (its ID is already stored or is appended from an earlier
    line), 'loaded', or 'loaded_orphan' if its provider is unknown.

    Rejected lines are appended to ``rejected_claim_lines`` and ``rejected_provider_lines``.
    Reloading the same files is idempotent for both claims and providers.
    """
    roster, rejected_provider_lines = split_roster(provider_lines)
    unchanged_providers = store.read("providers").join(
        roster, "provider_id", "left_anti"
    )
    with store.new_edition() as snapshot:
        snapshot.write("providers", unchanged_providers.unionByName(roster))
        classified = _classify_lines(
            claim_lines, store.read("claims"), snapshot.read("providers"), catalog
        )
        rejected_claim_lines = classified.filter(f"NOT {_IS_APPENDED}").selectExpr(
            *_LINE_COLUMNS, "reason", "bad_column"
        )
        run_concurrently(
            store.spark,
            [
                partial(
                    snapshot.amend,
                    "claims",
                    classified.filter(_IS_APPENDED),
                    "claim_id",
                ),
                partial(
                    _quarantine, snapshot, "rejected_claim_lines", rejected_claim_lines
                ),
                partial(
                    _quarantine,
                    snapshot,
                    "rejected_provider_lines",
                    rejected_provider_lines,
                ),
            ],
        )
    skipped = claim_lines.filter(is_blank_or_header(CLAIMS)).selectExpr(
        "file_name", "'skipped' AS outcome"
    )
    return (
        classified.unionByName(skipped, allowMissingColumns=True)
        .groupBy("file_name", "outcome")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("total_discharges").alias("total_patients"),
        )
    )


def _classify_lines(
    lines: DataFrame, stored_claims: DataFrame, providers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each non-skipped line with its repaired claim, ``outcome`` and ``reason``."""
    parsed = materialize(parse_lines(lines, CLAIMS))
    violations_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in CLAIM_RULES.items()
    )
    repaired = repair_claims(parsed.filter("reason IS NULL"), providers, catalog)
    known_providers = providers.selectExpr("provider_id", "true AS is_known")
    records = materialize(
        join_providers(repaired, known_providers, "left").withColumn(
            "reason",
            F.expr(
                f"IF(claim_id IS NULL, 'no_key', nullif(concat_ws(',', {violations_sql}), ''))"
            ),
        )
    )
    valid_records = records.filter("reason IS NULL")
    new_line_ids = materialize(
        valid_records.groupBy("claim_id")
        .agg(F.min("line_id").alias("line_id"))
        .join(
            filter_to_affected_claims(stored_claims.select("claim_id"), valid_records),
            "claim_id",
            "left_anti",
        )
        .selectExpr("line_id", "true AS is_new")
    )
    outcome_sql = """CASE WHEN claim_id IS NULL THEN 'no_key' WHEN reason IS NOT NULL THEN 'unsound'
        WHEN is_new IS NULL THEN 'repeated_key' WHEN is_known THEN 'loaded'
        ELSE 'loaded_orphan' END"""
    well_formed = (
        records.join(new_line_ids, "line_id", "left")
        .withColumn("outcome", F.expr(outcome_sql))
        .withColumn("reason", F.coalesce("reason", "outcome"))
    )
    malformed = parsed.filter("reason IS NOT NULL").selectExpr(
        *_LINE_COLUMNS, "reason", "bad_column", "'malformed' AS outcome"
    )
    return materialize(well_formed.unionByName(malformed, allowMissingColumns=True))


def _quarantine(draft: PendingSnapshot, name: str, lines: DataFrame) -> None:
    if name in draft:
        lines = lines.join(draft.read(name), list(_LINE_COLUMNS), "left_anti")
    draft.append(name, lines)
