"""Ingest delivered files, writing valid records to a table and the rest to a quarantine table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimspark.plans.quality import split_by_rules
from claimspark.schemas import CLAIMS, PROVIDERS
from claimspark.sources.csv_lines import malformed, parse_lines
from claimspark.sources.scratch import materialize
from claimspark.sources.store import Store


def ingest_claims(lines: DataFrame, out_dir: str) -> Store:
    """Publish well-formed lines as ``staged_claims`` and the rest as ``rejected_claim_lines``.

    Staging keeps duplicate and null keys; keys are validated at load time.
    """
    parsed = parse_lines(lines, CLAIMS)
    return Store(lines.sparkSession, out_dir).publish(
        {
            "staged_claims": parsed.filter("reason IS NULL").selectExpr(*CLAIMS.names),
            "rejected_claim_lines": malformed(lines, CLAIMS),
        }
    )


def ingest_providers(lines: DataFrame, out_dir: str) -> Store:
    """Publish a roster as ``providers`` (unique, non-null keys) and ``rejected_provider_lines``."""
    tables = dict(zip(("providers", "rejected_provider_lines"), split_roster(lines)))
    return Store(lines.sparkSession, out_dir).publish(tables)


def split_roster(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a roster into deduplicated providers and rejected lines with a ``reason``.

    In addition to malformed lines, lines without an ID are rejected as 'null_key', and all but the
    first well-formed line for each ID as 'repeated_key'.
    """
    parsed = materialize(parse_lines(lines, PROVIDERS))
    first_line_ids = (
        parsed.filter("reason IS NULL AND provider_id IS NOT NULL")
        .groupBy("provider_id")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    reason = F.expr(
        "coalesce(reason, IF(provider_id IS NULL, 'null_key', 'repeated_key'))"
    )
    rejected_lines = parsed.join(first_line_ids, "line_id", "left_anti").withColumn(
        "reason", reason
    )
    valid_lines = parsed.join(first_line_ids, "line_id", "left_semi")
    return valid_lines.select(PROVIDERS.names), rejected_lines.drop(*PROVIDERS.names)


def find_malformed_lines(
    deliveries: Mapping[str, tuple[DataFrame, StructType]],
) -> DataFrame:
    """Report each line that does not match its source's schema, with the reason, for senders."""
    per_source = [
        malformed(lines, schema).select(F.lit(source).alias("source"), "*")
        for source, (lines, schema) in deliveries.items()
    ]
    return reduce(DataFrame.union, per_source).drop("line")


def validate_claims(claims: DataFrame, out_dir: str) -> Store:
    """Publish each claim to ``clean_claims``, or to ``quarantined_claims`` with its violations."""
    valid_claims, invalid_claims = split_by_rules(claims)
    output = Store(claims.sparkSession, out_dir)
    return output.publish(
        {"clean_claims": valid_claims, "quarantined_claims": invalid_claims}
    )
