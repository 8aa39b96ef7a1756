"""Batch jobs exposed as named queries over a directory of tables.

Each query runs its job in a new scratch directory and reads the output back, so the input
directory is never modified. To persist a job's output, call the job directly or use the CLI.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from claimspark.jobs import (
    deliveries,
    ingest,
    live_summary,
    sql_script,
)
from claimspark.jobs.refresh import RefreshPipeline
from claimspark.operators.totals import measure_column, aggregate_totals
from claimspark.plans.quality import control_totals
from claimspark.plans.reports import claims_flat
from claimspark.schemas import CLAIMS, PROVIDERS
from claimspark.session import create_small_df
from claimspark.sources.scratch import materialize, create_scratch_dir
from claimspark.sources.store import WRITE_ORDER_COLUMNS, Store
from claimspark.sources.tables import read_table, read_tables

RESTATED_YEAR = 2024


def run_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard reports script and return each result row's patient count and rate."""
    results = sql_script.run_sql_script(
        spark, data_dir, create_scratch_dir(spark, "results")
    )

    def summarize_statement(statement_no: int) -> DataFrame:
        result = results.read(f"statement_{statement_no}")
        rate_column = next(
            column for column in result.columns if column.endswith("rate_pct")
        )
        order_by = f"ORDER BY {', '.join(WRITE_ORDER_COLUMNS)}"
        return result.selectExpr(
            f"{statement_no}L AS statement_no",
            f"CAST(row_number() OVER ({order_by}) AS BIGINT) AS row_no",
            f"CAST({result.columns[0]} AS STRING) AS group_key",
            "total_patients",
            f"{rate_column} AS rate_pct",
        )

    return reduce(
        DataFrame.union, map(summarize_statement, range(1, len(results.tables) + 1))
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the claim drafts, resume the refresh, and return the exported yearly summary."""
    work_dir = create_scratch_dir(spark, "refresh")
    RefreshPipeline(spark, work_dir).load(data_dir, run_id="first")
    resumed_pipeline = RefreshPipeline(spark, work_dir)
    resumed_pipeline.run(data_dir, run_id="first")
    return resumed_pipeline.output("csv").read("summary_by_year")


def ingest_claims_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the well-formed lines of the delivered claim files."""
    lines = read_table(spark, data_dir, "claim_csv")
    return ingest.ingest_claims(lines, create_scratch_dir(spark, "staging")).read(
        "staged_claims"
    )


def ingest_providers_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered roster and return it, deduplicated by provider."""
    lines = read_table(spark, data_dir, "provider_csv")
    return ingest.ingest_providers(lines, create_scratch_dir(spark, "roster")).read(
        "providers"
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered lines that do not match their schema, with the rejection reason."""
    claim_lines, provider_lines = read_tables(
        spark, data_dir, "claim_csv", "provider_csv"
    )
    return ingest.find_malformed_lines(
        {
            "claim_csv": (claim_lines, CLAIMS),
            "provider_csv": (provider_lines, PROVIDERS),
        }
    )


def claim_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid claims and return one row per claim and violated rule."""
    claims = read_table(spark, data_dir, "claims")
    output = ingest.validate_claims(claims, create_scratch_dir(spark, "validated"))
    return output.read("quarantined_claims").selectExpr(
        "claim_id", "explode(broken_rules) AS rule", "provider_id"
    )


def refresh_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the state summary, apply the claim and provider feeds, and return the result."""
    out_dir = create_scratch_dir(spark, "summary")
    return live_summary.refresh_state_summary(spark, data_dir, data_dir, out_dir).read()
