"""Generate reproducible synthetic providers and claims at any scale, on the executors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions.draws import (
    DEFAULT_SEED,
    UniformInteger,
    UniformChoice,
    UniformReal,
)
from claimspark.functions.labels import format_id, format_label
from claimspark.operators.pricing import finalize_drafts
from claimspark.operators.running import row_number, with_window_columns
from claimspark.operators.sampling import seeded_draws
from claimspark.schemas import PROVIDERS, conform_to_schema
from claimspark.sources.catalog import get_catalog_values
from claimspark.sources.scratch import materialize

# Uniform distributions from which the synthetic columns are sampled.
PROVIDER_DISTRIBUTIONS = {
    "state": UniformChoice(
        ("MA", "NY", "CA", "TX", "FL", "IL", "PA", "OH", "GA", "NC")
    ),
    "provider_type": UniformChoice(
        ("General Acute Care", "Teaching Hospital", "Critical Access", "Specialty")
    ),
    "bed_count": UniformInteger(50, 800),
}
DRAFT_DISTRIBUTIONS = {
    "total_discharges": UniformInteger(10, 300),
    "charge_factor": UniformReal(0.8, 1.4),
    "pay_factor": UniformReal(0.75, 1.2),
    "medicare_share": UniformReal(0.75, 0.9),
    "readmit_factor": UniformReal(0.5, 1.5),
    "patient_age_group": UniformChoice(("65-74", "75-84", "85+")),
    "discharge_year": UniformInteger(2021, 2023),
}

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 10_000_000


def generate_providers(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate providers starting at ``P0001``, each with a random state, type and bed count."""
    sampled_df = seeded_draws(
        _generate_ordinals(spark, count), "id", seed, PROVIDER_DISTRIBUTIONS
    )
    providers = sampled_df.withColumns(
        {
            "provider_id": _format_provider_id(sampled_df.id),
            "provider_name": format_label(
                "Hospital {} - {}", sampled_df.id, sampled_df.state
            ),
        }
    )
    return conform_to_schema(providers, PROVIDERS)


def generate_claims(
    catalog: DataFrame, count: int, provider_count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate priced claims starting at ``C00001`` for the providers generated by the same seed.

    A provider's type depends only on the seed and its ordinal, so it is recomputed for each
    claim, which avoids a join or shuffle with the providers table.
    """
    drafts = _generate_drafts(catalog, count, provider_count, seed)
    drafts_with_ids = drafts.withColumn(
        "provider_id", _format_provider_id(F.col("provider_no"))
    )
    return finalize_drafts(
        seeded_draws(drafts_with_ids, "provider_no", seed, PROVIDER_DISTRIBUTIONS),
        catalog,
    )


def generate_claims_for(
    providers: DataFrame, catalog: DataFrame, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate priced claims starting at ``C00001`` for an existing providers table.

    The result is empty if either input is empty. Providers are numbered in ID order, so the
    result does not depend on their row order.
    """
    provider_types = providers.select("provider_id", "provider_type")
    numbered_providers = materialize(
        with_window_columns(
            provider_types, [], provider_types.columns, provider_no=row_number()
        )
    )
    provider_count = numbered_providers.count()
    has_inputs = provider_count and not catalog.isEmpty()
    drafts = _generate_drafts(catalog, count if has_inputs else 0, provider_count, seed)
    return finalize_drafts(drafts.join(numbered_providers, "provider_no"), catalog)


def _generate_drafts(
    catalog: DataFrame, count: int, provider_count: int, seed: int
) -> DataFrame:
    """Generate unpriced claims, each with a 1-based ``provider_no``."""
    drg_codes = get_catalog_values(catalog, "drg_code")
    if count > 0 and (provider_count < 1 or not drg_codes):
        raise ValueError("Claims need at least one provider and one DRG to draw from.")
    key_distributions = {
        "provider_no": UniformInteger(1, provider_count),
        "drg_code": UniformChoice(drg_codes),
    }
    sampled_df = seeded_draws(
        _generate_ordinals(catalog.sparkSession, count),
        "id",
        seed,
        key_distributions | DRAFT_DISTRIBUTIONS,
    )
    return sampled_df.withColumn("claim_id", format_id("C", sampled_df.id, width=5))


def _generate_ordinals(spark: SparkSession, count: int) -> DataFrame:
    """Generate IDs 1 to ``count``, using all cores if large enough and at most a file's worth per task."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, count // _MIN_ROWS_PER_TASK
    )
    return spark.range(
        1, count + 1, numPartitions=max(parallelism, count // _MAX_ROWS_PER_TASK + 1)
    )


def _format_provider_id(ordinal: Column) -> Column:
    return format_id("P", ordinal, width=4)
