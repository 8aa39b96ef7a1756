"""Risk-adjusted readmission rates and readmission trends over time.

All analyses use only claims with a known provider and valid counts; see
``operators.columns.filter_valid_counts``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions import exact
from claimspark.functions.aggregates import group_total, pooled_rate
from claimspark.operators.columns import filter_valid_counts
from claimspark.operators.grouping import with_group_measures
from claimspark.operators.joins import join_dimension, join_providers
from claimspark.sources.scratch import materialize


def aggregate_readmission_counts(claims: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``patients`` and ``readmissions`` by ``keys``, over claims with valid counts."""
    return (
        filter_valid_counts(claims)
        .groupBy(*keys)
        .agg(
            group_total("total_discharges").alias("patients"),
            group_total("readmitted_30day").alias("readmissions"),
        )
    )


def provider_excess_readmissions(
    claims: DataFrame, providers: DataFrame, z_threshold: float = 3
) -> DataFrame:
    """Compare each provider's readmissions with those expected for its diagnosis and age mix.

    The expected rate for a stay is the overall rate of its diagnosis category and age group. The
    flag is 'high' or 'low' beyond ``z_threshold`` binomial standard deviations.
    """
    return (
        _with_expected_rate(claims, providers)
        .groupBy("provider_id")
        .agg(
            F.expr("sum(total_discharges) AS total_patients"),
            F.expr("sum(readmitted_30day) AS observed"),
            F.expr("sum(total_discharges * chance) AS expected"),
            F.expr("sqrt(sum(total_discharges * chance * (1 - chance))) AS deviation"),
        )
        .join(providers, "provider_id", "left_semi")
        .selectExpr(
            "provider_id",
            "total_patients",
            "observed",
            "expected",
            "try_divide(observed, expected) AS ratio",
            f"""CASE WHEN observed > expected + {z_threshold} * deviation THEN 'high'
                     WHEN observed < expected - {z_threshold} * deviation THEN 'low'
                     ELSE 'as_expected' END AS flag""",
        )
    )


def readmission_penalties(
    claims: DataFrame,
    providers: DataFrame,
    min_stays: int = 25,
    max_penalty_pct: float = 3,
) -> DataFrame:
    """Estimate each provider's penalty if payments for excess readmissions were withheld.

    In every category with at least ``min_stays``, payments are multiplied by the fraction by which
    observed readmissions exceed expected ones. The penalty is the sum, capped at
    ``max_penalty_pct`` of the provider's total payments. Fewer readmissions than expected in one
    category do not offset an excess in another.
    """
    excess_fraction = "greatest(try_divide(observed, expected) - 1, 0)"
    return (
        _with_expected_rate(claims.filter("avg_total_payments > 0"), providers)
        .groupBy("provider_id", "diagnosis_category")
        .agg(
            F.expr("sum(total_discharges) AS stays"),
            F.expr("sum(readmitted_30day) AS observed"),
            F.expr("sum(total_discharges * chance) AS expected"),
            F.expr("sum(total_discharges * avg_total_payments) AS payments"),
        )
        .groupBy("provider_id")
        .agg(
            F.expr("sum(payments) AS total_payments"),
            F.expr(f"count_if(stays >= {min_stays}) AS assessed_categories"),
            F.expr(
                f"sum(IF(stays >= {min_stays}, payments * {excess_fraction}, 0)) AS excess_payments"
            ),
        )
        .join(providers, "provider_id", "left_semi")
        .selectExpr(
            "*",
            f"least(100 * excess_payments / total_payments, {max_penalty_pct}) AS penalty_pct",
            "total_payments * penalty_pct / 100 AS penalty",
        )
    )


def age_standardized_state_rates(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute each state's crude and age-standardized readmission rates.

    Weights come from the overall age distribution, excluding age groups absent from the state.
    """
    claims_with_state = join_providers(
        claims.filter("patient_age_group IS NOT NULL"),
        providers.select("provider_id", "state"),
    )
    return (
        aggregate_readmission_counts(claims_with_state, "state", "patient_age_group")
        .withColumn(
            "weight", F.sum("patients").over(Window.partitionBy("patient_age_group"))
        )
        .groupBy("state")
        .agg(
            F.expr("sum(patients) AS total_patients"),
            F.expr("count(*) AS age_groups"),
            F.expr("100 * sum(readmissions) / sum(patients) AS crude_rate_pct"),
            F.expr("100 * sum(readmissions / patients * weight) / sum(weight)").alias(
                "standardized_rate_pct"
            ),
        )
    )


def persistent_readmission_hotspots(
    claims: DataFrame, providers: DataFrame, min_years: int = 3
) -> DataFrame:
    """Find runs of at least ``min_years`` years in which a provider exceeded the overall rate."""
    provider_years = aggregate_readmission_counts(
        claims.filter("discharge_year IS NOT NULL"), "provider_id", "discharge_year"
    ).join(providers, "provider_id", "left_semi")
    overall_aggs = [
        F.expr(f"{exact.to_wide_decimal('sum(patients)')} AS all_patients"),
        F.expr(f"{exact.to_wide_decimal('sum(readmissions)')} AS all_readmissions"),
    ]
    high_rate_years = with_group_measures(
        provider_years, ["discharge_year"], overall_aggs, row_key="provider_id"
    ).filter("readmissions * all_patients > all_readmissions * patients")
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    window = Window.partitionBy("provider_id").orderBy("discharge_year")
    return (
        high_rate_years.withColumn(
            "run", F.col("discharge_year") - F.row_number().over(window)
        )
        .groupBy("provider_id", "run")
        .agg(
            F.min("discharge_year").alias("first_year"),
            F.max("discharge_year").alias("last_year"),
            group_total("patients").alias("total_patients"),
            pooled_rate("readmissions", "patients").alias("readmit_rate_pct"),
        )
        .filter(f"last_year - first_year + 1 >= {min_years}")
        .drop("run")
    )


def _with_expected_rate(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Return valid claims with ``chance``, their category and age group's known-provider rate."""
    stratum_cols = ["diagnosis_category", "patient_age_group"]
    matched_claims = join_providers(
        claims, providers.select("provider_id"), "left_semi"
    )
    counts = aggregate_readmission_counts(matched_claims, *stratum_cols)
    expected_rates = materialize(
        counts.selectExpr(*stratum_cols, "readmissions / patients AS chance")
    )
    return join_dimension(
        filter_valid_counts(claims), expected_rates, stratum_cols, match_nulls=True
    )
