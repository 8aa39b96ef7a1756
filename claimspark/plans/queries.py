"""Named queries that run each analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.plans import (
    benchmarks,
    changes,
    charges,
    dashboard,
    feed_health,
    markets,
    quality,
    readmissions,
    repairs,
    reports,
    trends,
)
from claimspark.sources.tables import read_table, read_tables

REPORT_YEARS = range(2018, 2025)


def readmissions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, 30-day readmission rate and mean payment per state."""
    return reports.readmissions_by_state(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def cost_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean charges, Medicare payment and cost gap per diagnosis category."""
    return reports.cost_by_diagnosis(read_table(spark, data_dir, "claims"))


def provider_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active provider count, volume, amounts and readmission rate per provider type."""
    return reports.provider_type_performance(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def readmissions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmission rate, volume and mean payment per age group."""
    return reports.readmissions_by_age(read_table(spark, data_dir, "claims"))


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, payments and readmission rate per discharge year."""
    return reports.yearly_trends(read_table(spark, data_dir, "claims"))


def top_cost_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten providers with the highest mean charges."""
    return reports.top_cost_providers(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, readmission rate and all three mean amounts per state."""
    return reports.state_summary(*read_tables(spark, data_dir, "claims", "providers"))


def claims_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with its provider, cost gap and readmission rate."""
    return reports.claims_flat(*read_tables(spark, data_dir, "claims", "providers"))


def panel_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data comparing each state's readmission rate with the mean state rate."""
    return dashboard.panel_state_rates(readmissions_by_state(spark, data_dir))


def panel_billed_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for mean charges and mean Medicare payment per diagnosis category."""
    return dashboard.panel_billed_vs_paid(cost_by_diagnosis(spark, data_dir))


def panel_provider_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the readmission rate of each provider type."""
    return dashboard.panel_provider_rates(provider_type_performance(spark, data_dir))


def panel_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for each age group's share of patients and readmission rate."""
    return dashboard.panel_age_distribution(readmissions_by_age(spark, data_dir))


def readmission_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state with the highest readmission rate."""
    return dashboard.readmission_hotspot(readmissions_by_state(spark, data_dir))


def costliest_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnosis category with the highest mean charges."""
    return dashboard.costliest_diagnosis(cost_by_diagnosis(spark, data_dir))


def best_provider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider type with the lowest readmission rate."""
    return dashboard.best_provider_type(provider_type_performance(spark, data_dir))


def peak_payment_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discharge year with the largest total payments."""
    return dashboard.peak_payment_year(yearly_trends(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the claim feed and the provider feed."""
    return quality.feed_key_violations(
        *read_tables(spark, data_dir, "claim_feed", "provider_feed")
    )


def drg_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find DRG codes and labels on claims that do not match the catalog."""
    return quality.drg_label_conflicts(
        *read_tables(spark, data_dir, "claims", "drg_catalog")
    )


def duplicate_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claims stored under different ids."""
    return quality.duplicate_claim_groups(read_table(spark, data_dir, "claims"))


def claims_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, ranges and string lengths of every claims column."""
    return quality.column_profile(read_table(spark, data_dir, "claims"))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each year's claims by whether their provider is matched, unknown or missing."""
    return quality.report_reconciliation(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def claim_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims that the feed inserts, updates or deletes, and the effect on payments."""
    return changes.claim_change_log(
        *read_tables(spark, data_dir, "claims", "claim_feed")
    )


def feed_claims_as_of_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming claim to its provider record as of the submission time."""
    tables = read_tables(spark, data_dir, "claim_feed", "providers", "provider_feed")
    return changes.claims_as_of_provider(*tables)


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's measures and its ranks overall, by state and by provider type."""
    return benchmarks.provider_scorecard(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def top_providers_per_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten providers with the highest mean charges for each DRG."""
    return benchmarks.top_providers_per_drg(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def provider_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each provider's mean charges are an outlier within its provider type."""
    return benchmarks.provider_cost_outliers(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def provider_catalog_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's charges and payments with catalog prices for the same stays."""
    tables = read_tables(spark, data_dir, "claims", "providers", "drg_catalog")
    return benchmarks.provider_catalog_benchmark(*tables)


def teaching_uplift_by_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more teaching hospitals bill than others, per DRG."""
    tables = read_tables(spark, data_dir, "claims", "providers", "drg_catalog")
    return benchmarks.teaching_uplift_by_drg(*tables)


def bed_size_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients per bed, charges and readmission rate by provider type and size."""
    return benchmarks.bed_size_performance(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def drg_charge_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means, standard deviation and exact quantiles of charges for each DRG."""
    return charges.drg_charge_spread(read_table(spark, data_dir, "claims"))


def claim_charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose charges are outliers within their DRG and year."""
    return charges.claim_charge_outliers(read_table(spark, data_dir, "claims"))


def payment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all providers by total payments, with the cumulative share."""
    return charges.payment_concentration(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def provider_cost_driver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest claims that make up 80 percent of each provider's payments."""
    return charges.provider_cost_driver_claims(read_table(spark, data_dir, "claims"))


def state_year_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readmission rates to one row per state and one column per year, 2018 to 2024."""
    claims, providers = read_tables(spark, data_dir, "claims", "providers")
    return trends.state_year_rate_matrix(claims, providers, REPORT_YEARS)


def provider_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's yearly payments and readmission rate, with year-over-year changes."""
    return trends.provider_year_over_year(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def payment_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's payment growth into volume, price and mix effects."""
    return trends.payment_growth_drivers(read_table(spark, data_dir, "claims"))


def provider_excess_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's readmissions with those expected for its diagnosis and age mix."""
    claims, providers = read_tables(spark, data_dir, "claims", "providers")
    return readmissions.provider_excess_readmissions(claims, providers)


def age_standardized_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's readmission rate, standardized to the overall age distribution."""
    claims, providers = read_tables(spark, data_dir, "claims", "providers")
    return readmissions.age_standardized_state_rates(claims, providers)


def persistent_readmission_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers above the overall readmission rate for three or more consecutive years."""
    claims, providers = read_tables(spark, data_dir, "claims", "providers")
    return readmissions.persistent_readmission_hotspots(claims, providers)


def readmission_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's excess readmission penalty, capped at three percent of payments."""
    return readmissions.readmission_penalties(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def payment_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly inflation of the payment per stay, adjusted for changes in DRG mix."""
    return trends.payment_price_index(read_table(spark, data_dir, "claims"))


def state_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provider market concentration by stays, per state and diagnosis category."""
    return markets.state_market_concentration(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def public_state_drg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stays and mean amounts per state and DRG, suppressing small cells to publish."""
    return markets.public_state_drg_summary(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def repair_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all claims, correcting malformed provider ids and DRG codes and mismatched labels."""
    tables = read_tables(spark, data_dir, "claims", "providers", "drg_catalog")
    return repairs.repair_claims(*tables)


def sender_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's messages that are duplicated, late or missing a claim id."""
    return feed_health.sender_quality(read_table(spark, data_dir, "claim_feed"))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between incoming and stored claims in case mix, age, discharges and amounts."""
    return feed_health.feed_drift(*read_tables(spark, data_dir, "claims", "claim_feed"))
