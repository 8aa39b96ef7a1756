"""Named queries that run the estimators and models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.models import (
    anomalies,
    forecast,
    peers,
    prices,
    rates,
    regressions,
    sketches,
    trimming,
)
from claimspark.sources.scratch import create_scratch_dir
from claimspark.sources.store import Store
from claimspark.sources.tables import read_table, read_tables

# Models are trained on these years. The following year is held out for evaluation.
TRAINING_YEARS = range(2018, 2024)
HELD_OUT_YEAR = TRAINING_YEARS.stop

_TABLES_WITH_CATALOG = ("claims", "providers", "drg_catalog")


def approx_distinct_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct providers per DRG, by year and overall, from persisted sketches."""
    sketches_df = sketches.provider_sketches(read_table(spark, data_dir, "claims"))
    store = Store(spark, create_scratch_dir(spark, "sketches"))
    store.publish({"provider_sketches": sketches_df})
    return sketches.approx_distinct_providers(store.read("provider_sketches"))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of charges per state and diagnosis category."""
    return sketches.approx_charge_quantiles(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def approx_frequent_provider_drgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider-DRG pairs that each account for at least 0.1% of claims."""
    return sketches.frequent_provider_drgs(read_table(spark, data_dir, "claims"))


def state_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each state's readmission rate."""
    return rates.state_rate_intervals(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def smoothed_provider_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider readmission rates shrunk toward a prior fitted on all providers."""
    return rates.smoothed_provider_rates(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def similar_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five peers with a similar DRG mix for each provider."""
    return peers.similar_providers(*read_tables(spark, data_dir, *_TABLES_WITH_CATALOG))


def provider_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into eight peer groups by diagnosis mix."""
    return peers.provider_peer_groups(
        *read_tables(spark, data_dir, *_TABLES_WITH_CATALOG)
    )


def provider_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's price level, adjusted for case mix."""
    return prices.provider_price_levels(
        *read_tables(spark, data_dir, *_TABLES_WITH_CATALOG)
    )


def trimmed_drg_base_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate catalog base charges from claims after iterative outlier trimming."""
    return trimming.trimmed_drg_base_charges(
        *read_tables(spark, data_dir, "claims", "drg_catalog")
    )


def charge_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a charge multiplier for each category, provider type, state, age group and year."""
    return regressions.charge_driver_model(
        *read_tables(spark, data_dir, "claims", "providers")
    )


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the readmission risk model on 2018-2023 and score the 2024 claims."""
    claims, providers = read_tables(spark, data_dir, "claims", "providers")
    model_dir = create_scratch_dir(spark, "model")
    regressions.fit_readmission_risk(claims, providers, TRAINING_YEARS, model_dir)
    held_out_claims = claims.filter(f"discharge_year = {HELD_OUT_YEAR}")
    return regressions.score_readmission_risk(held_out_claims, model_dir)


def impute_medicare_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing Medicare payments using a payment share model trained on 2018-2023."""
    claims, providers = read_tables(spark, data_dir, "claims", "providers")
    model_dir = create_scratch_dir(spark, "model")
    regressions.fit_medicare_share(claims, providers, TRAINING_YEARS, model_dir)
    return regressions.impute_medicare_payment(claims, model_dir)


def forecast_drg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each DRG's 2024 payments from 2018-2023 and return them with the actuals."""
    claims, catalog = read_tables(spark, data_dir, "claims", "drg_catalog")
    return forecast.forecast_drg_payments(claims, catalog, TRAINING_YEARS)


def billing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers for audit by anomalous prices, case mix, payment shares and readmissions."""
    return anomalies.billing_anomaly_scores(
        *read_tables(spark, data_dir, *_TABLES_WITH_CATALOG)
    )
