"""Named queries for table scans and synthetic data generation over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.sources import synthetic
from claimspark.sources.tables import read_table, read_tables


def scan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claims table with its declared schema."""
    return read_table(spark, data_dir, "claims")


def scan_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the providers table with its declared schema."""
    return read_table(spark, data_dir, "providers")


def generate_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic providers, matching the row count of the providers table."""
    return synthetic.generate_providers(
        spark, read_table(spark, data_dir, "providers").count()
    )


def generate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic claims priced from the stored catalog, matching the claims row count."""
    catalog, claims, providers = read_tables(
        spark, data_dir, "drg_catalog", "claims", "providers"
    )
    return synthetic.generate_claims(catalog, claims.count(), providers.count())


def generate_claims_for_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic claims for the stored providers, matching the claims row count."""
    providers, catalog, claims = read_tables(
        spark, data_dir, "providers", "drg_catalog", "claims"
    )
    return synthetic.generate_claims_for(providers, catalog, claims.count())
