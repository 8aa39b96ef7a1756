"""Row-level derived columns and filters for claims."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions.exact import cents_as_double
from claimspark.functions.scalars import percent


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns; ``mapping`` maps output names to source names."""
    return df.select([F.col(source).alias(name) for name, source in mapping.items()])


def add_cost_gap(claims: DataFrame) -> DataFrame:
    """Add ``cost_gap``: average covered charges minus the average Medicare payment."""
    billed_cents = cents_as_double("avg_covered_charges")
    paid_cents = cents_as_double("avg_medicare_payment")
    # Adding zero normalizes -0.0 to 0.0.
    return claims.withColumn(
        "cost_gap", F.expr(f"({billed_cents} - {paid_cents}) / 100 + 0D")
    )


def add_readmission_rate(claims: DataFrame) -> DataFrame:
    """Add ``readmission_rate_pct``: readmissions per 100 discharges, rounded to two decimals."""
    return claims.withColumn(
        "readmission_rate_pct", percent("readmitted_30day", "total_discharges")
    )


def filter_valid_counts(claims: DataFrame) -> DataFrame:
    """Keep claims with positive discharges and readmissions between 0 and the discharge count."""
    return claims.filter(
        "total_discharges > 0 AND readmitted_30day BETWEEN 0 AND total_discharges"
    )
