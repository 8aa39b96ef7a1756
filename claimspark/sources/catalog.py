"""The diagnosis-related group (DRG) catalog: a price lookup table independent of claim volume."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.schemas import DRG_CATALOG
from claimspark.session import create_small_df

# Published DRG systems have between several hundred and a few thousand codes.
MAX_CATALOG_SIZE = 10_000

# Default catalog rows: code, description, category, base charge and base payment.
_BUILT_IN_DRGS = (
    ("470", "Major Joint Replacement", "Musculoskeletal", 15000, 12000),
    ("871", "Septicemia w MCC", "Infectious", 45000, 38000),
    ("291", "Heart Failure w MCC", "Cardiovascular", 35000, 28000),
    ("392", "Esophagitis/GI", "Gastrointestinal", 12000, 9000),
    ("641", "Nutritional Disorders", "Metabolic", 18000, 14000),
    ("193", "COPD w MCC", "Respiratory", 28000, 22000),
    ("247", "Coronary Bypass w Cath", "Cardiovascular", 85000, 68000),
    ("682", "Renal Failure w MCC", "Renal", 32000, 25000),
    ("312", "Syncope & Collapse", "Neurological", 14000, 11000),
    ("189", "Pulmonary Edema", "Respiratory", 22000, 17000),
)


def drg_catalog(spark: SparkSession) -> DataFrame:
    """Return ten common DRGs, for generating claims when no catalog is available."""
    return create_small_df(spark, _BUILT_IN_DRGS, DRG_CATALOG)


def get_catalog_values(catalog: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct values of a catalog column."""
    rows = catalog.select(column).take(MAX_CATALOG_SIZE + 1)
    if len(rows) > MAX_CATALOG_SIZE:
        raise ValueError(f"Expected a DRG catalog of at most {MAX_CATALOG_SIZE} rows.")
    return sorted({row[0] for row in rows})


def index_drg_codes(spark: SparkSession, codes: list[str]) -> DataFrame:
    """Map each ``drg_code`` to ``code_no``, its position in ``codes``, for indexing vectors."""
    return create_small_df(spark, enumerate(codes), "code_no int, drg_code string")
