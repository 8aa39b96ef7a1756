"""Explicit schemas for the input tables. The library never relies on schema inference."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INTEGER = LongType()
_REAL = DoubleType()
_UTC_TIME = TimestampNTZType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# A claim aggregates many hospital stays. The three amounts are dollars per stay with at most two
# decimal places, and readmitted_30day is a count of stays, not a flag.
CLAIMS = StructType(
    _fields(
        claim_id=_TEXT,
        provider_id=_TEXT,
        drg_code=_TEXT,
        drg_description=_TEXT,
        diagnosis_category=_TEXT,
        total_discharges=_INTEGER,
        avg_covered_charges=_REAL,
        avg_total_payments=_REAL,
        avg_medicare_payment=_REAL,
        readmitted_30day=_INTEGER,
        patient_age_group=_TEXT,
        discharge_year=_INTEGER,
    )
)

PROVIDERS = StructType(
    _fields(
        provider_id=_TEXT,
        provider_name=_TEXT,
        state=_TEXT,
        provider_type=_TEXT,
        bed_count=_INTEGER,
    )
)

# Base prices: dollars billed and paid for a typical stay in each diagnosis-related group (DRG).
DRG_CATALOG = StructType(
    _fields(
        drg_code=_TEXT,
        drg_description=_TEXT,
        diagnosis_category=_TEXT,
        base_charge=_INTEGER,
        base_pay=_INTEGER,
    )
)

# Claims before pricing. The factors scale the catalog's prices and the readmission risk.
CLAIM_DRAFTS = StructType(
    _fields(
        claim_id=_TEXT,
        provider_id=_TEXT,
        drg_code=_TEXT,
        total_discharges=_INTEGER,
        charge_factor=_REAL,
        pay_factor=_REAL,
        medicare_share=_REAL,
        readmit_factor=_REAL,
        patient_age_group=_TEXT,
        discharge_year=_INTEGER,
    )
)

# Change feed of new, corrected and voided claims. Rows with the same message_id are duplicates.
CLAIM_FEED = StructType(
    _fields(
        message_id=_INTEGER,
        submitted_at=_UTC_TIME,
        received_at=_UTC_TIME,
        is_void=BooleanType(),
    )
    + CLAIMS.fields
)

# Each row is the full provider record after a change. Rows with the same change_id are duplicates.
PROVIDER_FEED = StructType(
    _fields(change_id=_INTEGER, changed_at=_UTC_TIME) + PROVIDERS.fields
)

# Raw input text files, one row per line; line_id is unique and increases within a file.
DELIVERED_LINES = StructType(_fields(line_id=_INTEGER, file_name=_TEXT, line=_TEXT))

TABLE_SCHEMAS = {
    "claims": CLAIMS,
    "providers": PROVIDERS,
    "drg_catalog": DRG_CATALOG,
    "claim_drafts": CLAIM_DRAFTS,
    "claim_feed": CLAIM_FEED,
    "provider_feed": PROVIDER_FEED,
    "claim_csv": DELIVERED_LINES,
    "provider_csv": DELIVERED_LINES,
}

PRIMARY_KEYS = {"claims": "claim_id", "providers": "provider_id"}

AMOUNT_COLUMNS = ("avg_covered_charges", "avg_total_payments", "avg_medicare_payment")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )
