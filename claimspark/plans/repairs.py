"""Repair data errors in claims where the correct value is unambiguous."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.joins import attach_drg, join_dimension
from claimspark.sources.scratch import materialize

# Space, tab and no-break space, as a Spark SQL string literal.
_WHITESPACE_SQL_LITERAL = r"' \t\u00a0'"
_KEY_COLUMNS = ("provider_id", "drg_code")
_LABEL_COLUMNS = ("drg_description", "diagnosis_category")


def repair_claims(
    claims: DataFrame, providers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return all claims, correcting malformed keys and mismatched DRG labels.

    An unknown provider id or DRG code is replaced if exactly one known key matches it, ignoring
    case, whitespace and leading zeros. A claim whose code is then in the catalog gets the catalog's
    labels. ``repaired_columns`` is a comma-separated list of changed columns, or null if none.
    """
    repairable_cols = [*_KEY_COLUMNS, *_LABEL_COLUMNS]
    df = claims.selectExpr("*", f"struct({', '.join(repairable_cols)}) AS original")
    df = _repair_key(_repair_key(df, providers, "provider_id"), catalog, "drg_code")
    labels = catalog.selectExpr(
        "drg_code", *(f"{label} AS listed_{label}" for label in _LABEL_COLUMNS)
    )
    change_exprs = ", ".join(
        f"IF({name} <=> original.{name}, NULL, '{name}')" for name in repairable_cols
    )
    return (
        attach_drg(df, labels, "left")
        .selectExpr(
            f"* EXCEPT ({', '.join(_LABEL_COLUMNS)})",
            *(
                f"coalesce(listed_{label}, {label}) AS {label}"
                for label in _LABEL_COLUMNS
            ),
        )
        .selectExpr(
            *claims.columns,
            f"nullif(concat_ws(',', {change_exprs}), '') AS repaired_columns",
        )
    )


def _repair_key(claims: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Map malformed keys to canonical ones via a small lookup table of the distinct variants."""
    normalized_key = rf"regexp_replace(upper(translate({key}, {_WHITESPACE_SQL_LITERAL}, '')), r'^(\D*)0+(\d)', '$1$2') bare"
    unambiguous_keys = (
        dimension.groupBy(F.expr(normalized_key))
        .agg(F.min(key).alias("standard"), F.count("*").alias("namesakes"))
        .filter("namesakes = 1")
    )
    key_mapping = materialize(
        claims.select(key)
        .distinct()
        .selectExpr(key, normalized_key)
        .join(unambiguous_keys, "bare")
        .filter(f"{key} != standard")
        .select(key, "standard")
    )
    return join_dimension(claims, key_mapping, [key], "left").selectExpr(
        f"* EXCEPT ({key}, standard)", f"coalesce(standard, {key}) AS {key}"
    )
