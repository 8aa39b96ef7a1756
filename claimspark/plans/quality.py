"""Data quality checks for claims, and the impact of data issues on the reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from claimspark.functions import exact
from claimspark.functions.scalars import percent, to_dollars
from claimspark.operators.joins import join_providers, semi_join_on_hashes
from claimspark.operators.keys import primary_key_violations
from claimspark.operators.totals import measure_column, aggregate_totals
from claimspark.schemas import AMOUNT_COLUMNS, CLAIMS
from claimspark.session import create_small_df
from claimspark.sources.scratch import materialize

# Maps each validation rule to its violation condition. A payment above the billed charges is not
# a violation, because payments are fixed per DRG and do not depend on the charges.
CLAIM_RULES = {
    "missing_value": " OR ".join(f"{column} IS NULL" for column in CLAIMS.names),
    "no_discharges": "total_discharges <= 0",
    "readmissions_out_of_range": "readmitted_30day < 0 OR readmitted_30day > total_discharges",
    "negative_amount": " OR ".join(f"{column} < 0" for column in AMOUNT_COLUMNS),
    "medicare_above_total": "avg_medicare_payment > avg_total_payments",
}


def split_by_rules(
    claims: DataFrame, rules: Mapping[str, str] = CLAIM_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split claims into valid and invalid rows; ``broken_rules`` lists the violated rules."""
    any_violation = " OR ".join(f"({condition})" for condition in rules.values())
    rule_name_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    invalid_claims = claims.filter(any_violation).selectExpr(
        "*", f"array_compact(array({rule_name_exprs})) AS broken_rules"
    )
    return claims.filter(f"({any_violation}) IS NOT TRUE"), invalid_claims


def feed_key_violations(claim_feed: DataFrame, provider_feed: DataFrame) -> DataFrame:
    """Find null and duplicate primary keys that would prevent loading each feed as is."""
    claim_violations = primary_key_violations(claim_feed, "claim_id")
    provider_violations = primary_key_violations(provider_feed, "provider_id")
    return claim_violations.selectExpr("'claim_feed' AS table_name", "*").union(
        provider_violations.selectExpr("'provider_feed' AS table_name", "*")
    )


def drg_label_conflicts(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find combinations of DRG code and labels on claims that are not in the catalog."""
    label_counts = (
        claims.filter("drg_code IS NOT NULL")
        .groupBy("drg_code", "drg_description", "diagnosis_category")
        .agg(F.count("*").alias("claim_count"))
    )
    expected = catalog.selectExpr(
        "drg_code",
        "drg_description AS catalog_description",
        "diagnosis_category AS catalog_category",
    )
    description_mismatch = F.expr(
        "drg_description IS DISTINCT FROM catalog_description"
    )
    category_mismatch = F.expr("diagnosis_category IS DISTINCT FROM catalog_category")
    issue = (
        F.when(F.isnull("catalog_description"), "unknown_code")
        .when(description_mismatch & category_mismatch, "both")
        .when(description_mismatch, "description")
        .when(category_mismatch, "category")
    )
    checked = label_counts.join(expected, "drg_code", "left").withColumn("issue", issue)
    return checked.filter("issue IS NOT NULL")


def duplicate_claim_groups(claims: DataFrame) -> DataFrame:
    """Find groups of claims that are identical except for their id, with the excess payments.

    Nearly all claims are unique, so 8-byte content hashes are counted first. Only claims with a
    duplicate hash are grouped by the full set of content columns.
    """
    content_cols = [column for column in CLAIMS.names if column != "claim_id"]
    hashed = claims.selectExpr(
        "*", f"xxhash64({', '.join(content_cols)}) AS content_hash"
    )
    duplicate_hashes = materialize(
        hashed.groupBy("content_hash").count().filter("count > 1").drop("count")
    )
    return (
        semi_join_on_hashes(hashed, duplicate_hashes, "content_hash")
        .groupBy("content_hash", *content_cols)
        .agg(
            F.min("claim_id").alias("first_claim_id"),
            F.max("claim_id").alias("last_claim_id"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select(
            "first_claim_id",
            "last_claim_id",
            "provider_id",
            "drg_code",
            "discharge_year",
            "copies",
            to_dollars(f"(copies - 1) * {exact.CLAIM_PAYMENT_CENTS}").alias(
                "excess_payments"
            ),
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, and string lengths or numeric range.

    Value counts are computed first, which combines duplicates before the shuffle, and all measures
    are derived from them. Columns of the same type are counted together, so each is scanned once.
    """
    profiles = [
        _profile_columns_of_kind(
            df, [field.name for field in df.schema if field.dataType == dtype], dtype
        )
        for dtype in dict.fromkeys(field.dataType for field in df.schema)
    ]
    return reduce(DataFrame.union, profiles)


def _profile_columns_of_kind(
    df: DataFrame, columns: list[str], dtype: DataType
) -> DataFrame:
    is_string = dtype == StringType()
    length_expr = "bigint(length(value))" if is_string else "bigint(NULL)"
    numeric_expr = "double(value)" if isinstance(dtype, NumericType) else "double(NULL)"
    stats = (
        df.selectExpr(f"posexplode(array({', '.join(columns)})) AS (position, value)")
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.expr("sum(IF(value IS NULL, count, 0)) AS nulls"),
            F.expr("count(value) AS values"),
            F.expr(f"sum(IF({length_expr} = 0, count, 0)) AS empties"),
            F.expr(f"max({length_expr}) AS max_length"),
            F.expr(f"min({numeric_expr}) AS min_value"),
            F.expr(f"max({numeric_expr}) AS max_value"),
        )
    )
    # Left join from the column names so that every column is listed even if the table is empty.
    names_df = create_small_df(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return names_df.join(stats, "position", "left").selectExpr(
        "column_name",
        "coalesce(nulls, 0) AS null_count",
        "coalesce(values, 0) AS distinct_count",
        f"IF({is_string}, coalesce(empties, 0), NULL) AS empty_count",
        "max_length",
        "min_value",
        "max_value",
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, null cells and string characters per table, to verify that a copy is complete."""

    def compute_totals(name: str, table: DataFrame) -> DataFrame:
        string_cols = [
            field.name for field in table.schema if field.dataType == StringType()
        ]
        null_count_exprs = [f"count_if({column} IS NULL)" for column in table.columns]
        char_count_exprs = [
            f"coalesce(sum(length({column})), 0)" for column in string_cols
        ]
        return table.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"{' + '.join(null_count_exprs)} AS null_cells",
            f"{' + '.join(['0L', *char_count_exprs])} AS text_chars",
        )

    return reduce(
        DataFrame.union, (compute_totals(name, table) for name, table in tables.items())
    )


def report_reconciliation(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Aggregate each year's claims by whether their provider is matched, unknown or missing.

    Only matched claims are included in the reports that join providers.
    """
    known_providers = providers.selectExpr("provider_id", "true AS is_known")
    match_status = (
        F.when(F.col("is_known"), "matched")
        .when(F.isnull("provider_id"), "no_provider")
        .otherwise("unknown_provider")
    )
    joined = join_providers(claims, known_providers, "left").withColumn(
        "link", match_status
    )
    return (
        aggregate_totals(joined, "discharge_year", "link")
        .select(
            "discharge_year",
            "link",
            measure_column("total_claims", "claim_count"),
            measure_column("total_patients"),
            measure_column("total_payments"),
        )
        .selectExpr(
            "*",
            "sum(total_patients) OVER (PARTITION BY discharge_year) AS year_patients",
        )
        .withColumn("patient_share_pct", percent("total_patients", "year_patients"))
        .drop("year_patients")
    )
