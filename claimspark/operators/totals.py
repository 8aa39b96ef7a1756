"""Additive claim totals and the report measures derived from them.

Totals contain only sums and counts, so they can be rolled up to a coarser grain and a voided claim
can be subtracted. Reports use this to pre-aggregate claims per provider before joining providers,
so even the largest provider shuffles just one row. Jobs use it to build many reports from a single
pass over the claims.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.functions import exact
from claimspark.operators.joins import fits_broadcast

_COUNT_SOURCE_COLUMNS = {
    "patients": "total_discharges",
    "readmissions": "readmitted_30day",
}
_AMOUNT_SPLITS = {
    "billed": exact.Split.cents_of("avg_covered_charges"),
    "paid": exact.Split.cents_of("avg_total_payments"),
    "medicare": exact.Split.cents_of("avg_medicare_payment"),
    "payments": exact.Split.cents_of("avg_total_payments").times("total_discharges"),
}


def _build_contribution_exprs() -> dict[str, str]:
    """Build SQL for a claim's contribution to each total. ``*_known`` counts non-null values."""
    exprs = {"claims": "1L"}
    for name, source_col in _COUNT_SOURCE_COLUMNS.items():
        exprs[f"{name}_sum"] = source_col
        exprs[f"{name}_known"] = f"IF({source_col} IS NULL, 0L, 1L)"
    for name, cents in _AMOUNT_SPLITS.items():
        exprs[f"{name}_high"], exprs[f"{name}_low"] = cents
        exprs[f"{name}_known"] = f"IF({cents.low} IS NULL, 0L, 1L)"
    return exprs


def _null_if_no_values(name: str, expr: str) -> str:
    """Null out ``expr`` if no values remain, since a fully retracted sum would otherwise be 0."""
    return f"IF({name}_known > 0, {expr}, NULL)"


def _count_total_expr(name: str) -> str:
    return _null_if_no_values(name, f"{name}_sum")


def _cents_split(name: str) -> exact.Split:
    return exact.Split(f"{name}_high", f"{name}_low")


def _cents_split_and_count(name: str) -> tuple[exact.Split, str]:
    return _cents_split(name), f"{name}_known"


_CONTRIBUTION_EXPRS = _build_contribution_exprs()
TOTAL_COLUMNS = tuple(_CONTRIBUTION_EXPRS)

# Means are per claim, not weighted by discharges. Claim counts are row counts, because claim_id is
# the primary key. Two-decimal values are computed exactly and rounded once, half away from zero.
MEASURES = {
    "total_claims": "coalesce(claims, 0L)",
    "total_patients": _count_total_expr("patients"),
    "total_readmissions": _count_total_expr("readmissions"),
    "readmit_rate_pct": exact.percent(
        _count_total_expr("readmissions"), "patients_sum"
    ),
    "avg_billed": exact.mean(*_cents_split_and_count("billed")),
    "avg_payment": exact.mean(*_cents_split_and_count("paid")),
    "avg_medicare_paid": exact.mean(*_cents_split_and_count("medicare")),
    "avg_cost_gap": exact.mean_difference(
        _cents_split_and_count("billed"), _cents_split_and_count("medicare")
    ),
    "payment_cents": _null_if_no_values("payments", _cents_split("payments").joined()),
    "total_payments": _null_if_no_values(
        "payments", exact.dollars(_cents_split("payments").joined())
    ),
    "total_payments_M": _null_if_no_values(
        "payments", exact.millions(_cents_split("payments"))
    ),
}


def measure_column(name: str, alias: str | None = None) -> Column:
    """Return one of ``MEASURES`` as a column to select from a totals DataFrame."""
    return F.expr(f"{MEASURES[name]} AS {alias or name}")


def build_total_aggregates(df: DataFrame) -> list[Column]:
    """Build the sum aggregates for ``df``, which contains either raw claims or claim totals."""
    is_aggregated = set(TOTAL_COLUMNS) <= set(df.columns)
    return [
        F.expr(f"sum({name if is_aggregated else expr}) AS {name}")
        for name, expr in _CONTRIBUTION_EXPRS.items()
    ]


def aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate totals by ``keys``, from claims or from totals at any grain that includes them."""
    return df.groupBy(*keys).agg(*build_total_aggregates(df))


def provider_totals(claims: DataFrame, providers: DataFrame, *keys: str) -> DataFrame:
    """Aggregate totals by provider and any extra ``keys``, then inner join provider attributes."""
    return aggregate_totals(claims, "provider_id", *keys).join(providers, "provider_id")


def aggregate_totals_by_attribute(
    claims: DataFrame, providers: DataFrame, attribute: str
) -> DataFrame:
    """Aggregate totals by a provider attribute, excluding claims with no matching provider.

    If providers can be broadcast, each task shuffles only one row per attribute value. Otherwise
    claims are pre-aggregated per provider so that the join does not shuffle individual claims.
    """
    lookup_df = providers.select("provider_id", attribute)
    facts_df = (
        claims if fits_broadcast(lookup_df) else aggregate_totals(claims, "provider_id")
    )
    return aggregate_totals(facts_df.join(lookup_df, "provider_id"), attribute)


def to_signed_totals(claims: DataFrame, sign: int | str, *keys: str) -> DataFrame:
    """Convert each claim to a totals delta. ``sign`` is 1 (add), -1 (retract) or a column name."""
    return claims.selectExpr(
        *keys,
        *(f"{sign} * {expr} AS {name}" for name, expr in _CONTRIBUTION_EXPRS.items()),
    )
