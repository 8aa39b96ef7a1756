"""Case-mix-adjusted provider price levels."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.joins import attach_drg
from claimspark.sources.catalog import get_catalog_values, index_drg_codes
from claimspark.sources.scratch import materialize


def provider_price_levels(
    claims: DataFrame,
    providers: DataFrame,
    catalog: DataFrame,
    tolerance: float = 1e-6,
    max_iterations: int = 50,
) -> DataFrame:
    """Estimate each provider's price level, adjusted for case mix.

    Charges are modelled as provider level * DRG price * discharges. Starting from levels of 1,
    prices and levels are updated alternately until no level's relative change exceeds
    ``tolerance``. Levels are never materialized: each provider row holds its discharges per code,
    so its level can be derived from the prices. Each iteration is a single pass that collects one
    price per catalog code to the driver.
    """
    drg_codes = get_catalog_values(catalog, "drg_code")
    billed_claims = claims.filter("avg_covered_charges > 0 AND total_discharges > 0")
    case_mixes = materialize(
        attach_drg(billed_claims, index_drg_codes(claims.sparkSession, drg_codes))
        .groupBy("provider_id", "code_no")
        .agg(
            F.expr("sum(total_discharges) AS stays"),
            F.expr("sum(avg_covered_charges * total_discharges) AS charges"),
        )
        .groupBy("provider_id")
        .agg(
            F.expr("sum(stays) AS total_patients"),
            F.expr("sum(charges) AS total_charges"),
            F.expr("collect_list(struct(code_no, stays, charges)) AS cases"),
        )
        .join(providers, "provider_id", "left_semi")
    )

    level_expr = prev_level_expr = "1D"
    for iteration in range(max_iterations):
        drg_stats = (
            case_mixes.selectExpr(
                "cases", f"{level_expr} AS level", f"{prev_level_expr} AS earlier"
            )
            .selectExpr("level", "earlier", "inline(cases)")
            .groupBy("code_no")
            .agg(
                F.expr("sum(charges) / sum(level * stays) AS price"),
                F.expr("max(abs(level - earlier) / earlier) AS movement"),
            )
            .collect()
        )
        if iteration > 0 and all(row.movement <= tolerance for row in drg_stats):
            break
        prices = {row.code_no: row.price for row in drg_stats}
        prev_level_expr = level_expr
        level_expr = _price_level_expr(
            [prices.get(i, 0) for i in range(len(drg_codes))]
        )
    return case_mixes.selectExpr(
        "provider_id", "total_patients", f"{level_expr} AS price_level"
    )


def _price_level_expr(prices: list[float]) -> str:
    price_expr = f"from_json('{json.dumps(prices)}', 'array<double>')[item.code_no]"
    return f"total_charges / aggregate(cases, 0D, (total, item) -> total + {price_expr} * item.stays)"
