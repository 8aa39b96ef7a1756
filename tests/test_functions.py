"""Tests comparing column functions against exact arithmetic in Python."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimspark.functions import aggregates, labels, scalars
from claimspark.functions.draws import UniformInteger, UniformChoice, UniformReal
from claimspark.operators.sampling import seeded_draws
from claimspark.session import create_small_df
from tests.comparing import collect_rows


def round_two_places(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def test_percent_rounds_half_away_from_zero_for_all_signs(spark):
    pairs = [
        (part, whole)
        for part in range(-40, 41)
        for whole in (-160, -32, -3, 7, 32, 20000)
    ]
    df = create_small_df(
        spark, [*pairs, (1, 0), (None, 1), (1, None)], "part long, whole long"
    )
    expected = [
        round_two_places(Fraction(100 * part, whole)) for part, whole in pairs
    ] + [None] * 3
    assert [
        row[0] for row in collect_rows(df.select(scalars.percent("part", "whole")))
    ] == expected


def test_round_cents_matches_exact_decimal_products(spark):
    pairs = [
        (cents / 100, share)
        for cents in range(-999, 200_000, 37)
        for share in (0.75, 1.005)
    ]
    df = create_small_df(spark, pairs, "amount double, share double")
    rounded = [
        row[0]
        for row in collect_rows(df.select(scalars.round_cents(df.amount * df.share)))
    ]
    assert rounded == [
        round_two_places(Fraction(str(a)) * Fraction(str(b))) for a, b in pairs
    ]


def test_means_are_exact_and_ignore_nulls_per_column(spark):
    rng = random.Random(3)
    rows = [
        (
            group,
            rng.randint(-500, 500),
            rng.randint(-500, 500) if n else None,
            rng.randint(1, 4),
        )
        for group in range(300)
        for n in range(rng.randint(2, 7))
    ]
    df = create_small_df(spark, rows, "g long, a long, b long, w long").repartition(3)
    agg_df = df.groupBy("g").agg(
        aggregates.group_mean("a / 100"),
        aggregates.mean_difference("a / 100", "b / 100"),
        aggregates.weighted_mean("b / 100", "w"),
    )
    for group, mean, mean_diff, weighted_mean in collect_rows(agg_df):
        _, a, b, w = zip(*(row for row in rows if row[0] == group))
        mean_a = Fraction(sum(a), 100 * len(a))
        mean_b = Fraction(sum(b[1:]), 100 * len(b[1:]))
        assert (mean, mean_diff) == (
            round_two_places(mean_a),
            round_two_places(mean_a - mean_b),
        )
        assert weighted_mean == round_two_places(
            Fraction(int(np.dot(b[1:], w[1:])), 100 * sum(w[1:]))
        )


@pytest.mark.parametrize("stays", [100_000, -9_999_999])
def test_totals_and_row_products_do_not_overflow_beyond_64_bits(spark, stays):
    df = spark.range(1000).selectExpr("9e10 + 0.01D AS amount", f"{stays} AS stays")
    total, mean = df.agg(
        aggregates.total_cents("amount", "stays"),
        aggregates.weighted_mean("amount", "stays"),
    ).first()
    assert mean == 90_000_000_000.01
    assert total == 1000 * 9_000_000_000_001 * stays and abs(total) > 2**63


def test_format_measure_matches_python_rounding(spark):
    values = [number / 100 for number in range(0, 3000)] + [
        68500.0,
        69500.0,
        12345678.5,
    ]
    styles = ("short_percent", "percent", "dollars", "thousands", "millions")
    df = create_small_df(spark, zip(values), "x double")
    assert collect_rows(
        df.select(*(labels.format_measure("x", style) for style in styles))
    ) == [
        (f"{x:.1f}%", f"{x}%", f"${x:,.0f}", f"${x / 1000:.0f}K", f"${x}M")
        for x in values
    ]


def test_format_id_zero_pads_without_truncating(spark):
    df = create_small_df(spark, [(7,), (99999,), (100000,)], "n long")
    ids = collect_rows(df.select(labels.format_id("C", df.n, width=5)))
    assert ids == [("C00007",), ("C99999",), ("C100000",)]


def test_seeded_draws_are_uniform_independent_and_deterministic_per_key(spark):
    count = 20_000
    distributions = {
        "pick": UniformChoice(("a", "b", "c")),
        "integer": UniformInteger(10, 14),
        "real": UniformReal(0.8, 1.4),
    }
    keys = spark.range(count).select(F.concat(F.lit("C"), "id").alias("key"))
    samples = seeded_draws(keys, "key", 42, distributions).toPandas()

    assert set(samples.integer) == {10, 11, 12, 13, 14}
    assert samples.real.between(0.8, 1.4).all()
    assert abs(samples.real.mean() - 1.1) < 5 * 0.6 / math.sqrt(12 * count)
    assert abs(samples.pick.value_counts() / count - 1 / 3).max() < 5 * math.sqrt(
        2 / 9 / count
    )
    assert abs(samples.real.corr(samples.integer)) < 5 / math.sqrt(count)

    key_subset = keys.where("key LIKE '%7'").repartition(3)
    all_rows = set(samples.itertuples(index=False, name=None))
    assert (
        set(collect_rows(seeded_draws(key_subset, "key", 42, distributions))) < all_rows
    )
    assert (
        not set(collect_rows(seeded_draws(key_subset, "key", 43, distributions)))
        & all_rows
    )
