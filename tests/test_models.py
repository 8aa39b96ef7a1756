"""Test estimators and models against brute-force NumPy references or by holdout-year accuracy."""

import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimspark.models import (
    anomalies,
    forecast,
    peers,
    queries,
    rates,
    sketches,
    trimming,
)
from claimspark.models.additive import fit_additive
from claimspark.models.beta_binomial import fit_beta_prior
from claimspark.models.clustering import k_means
from claimspark.models.regressions import CHARGE_FACTORS
from claimspark.session import create_small_df
from claimspark.sources.tables import read_table, read_tables
from tests.builders import (
    make_dirty_tables,
    claim,
    drg,
    provider,
    table,
    write_data_dir,
)
from tests.comparing import assert_same_rows, collect_rows

VALID_COUNTS_FILTER = (
    "total_discharges > 0 and 0 <= readmitted_30day <= total_discharges"
)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("in"), **make_dirty_tables(4))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_pandas_table(data_dir: str, name: str = "claims") -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def matched(data_dir: str) -> pd.DataFrame:
    return read_pandas_table(data_dir).merge(
        read_pandas_table(data_dir, "providers"), on="provider_id"
    )


def read_claims_with_catalog(data_dir: str) -> pd.DataFrame:
    claims = (
        matched(data_dir)
        .drop(columns="diagnosis_category")
        .query("total_discharges > 0")
    )
    return claims.merge(read_pandas_table(data_dir, "drg_catalog"), on="drg_code")


def pivot_by_provider(
    claims: pd.DataFrame, columns: str, values: str = "total_discharges"
) -> pd.DataFrame:
    return claims.pivot_table(values, "provider_id", columns, "sum", fill_value=0)


def test_approx_distinct_providers_is_within_tolerance(spark, data_dir):
    claims = read_pandas_table(data_dir).dropna(
        subset=["provider_id", "drg_code", "discharge_year"]
    )
    with_rollup = pd.concat([claims, claims.assign(discharge_year=-1)])
    exact = with_rollup.groupby(["drg_code", "discharge_year"]).provider_id.agg(
        ["size", "nunique"]
    )
    rows = collect_rows(queries.approx_distinct_providers(spark, data_dir).fillna(-1))
    assert len(rows) == len(exact)
    for code, year, claim_count, estimate in rows:
        size, distinct = exact.loc[code, year]
        assert claim_count == size and abs(estimate - distinct) <= max(
            0.05 * distinct, 2
        )


def test_approx_distinct_providers_ignores_duplicates(spark):
    def collect_estimates(claims):
        result = sketches.approx_distinct_providers(sketches.provider_sketches(claims))
        return collect_rows(
            result.drop("claim_count").orderBy("drg_code", "discharge_year")
        )

    unique_df = spark.range(1, 2**16, numPartitions=1).selectExpr(
        "string(id) AS provider_id",
        "string(int(log2(id + 0.5))) AS drg_code",
        "2020 AS discharge_year",
    )
    expected = collect_estimates(unique_df)
    assert collect_estimates(unique_df.union(unique_df).repartition(9)) == expected
    assert all(
        count == pytest.approx(2 ** int(code), rel=0.05) for code, _, count in expected
    )


def test_approx_quantiles_are_observed_charges_within_rank_error(spark, data_dir):
    keys = ["state", "diagnosis_category"]
    claims = (
        matched(data_dir)
        .dropna(subset="avg_covered_charges")
        .fillna(dict.fromkeys(keys, "?"))
    )
    groups = claims.groupby(keys).avg_covered_charges
    rows = collect_rows(queries.approx_charge_quantiles(spark, data_dir).fillna("?"))
    assert len(rows) == len(groups)
    for state, category, count, *estimates in rows:
        values = np.sort(groups.get_group((state, category)))
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(values == estimate) + 1
            assert abs(ranks - quantile * count).min() <= 0.002 * count + 1


def test_rate_intervals_match_provider_level_bootstrap(spark, scattered, data_dir):
    valid = matched(data_dir).query(VALID_COUNTS_FILTER).fillna({"state": "?"})
    sums = valid.groupby(["state", "provider_id"])[
        ["readmitted_30day", "total_discharges"]
    ].sum()
    rows = collect_rows(queries.state_rate_intervals(spark, data_dir).fillna("?"))
    assert_same_rows(
        collect_rows(queries.state_rate_intervals(scattered, data_dir).fillna("?")),
        rows,
    )
    assert len(rows) == valid.state.nunique()
    for state, count, rate, low, high in rows:
        events, discharges = sums.loc[state].to_numpy().T
        assert (count, rate) == (
            len(discharges),
            pytest.approx(100 * events.sum() / discharges.sum()),
        )
        assert 0 <= low <= high <= 100
        if count == 1:
            assert low == high == rate
        if count >= 30:
            draws = np.random.default_rng(0).integers(count, size=(20_000, count))
            resampled = 100 * events[draws].sum(axis=1) / discharges[draws].sum(axis=1)
            assert 0.002 < (resampled < low).mean() < 0.08
            assert 0.92 < (resampled < high).mean() < 0.998


@pytest.mark.parametrize("ids", [("P0001", "P0002"), ("P0004", "P0570")])
def test_rate_interval_spans_two_dissimilar_providers_regardless_of_ids(spark, ids):
    claims = [
        claim(
            provider_id,
            provider_id=provider_id,
            total_discharges=100,
            readmitted_30day=readmitted,
        )
        for provider_id, readmitted in zip(ids, (5, 45))
    ]
    tables = table(spark, "claims", claims), table(
        spark, "providers", map(provider, ids)
    )
    assert collect_rows(rates.state_rate_intervals(*tables)) == [
        ("OH", 2, 25.0, 5.0, 45.0)
    ]


def test_beta_prior_detects_small_overdispersion_in_large_counts(spark):
    events = [100_000_000 + offset for offset in (-30_000, -10_000, 0, 0, 40_000)]
    counts = create_small_df(spark, [(k, 10**9) for k in events], "k long, n long")
    prior = fit_beta_prior(counts, "k", "n")
    # For large n the counts are approximately normal, with variance n p (1 - p) (1 + n / strength).
    strength = 10**9 / (np.var(events) / (10**9 * 0.1 * 0.9) - 1)
    assert prior == pytest.approx((0.1, strength), rel=1e-3)


def test_beta_prior_maximises_likelihood(spark):
    rng = np.random.default_rng(1)
    trials = np.exp(rng.uniform(0, 14, 3000)).astype(int)
    events = rng.binomial(trials, rng.beta(6, 30, len(trials)))
    prior = fit_beta_prior(
        create_small_df(spark, zip(events, trials), "k long, n long"), "k", "n"
    )

    def log_likelihood(mean, strength):
        def log_beta(a, b):
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

        a, b = mean * strength, (1 - mean) * strength
        return sum(
            log_beta(k + a, n - k + b) - log_beta(a, b) for k, n in zip(events, trials)
        )

    for mean_factor, strength_factor in (
        (1.0001, 1),
        (0.9999, 1),
        (1, 1.001),
        (1, 0.999),
    ):
        perturbed = log_likelihood(
            prior.mean * mean_factor, prior.strength * strength_factor
        )
        assert perturbed < log_likelihood(*prior)


@pytest.mark.parametrize(
    "counts",
    [
        [(3, 10)],
        [(10, 100), (21, 200), (5, 50)],
        [(0, 5), (0, 9)],
        [(0, 5), (9, 9)],
        [(0, 1), (1, 1)],
    ],
)
def test_smoothing_falls_back_to_pooled_rate_when_prior_is_degenerate(spark, counts):
    claims = [
        claim(
            f"C{n}",
            provider_id=f"P{n}",
            readmitted_30day=events,
            total_discharges=discharges,
        )
        for n, (events, discharges) in enumerate(counts)
    ]
    providers = table(
        spark, "providers", [provider(row["provider_id"]) for row in claims]
    )
    rows = collect_rows(
        rates.smoothed_provider_rates(table(spark, "claims", claims), providers)
    )
    pooled_rate = pytest.approx(100 * np.divide(*np.sum(counts, axis=0)))
    assert [row[3:] for row in rows] == [(pooled_rate, pooled_rate)] * len(counts)


def test_smoothed_rates_are_posterior_means_under_shared_prior(spark, sample_dir):
    result = queries.smoothed_provider_rates(spark, sample_dir).toPandas()
    raw_rate = 100 * result.readmissions / result.total_patients
    shrinkage_ratio = (raw_rate - result.smoothed_rate_pct) / (
        result.smoothed_rate_pct - result.prior_rate_pct
    )
    strengths = shrinkage_ratio * result.total_patients
    assert set(result.provider_id) == set(
        matched(sample_dir).query(VALID_COUNTS_FILTER).provider_id
    )
    assert strengths.min() > 0 and strengths.max() == pytest.approx(strengths.min())


def test_similar_providers_approximate_exact_nearest_neighbours(spark, data_dir):
    case_mix = pivot_by_provider(read_claims_with_catalog(data_dir), "drg_code")
    unit_vectors = case_mix.div(np.linalg.norm(case_mix, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T * (1 - np.eye(len(unit_vectors)))
    tables = read_tables(spark, data_dir, "claims", "providers", "drg_catalog")
    actual = peers.similar_providers(*tables, block_size=32).toPandas()

    expected = [cosines.at[pair] for pair in zip(actual.provider_id, actual.peer_id)]
    assert actual.similarity.tolist() == pytest.approx(expected) and min(expected) > 0
    assert not actual.duplicated(["provider_id", "peer_id"]).any()
    assert actual.similarity.sum() >= 0.9 * np.sort(cosines)[:, -5:].sum()
    for _, neighbours in actual.sort_values("place").groupby("provider_id"):
        assert neighbours.place.tolist() == [1, 2, 3, 4, 5][: len(neighbours)]
        assert neighbours.similarity.is_monotonic_decreasing


def test_similar_providers_defaults_handle_near_uniform_case_mix(spark):
    rng = np.random.default_rng(0)
    discharges = rng.integers(80, 121, (4000, 120)) * (rng.random((4000, 120)) < 0.15)
    rows = [
        (f"P{p}", f"{code:03d}", discharges[p, code])
        for p, code in zip(*np.nonzero(discharges))
    ]
    claims = create_small_df(
        spark, rows, "provider_id string, drg_code string, total_discharges long"
    )
    catalog = table(spark, "drg_catalog", [drg(f"{code:03d}") for code in range(120)])
    actual = peers.similar_providers(
        claims, claims.select("provider_id").distinct(), catalog
    )

    unit_vectors = discharges / np.linalg.norm(discharges, axis=1, keepdims=True)
    top_similarities = np.sort(unit_vectors @ unit_vectors.T)[:, -6:-1]
    assert actual.agg(F.sum("similarity")).first()[0] >= 0.99 * top_similarities.sum()


def test_k_means_assigns_rare_points_to_separate_clusters(spark):
    features = [f"x{n}" for n in range(1, 8)]
    df = spark.range(400_000).selectExpr(
        "id", *(f"double(id = {x[1]}) AS {x}" for x in features)
    )
    clusters = (
        k_means(df, features, 8, "id", seed=42)
        .groupBy("cluster")
        .agg(F.max("distance"))
    )
    assert sorted(collect_rows(clusters)) == [
        (cluster_id, 0.0) for cluster_id in range(8)
    ]


def test_peer_groups_are_compact_and_deterministic(spark, scattered, data_dir):
    discharges = pivot_by_provider(
        read_claims_with_catalog(data_dir), "diagnosis_category"
    )
    profiles = discharges.div(discharges.sum(axis=1), axis=0)
    result = queries.provider_peer_groups(spark, data_dir)
    assert_same_rows(
        collect_rows(queries.provider_peer_groups(scattered, data_dir)),
        collect_rows(result),
    )

    actual = result.toPandas().set_index("provider_id").loc[profiles.index]
    centroids = profiles.groupby(actual.peer_group).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == list(range(8))
    assert actual.total_patients.tolist() == discharges.sum(axis=1).tolist()
    assert actual.distance.tolist() == pytest.approx(
        distances[range(len(actual)), actual.peer_group]
    )
    assert (actual.distance**2).sum() <= 0.55 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    assert (distances.argmin(axis=1) == actual.peer_group).mean() >= 0.97


def test_identical_profiles_share_a_peer_group(spark):
    ids = ["P1", "P2", "P3"]
    result = peers.provider_peer_groups(
        table(
            spark,
            "claims",
            [claim(provider_id, provider_id=provider_id) for provider_id in ids],
        ),
        table(spark, "providers", map(provider, ids)),
        table(spark, "drg_catalog", [drg("470")]),
    )
    assert sorted(collect_rows(result)) == [
        (provider_id, 10, 0, 0.0) for provider_id in ids
    ]


def test_price_levels_match_dense_alternating_fit(spark, data_dir):
    billed = read_claims_with_catalog(data_dir).query("avg_covered_charges > 0")
    discharges = pivot_by_provider(billed, "drg_code")
    billed = billed.eval("charges = avg_covered_charges * total_discharges")
    charges = pivot_by_provider(billed, "drg_code", "charges")
    levels = pd.Series(1.0, discharges.index)
    for _ in range(50):
        previous = levels
        levels = charges.sum(axis=1) / (
            discharges @ (charges.sum() / (levels @ discharges))
        )
        if (abs(levels - previous) <= 1e-6 * previous).all():
            break
    expected = list(zip(discharges.index, map(int, discharges.sum(axis=1)), levels))
    assert_same_rows(
        collect_rows(queries.provider_price_levels(spark, data_dir)), expected
    )


def reference_trimmed_stats(charges) -> tuple:
    inliers, trim_rounds = np.array(charges), 0
    while len(set(inliers)) > 1:
        log_charges = np.log(inliers)
        is_inlier = (
            abs(log_charges - log_charges.mean()) <= 3 * log_charges.std() + 1e-13
        )
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
        trim_rounds = trim_rounds + 1
    return len(inliers), len(charges) - len(inliers), trim_rounds, float(inliers.mean())


def test_trimming_matches_reference_implementation(spark, data_dir):
    billed = read_pandas_table(data_dir).query("avg_covered_charges > 0")
    with_catalog = billed.merge(
        read_pandas_table(data_dir, "drg_catalog"), on="drg_code"
    )
    charges_by_drg = with_catalog.groupby(
        ["drg_code", "base_charge"]
    ).avg_covered_charges
    expected = [
        (code, *reference_trimmed_stats(charges), int(base))
        for (code, base), charges in charges_by_drg
    ]
    assert_same_rows(
        collect_rows(queries.trimmed_drg_base_charges(spark, data_dir)), expected
    )


def test_trimming_edge_cases(spark):
    cases = {
        "all equal": [19.99] * 30,
        "on the fence": [100.0] * 9 + [700.0],
        "just beyond": [100.0] * 10 + [700.0],
        "a cent apart": [90000.0] * 40 + [90000.01] * 40 + [90000.09, 3.0],
        "common": np.random.default_rng(0).lognormal(10, 0.5, 20_000).round(2).tolist(),
        "common with a far tail": [100.0, 101.0] * 9200 + [9000.0] * 1600,
        "one by one": [100.0, 101.0] * 20 + [100 * 1.02 ** (3**n) for n in range(1, 6)],
    }
    claims = [
        claim("C", drg_code=code, avg_covered_charges=charge)
        for code, charges in cases.items()
        for charge in charges
    ]
    catalog = table(spark, "drg_catalog", map(drg, cases))
    rows = collect_rows(
        trimming.trimmed_drg_base_charges(table(spark, "claims", claims), catalog)
    )
    assert_same_rows(
        rows,
        [
            (code, *reference_trimmed_stats(charges), 300)
            for code, charges in cases.items()
        ],
    )


def fit_ridge_effects(
    df: pd.DataFrame, factors, target: pd.Series, weights=1.0
) -> dict:
    design = pd.get_dummies(df[list(factors)].astype(str), prefix_sep="|", dtype=float)
    design.insert(0, "intercept|", 1.0)
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weighted = design.T * weights
    return dict(
        zip(design, np.linalg.solve(weighted @ design + penalty, weighted @ target))
    )


def test_charge_multipliers_match_dense_ridge_fit(spark, data_dir):
    claims = (
        matched(data_dir).query("avg_covered_charges > 0").dropna(subset=CHARGE_FACTORS)
    )
    claims = claims.astype({"discharge_year": int})
    expected = fit_ridge_effects(
        claims, CHARGE_FACTORS, np.log(claims.avg_covered_charges)
    )
    model = collect_rows(queries.charge_driver_model(spark, data_dir))
    effects = {
        f"{factor}|{level}": math.log(multiplier)
        for factor, level, _, multiplier in model
    }
    assert effects == pytest.approx(expected, abs=1e-8)
    levels = claims.assign(intercept="").astype(str)
    for factor, level, count, _ in model:
        assert count == (levels[factor] == level).sum()


def test_additive_fit_is_numerically_stable_with_huge_weights(spark):
    df = spark.range(1, 36).selectExpr(
        "id % 5 AS a",
        "id % 7 AS b",
        "10.1 + (a - 2) / 3 + (b - 3) / 7 AS y",
        "1e11 * id AS w",
    )
    effects = {
        row[:2]: row[3] for row in collect_rows(fit_additive(df, ["a", "b"], "y", "w"))
    }
    actual = effects["intercept", ""], effects["a", "0"], effects["b", "6"]
    assert actual == pytest.approx((10.1, -2 / 3, 3 / 7), abs=1e-9)


def test_additive_fit_treats_null_as_a_factor_level(spark):
    unbalanced = spark.range(240).where("hash(id) % 9 != 0")
    df = unbalanced.selectExpr(
        "id % 3 AS a", "nullif(id % 8, 0) AS b", "sin(id) + id % 3 AS y"
    )
    pdf = df.selectExpr("a", "coalesce(string(b), 'None') AS b", "y").toPandas()
    model = collect_rows(fit_additive(df, ["a", "b"], "y"))
    effects = {f"{factor}|{level}": effect for factor, level, _, effect in model}
    assert effects == pytest.approx(fit_ridge_effects(pdf, "ab", pdf.y), abs=1e-8)


def test_additive_fit_matches_dense_ridge_for_weighted_high_cardinality_nested_factors(
    spark,
):
    factors = ["code", "category", "age"]
    df = spark.range(6000).selectExpr(
        "id % 2200 AS code",
        "code % 14 AS category",
        "pmod(hash(id), 5) AS age",
        "sin(code) + category / 5 + age / 9 + cos(id) / 10 AS y",
        "pow(10, 1 + pmod(hash(code), 6)) AS w",
    )
    pdf = df.toPandas()
    effects = {
        f"{f}|{level}": e
        for f, level, _, e in collect_rows(fit_additive(df, factors, "y", "w"))
    }
    assert effects == pytest.approx(
        fit_ridge_effects(pdf, factors, pdf.y, pdf.w), abs=1e-6
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "sample_dir"])
def test_readmission_risk_beats_pooled_rate_baseline_on_holdout_year(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    claims = read_pandas_table(data_dir)
    training = claims.query(f"2018 <= discharge_year <= 2023 and {VALID_COUNTS_FILTER}")
    pooled_rate = training.readmitted_30day.sum() / training.total_discharges.sum()
    scored = queries.readmission_risk_model(spark, data_dir).toPandas()
    assert sorted(scored.claim_id) == sorted(
        claims.query("discharge_year == 2024").claim_id
    )
    assert scored.risk.between(0, 1, inclusive="neither").all()

    valid = scored.query(VALID_COUNTS_FILTER).eval(
        "rate = readmitted_30day / total_discharges"
    )
    model_sse, baseline_sse = (
        valid.total_discharges @ (valid.rate - p) ** 2
        for p in (valid.risk, pooled_rate)
    )
    assert model_sse <= 0.7 * baseline_sse


@pytest.mark.parametrize("tables", ["tiny_dir", "sample_dir"])
def test_imputed_payments_beat_global_share_baseline_on_holdout_year(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    paid = read_pandas_table(data_dir).query("avg_total_payments > 0")
    result = (
        queries.impute_medicare_payment(spark, data_dir)
        .toPandas()
        .merge(paid, how="outer")
    )
    assert len(result) == len(paid)
    assert result.predicted_payment.between(0, result.avg_total_payments).all()
    assert result.is_imputed.equals(result.avg_medicare_payment.isna())
    filled = result.avg_medicare_payment.fillna(result.predicted_payment)
    assert result.filled_payment.equals(filled)

    labelled = result.query("0 <= avg_medicare_payment <= avg_total_payments")
    training = labelled.query("2018 <= discharge_year <= 2023")
    global_share = (
        training.avg_medicare_payment.sum() / training.avg_total_payments.sum()
    )
    holdout = labelled.query("discharge_year == 2024")
    baseline_mae = abs(
        holdout.avg_total_payments * global_share - holdout.avg_medicare_payment
    ).mean()
    assert (
        abs(holdout.predicted_payment - holdout.avg_medicare_payment).mean()
        <= 0.6 * baseline_mae
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "sample_dir"])
def test_forecast_beats_prior_year_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = (
        queries.forecast_drg_payments(spark, data_dir).toPandas().set_index("drg_code")
    )
    claims = read_pandas_table(data_dir).eval(
        "payments = avg_total_payments * total_discharges"
    )
    yearly = claims.pivot_table(
        "payments", "drg_code", "discharge_year", "sum", fill_value=0
    )
    assert result.prior_payments.tolist() == pytest.approx(
        yearly.loc[result.index, 2023].tolist()
    )
    assert result.actual_payments.tolist() == pytest.approx(
        yearly.loc[result.index, 2024].tolist()
    )
    errors = result.sub(result.actual_payments, axis=0).abs().sum()
    assert (
        result.forecast_payments.ge(0).all()
        and errors.forecast_payments < errors.prior_payments
    )


def test_trend_is_robust_to_an_outlier_year():
    totals = {2018: 100.0, 2019: 110.0, 2020: 40.0, 2021: 133.1, 2022: 146.41}
    assert forecast.extrapolate_trend(totals, 2023) == pytest.approx(161.051)
    assert forecast.extrapolate_trend({2020: 5.0, 2021: -1.0}, 2022) == pytest.approx(
        5.0
    )


@pytest.mark.parametrize(
    "query, outcome, prediction",
    [
        (queries.readmission_risk_model, "readmitted_30day", "risk"),
        (queries.impute_medicare_payment, "avg_medicare_payment", "predicted_payment"),
        (queries.forecast_drg_payments, "avg_total_payments", "forecast_payments"),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, outcome, prediction
):
    tables = make_dirty_tables(4)
    for row in tables["claims"]:
        if row["discharge_year"] == 2024:
            row[outcome] = 1
    results = [
        query(spark, input_dir)
        for input_dir in (awkward_dir, write_data_dir(tmp_path, **tables))
    ]
    assert_same_rows(
        *(
            collect_rows(result.select(result.columns[0], prediction))
            for result in results
        )
    )


def test_injected_billing_anomalies_rank_in_audit_top_five(spark, sample_dir):
    claim_counts = matched(sample_dir).provider_id.value_counts()
    anomalous_ids = random.Random(0).sample(
        sorted(claim_counts[claim_counts.between(30, 100)].index), 3
    )
    # Synthetic billing fraud, injected for this test.
    overrides_by_signal = {
        "billed_price": ("avg_covered_charges", "avg_covered_charges * 12"),
        "medicare_share": ("avg_medicare_payment", "avg_total_payments * 0.3"),
        "readmissions": ("readmitted_30day", "total_discharges div 2"),
    }
    claims = read_table(spark, sample_dir, "claims")
    for provider_id, (column, value_expr) in zip(
        anomalous_ids, overrides_by_signal.values()
    ):
        override = F.expr(f"IF(provider_id = '{provider_id}', {value_expr}, {column})")
        claims = claims.withColumn(column, override)
    scores = anomalies.billing_anomaly_scores(
        claims, *read_tables(spark, sample_dir, "providers", "drg_catalog")
    ).toPandas()

    assert set(scores.provider_id) == set(
        read_claims_with_catalog(sample_dir).provider_id
    )
    assert sorted(scores.audit_rank) == list(range(1, len(scores) + 1))
    assert scores.sort_values("audit_rank").anomaly_score.is_monotonic_decreasing
    top = scores.query("audit_rank <= 5")
    assert set(zip(anomalous_ids, overrides_by_signal)) <= set(
        zip(top.provider_id, top.leading_signal)
    )
