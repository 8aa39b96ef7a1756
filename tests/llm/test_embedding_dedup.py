import math

import numpy as np
import pytest

from claimspark.llm.binary_codes import Quantiser, learn_rotation
from claimspark.llm.embedding_dedup import embedding_duplicate_groups
from claimspark.llm.vectors import normalize_rows
from claimspark.session import create_small_df
from tests.comparing import collect_rows
from tests.llm.corpora import reference_connected_components, with_conflicting_columns


def make_vectors_df(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def perturb_to_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    noise -= unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * normalize_rows(noise)


@pytest.mark.parametrize("tile_size", [512, 16])
def test_dense_clusters_and_duplicates_match_brute_force(scattered, tile_size):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.normal(size=(400, 48)))
    cluster = perturb_to_cosine(rng, np.repeat(originals[:1], 250, axis=0), 0.998)
    near = perturb_to_cosine(rng, originals[:80], 0.995)
    far = perturb_to_cosine(rng, originals[80:160], 0.9799)
    matrix = rng.permutation(
        np.vstack([originals, cluster, near, far, originals[:40], cluster[:30] * 7])
    )
    labels = (rng.random(len(matrix)) < 0.2).astype(int)
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.98) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(
        range(len(matrix)), zip(*np.nonzero(adjacency))
    )

    vectors_df = make_vectors_df(
        scattered, zip(roots, matrix.tolist(), labels.tolist())
    )
    groups_df = embedding_duplicate_groups(vectors_df, tile_size=tile_size)
    assert sorted(collect_rows(groups_df)) == [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in roots.items()
    ]


@pytest.mark.parametrize("common_part", [0.0, 1.5])
def test_recall_at_similarity_threshold(spark, common_part):
    rng = np.random.default_rng(2)
    originals = normalize_rows(
        rng.normal(size=(2000, 64)) * np.linspace(0.3, 1.7, 64) + common_part
    )
    matrix = np.vstack([originals, perturb_to_cosine(rng, originals, 0.98001)])
    vectors_df = make_vectors_df(
        spark, ((i, vector, None) for i, vector in enumerate(matrix.tolist()))
    )
    groups_df = embedding_duplicate_groups(vectors_df, within=None, sample_size=1000)
    assert groups_df.filter("vec_id = component_id + 2000").count() >= 0.99 * 2000


def test_recall_on_held_out_vectors():
    rng = np.random.default_rng(4)
    sample, held_out = (
        normalize_rows(rng.normal(size=(count, 64))) for count in (2000, 10_000)
    )
    quantiser = Quantiser.fit(sample, min_cosine=0.98, recall=0.999, key_bits=24)
    bit_diffs = quantiser.keys(held_out) ^ quantiser.keys(
        perturb_to_cosine(rng, held_out, 0.98)
    )
    within_radius = np.bitwise_count(bit_diffs).sum(axis=1) <= quantiser.radius
    assert ((bit_diffs == 0).any(axis=1) & within_radius).mean() >= 0.997


def test_rotation_balances_bits_and_reduces_quantisation_error():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2000, 16)) * np.geomspace(0.1, 3, 16)
    rotation = learn_rotation(points, rng)
    random_rotation, _ = np.linalg.qr(rng.normal(size=(16, 16)))
    assert rotation @ rotation.T == pytest.approx(np.eye(16), abs=1e-9)
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()
    assert (points @ rotation > 0).mean(axis=0) == pytest.approx([0.5] * 16, abs=0.05)


def test_handles_edge_case_rows(spark):
    duplicates_2d = [
        (1, [1.0, 0.0], 0),
        *[(2, [1e300, 1e298], 0)] * 2,
        (3, [1e-300, 0], 0),
    ]
    duplicates_3d = [(4, [1.0, 0.0, 0.0], 0), (5, [1.0, 0.01, 0.0], 0)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singletons = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (6, [1.0, 0.0], 1),
        (7, [1.0, 0.0], None),
        (8, [1.0, 0.0], None),
        (None, [1.0, 0], 0),
    ]
    groups_df = embedding_duplicate_groups(
        make_vectors_df(spark, duplicates_2d + duplicates_3d + singletons)
    )
    expected = [(i, 3, 1, i == 1) for i, _, _ in duplicates_2d] + [
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    expected += [(i, 0, i, True) for i, _, _ in singletons]
    assert sorted(collect_rows(groups_df), key=repr) == sorted(expected, key=repr)


def test_handles_empty_and_single_row_input(spark):
    assert collect_rows(embedding_duplicate_groups(make_vectors_df(spark, []))) == []
    groups_df = embedding_duplicate_groups(make_vectors_df(spark, [(1, [2.0], 0)]))
    assert collect_rows(groups_df) == [(1, 0, 1, True)]
