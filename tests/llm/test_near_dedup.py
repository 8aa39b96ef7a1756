import random
from itertools import combinations

import pytest

from claimspark.llm.components import connected_components
from claimspark.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from claimspark.llm.sketches import SimilarityRule
from claimspark.session import create_small_df
from tests.comparing import collect_rows
from tests.llm.corpora import (
    reference_connected_components,
    documents,
    random_text,
    random_words,
)


def brute_force_near_dedup(texts: list[str], width: int) -> list[tuple]:
    shingles = []
    for text in texts:
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingles)), 2)
        if shingles[i]
        and 100 * len(shingles[i] & shingles[j]) >= 80 * len(shingles[i] | shingles[j])
    ]
    roots = reference_connected_components(range(len(shingles)), edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], edit_count: int
) -> list[str]:
    edited = list(original)
    for index, word in zip(
        rng.sample(range(len(edited)), edit_count), random_words(rng, edit_count)
    ):
        edited[index] = word
    return edited


def make_near_threshold_corpus() -> list[str]:
    """Generate near-duplicate clusters, a long edit chain, templated texts and very short texts."""
    rng, texts = random.Random(4), []
    for length in (12, 40, 120, 400):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 25))
            for _ in range(50)
        ]
        texts += [
            original[: length - n_trimmed]
            for n_trimmed in range(0, length // 2, 1 + length // 20)
        ]
    revision = random_words(rng, 150)
    for _ in range(40):
        texts.append(revision := apply_random_edits(rng, revision, 3))
    template = random_words(rng, 100)
    texts += [template + random_words(rng, rng.randint(5, 40)) for _ in range(60)]
    texts += [random_words(rng, 1) for _ in range(30)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(("width", "tile_bytes"), [(5, 1 << 20), (4, 8_000)])
def test_groups_match_brute_force_regardless_of_tile_size(scattered, width, tile_bytes):
    texts = make_near_threshold_corpus()
    docs_df = documents(scattered, enumerate(texts))
    groups_df = near_duplicate_groups(docs_df, SimilarityRule(width), tile_bytes)
    assert sorted(collect_rows(groups_df)) == brute_force_near_dedup(texts, width)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(300_000))
    cases = [
        (1, None, 0, 1, True),
        (2, "", 0, 2, True),
        (3, " \t\n", 0, 3, True),
        (4, "Two  words", 1, 4, True),
        (4, "Two  words", 1, 4, True),
        (5, "\x0btwo WORDS ", 1, 4, False),
        (None, "two words", 1, None, True),
        (6, "É", 1, 6, True),
        (7, "é", 1, 7, True),
        (8, "a b c d e f g h", 5, 8, True),
        (9, "a b c d e f g", 4, 8, False),
        (10, "a b c d e f", 3, 10, True),
        (11, long_text, 299_997, -1, False),
        (-1, f"{long_text} more", 299_998, -1, True),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    groups = collect_rows(
        near_duplicate_groups(docs_df, SimilarityRule(shingle_words=4))
    )
    assert sorted(groups, key=repr) == sorted(((c[0], *c[2:]) for c in cases), key=repr)


def test_drop_near_duplicates_keeps_lowest_id_per_group_with_all_columns(spark):
    text = random_text(random.Random(1), 200)
    other_text = random_text(random.Random(2), 200)
    rows = [
        (3, text),
        (1, f"{text} again"),
        (2, other_text),
        (2, other_text),
        (4, text),
        (5, None),
    ]
    docs_df = documents(spark, rows)
    expected = set(collect_rows(docs_df.filter("doc_id IN (1, 2, 5)")))
    assert sorted(collect_rows(drop_near_duplicates(docs_df))) == sorted(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_rejects_threshold_too_low_for_sketch_size():
    with pytest.raises(ValueError, match="sketch"):
        SimilarityRule(min_percent=5, sketch_size=16)


def test_connected_components_on_path_and_star_graphs(scattered):
    path = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        (7, 7),
        (700, 700),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_small_df(scattered, edges, "a bigint, b bigint")
    )
    assert sorted(collect_rows(components_df)) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
