import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from claimspark.llm import varints
from claimspark.llm.lm_scoring import choose_block_count, cross_entropy_difference
from claimspark.session import create_small_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import documents, random_text, random_words


def make_ids_df(spark, ids):
    return create_small_df(spark, [(doc_id,) for doc_id in ids], "doc_id bigint")


def reference_leave_one_out_scores(
    rows: list[tuple], target_ids: set, weights: tuple
) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        tokens = [
            "<start>",
            *re.findall(r"\w+|[?!,.]+", (text or "").casefold()),
            "<end>",
        ]
        return [
            [
                (n, tuple(tokens[max(i - n, 0) : i]), tokens[i])
                for n in range(len(weights))
            ]
            for i in range(1, len(tokens))
        ]

    def count_ngrams(doc: list[list[tuple]]) -> Counter:
        return Counter(
            key for ngrams in doc for ngram in ngrams for key in (ngram, ngram[:2])
        )

    def cross_entropy(doc: list[list[tuple]], counts: Counter) -> float:
        bits = 0.0
        for ngrams in doc:
            prob = 1 / len(vocabulary)
            for ngram, weight in zip(ngrams, weights):
                if counts[ngram[:2]]:
                    prob = (1 - weight) * prob + weight * counts[ngram] / counts[
                        ngram[:2]
                    ]
            bits -= math.log2(prob)
        return bits / len(doc)

    docs = [(doc_id, extract_ngrams(text)) for doc_id, text in rows]
    vocabulary = {ngrams[0][2] for _, doc in docs for ngrams in doc}
    corpus_counts = count_ngrams([ngrams for _, doc in docs for ngrams in doc])
    target_counts = count_ngrams(
        [ngrams for doc_id, doc in docs if doc_id in target_ids for ngrams in doc]
    )
    result = []
    for doc_id, doc in docs:
        target_loss = cross_entropy(
            doc,
            (
                target_counts - count_ngrams(doc)
                if doc_id in target_ids
                else target_counts
            ),
        )
        corpus_loss = cross_entropy(doc, corpus_counts - count_ngrams(doc))
        result.append(
            (doc_id, len(doc), target_loss, corpus_loss, target_loss - corpus_loss)
        )
    return result


@pytest.mark.parametrize(
    ("weights", "block_bytes"),
    [((0.9, 0.3), 1 << 22), ((0.8, 0.5, 0.2), 700), ((0.5,), 3000)],
)
def test_scores_match_reference_implementation(scattered, weights, block_bytes):
    rng = random.Random(1)
    vocabulary = random_words(rng, 12)
    rows = [(i, " ".join(rng.choices(vocabulary, k=i + 5))) for i in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (62, "?!"),
        (None, "Ba, BA. «Vé» VÉ"),
        rows[3],
        rows[4],
    ]
    target_ids = {0, 3, 6, 9, 12, 60, 999}
    target_ids_df = make_ids_df(scattered, [*target_ids, 3, None])
    scores_df = cross_entropy_difference(
        documents(scattered, rows), target_ids_df, weights, block_bytes
    )
    assert_same_rows(
        collect_rows(scores_df),
        reference_leave_one_out_scores(rows, target_ids, weights),
    )


def test_unseen_texts_with_target_word_order_score_lowest(spark):
    rng = random.Random(2)
    phrases = [random_words(rng, 4) for _ in range(30)]
    texts = [
        [word for p in rng.choices(phrases, k=20) for word in p] for _ in range(300)
    ]
    for words in texts[100:]:
        rng.shuffle(words)
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    scores_df = cross_entropy_difference(docs_df, make_ids_df(spark, range(50)))
    assert {
        row[0] for row in collect_rows(scores_df.orderBy("score").limit(100))
    } == set(range(100))


def test_empty_target_gives_uniform_model_even_for_very_long_text(spark):
    docs_df = documents(spark, [(1, "a b c " * 400_000), (2, "a")])
    scores_df = cross_entropy_difference(
        docs_df, make_ids_df(spark, []), block_bytes=100_000
    )
    actual = collect_rows(scores_df.select("doc_id", "n_tokens", "target_loss"))
    assert_same_rows(actual, [(1, 1_200_001, 2.0), (2, 2, 2.0)])


def test_empty_input_returns_no_scores(spark):
    assert (
        collect_rows(
            cross_entropy_difference(documents(spark, []), make_ids_df(spark, [1]))
        )
        == []
    )


def test_plan_reuses_text_shuffle_exchange(spark):
    docs_df = documents(
        spark, [(i, random_text(random.Random(i), 20)) for i in range(20)]
    )
    scores_df = cross_entropy_difference(docs_df, make_ids_df(spark, [1]))
    scores_df.collect()
    assert "ReusedExchange" in scores_df._jdf.queryExecution().executedPlan().toString()


def test_varints_round_trip_up_to_int64_max():
    rows = np.array([[0, 1], [127, 128], [16_383, 16_384], [2**63 - 1, 5]])
    packed = varints.pack(rows, np.array([0, 1, 1, 4]))
    assert [len(value) for value in packed.to_pylist()] == [2, 0, 18]
    assert varints.unpack(packed, columns=2).tolist() == rows.tolist()
    assert varints.unpack(packed[2:], columns=2).tolist() == rows[1:].tolist()


def test_block_size_and_count_grow_sublinearly_for_huge_corpus():
    assert [choose_block_count(size, 4 << 20) for size in (0, 1, 1 << 30)] == [
        1,
        1,
        256,
    ]
    block_count = choose_block_count(10**14, 4 << 20)
    assert block_count < 8_000_000 and 10**14 / block_count < 16 << 20
