import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from claimspark.llm.packing import fill_batches, find_optimal_boundaries, plan_batches
from claimspark.session import create_small_df
from tests.comparing import collect_rows
from tests.llm.corpora import with_conflicting_columns


def make_lengths_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, n_tokens bigint")
    )


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@pytest.mark.parametrize("seed", range(40))
def test_bucket_boundaries_minimize_padding(seed):
    rng = random.Random(seed)
    histogram = {
        rng.randint(1, 60): rng.choice([1, 1, 5, 1000]) for _ in range(seed % 13 + 1)
    }
    max_buckets, (*shorter_lengths, max_length) = rng.randint(1, 5), sorted(histogram)
    boundaries = find_optimal_boundaries(histogram, max_buckets)
    candidates = combinations(
        shorter_lengths, min(max_buckets - 1, len(shorter_lengths))
    )
    assert len(boundaries) <= max_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_batches_cover_each_token_once_within_token_budget(spark, scattered):
    rng = random.Random(1)
    rows = [
        (i, 17 if i % 3 == 0 else int(rng.lognormvariate(3, 1)) + 1)
        for i in range(3000)
    ]
    options = {"max_length": 100, "buckets": 5, "token_budget": 500}
    plan = sorted(
        collect_rows(plan_batches(make_lengths_df(scattered, rows), **options))
    )

    chunks = [
        (i, start, min(100, n - start)) for i, n in rows for start in range(0, n, 100)
    ]
    assert [row[:3] for row in plan] == chunks
    histogram = Counter(length for _, _, length in chunks)
    assert sum(row[4] for row in plan) == padded_size(
        histogram, find_optimal_boundaries(histogram, 5)
    )
    slots_by_batch = defaultdict(list)
    for *_, padded_length, batch_id, slot in plan:
        slots_by_batch[batch_id, padded_length].append(slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (_, width), slots in slots_by_batch.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * width <= 500
    partial_batch_widths = [
        width
        for (_, width), slots in slots_by_batch.items()
        if len(slots) < 500 // width
    ]
    assert len(partial_batch_widths) == len(set(partial_batch_widths))
    assert (
        sorted(
            collect_rows(plan_batches(make_lengths_df(spark, rows[::-1]), **options))
        )
        == plan
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (None, 2), (3, 2), (3, 2), (4, 500_000)]
    plan_df = plan_batches(make_lengths_df(spark, rows))
    totals_df = plan_df.groupBy("doc_id").agg({"n_tokens": "sum", "batch_id": "count"})
    actual = {
        row.doc_id: (row["sum(n_tokens)"], row["count(batch_id)"])
        for row in totals_df.collect()
    }
    assert actual == {1: (0, 0), 2: (0, 0), None: (2, 1), 3: (4, 2), 4: (500_000, 245)}


def test_empty_input_returns_no_batches(spark):
    assert collect_rows(plan_batches(make_lengths_df(spark, []))) == []


def test_fill_batches_pads_token_ids(spark):
    rows = [(1, [1, 2, 3, 4, 5]), (2, [6]), (3, [])]
    encoded_df = create_small_df(spark, rows, "doc_id bigint, token_ids array<int>")
    lengths_df = encoded_df.selectExpr("doc_id", "size(token_ids) AS n_tokens")
    plan_df = plan_batches(lengths_df, max_length=3, buckets=1, token_budget=9)
    [(batch_id, lengths, padded_ids)] = collect_rows(
        fill_batches(plan_df, encoded_df, pad_id=0)
    )
    assert batch_id == 0
    assert sorted(zip(lengths, padded_ids)) == [
        (1, [6, 0, 0]),
        (2, [4, 5, 0]),
        (3, [1, 2, 3]),
    ]
