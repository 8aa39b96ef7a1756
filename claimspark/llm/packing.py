"""Build training batches with minimal padding, using optimal length buckets and a token budget."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.running import row_number, with_window_columns
from claimspark.session import create_small_df
from claimspark.sources.scratch import materialize

_BUCKET_SCHEMA = (
    "n_tokens int, bucket int, padded_length int, batch_size int, first_batch bigint"
)


def plan_batches(
    lengths: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every document in ``lengths`` (``doc_id``, ``n_tokens``) to training batches.

    Documents are split into sequences of at most ``max_length`` tokens rather than truncated. Each
    sequence is padded to its bucket's boundary, and the boundaries minimise total padding across
    the table. Within a bucket, sequences are shuffled using ``seed`` and fill batches of at most
    ``token_budget`` tokens, including padding; only a bucket's last batch can be partial.

    Returns one row per sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and the ``slot`` in that batch. All indices are zero-based. A
    document with a null length or no tokens gets one row with 0 tokens and nulls in the remaining
    columns. Rows with null or duplicate ids are assigned like any other, empty input returns no
    rows, and other columns are ignored.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "Give at least one bucket, and a budget that holds the longest sequence."
        )
    doc_sizes = materialize(
        lengths.selectExpr("doc_id", "greatest(bigint(n_tokens), 0) AS size")
    )
    sequences = doc_sizes.selectExpr(
        "*", f"explode(sequence(0, greatest(size - 1, 0), {max_length})) AS token_start"
    ).selectExpr(
        "doc_id",
        "token_start",
        f"int(least(size - token_start, {max_length})) n_tokens",
    )

    # Safe to collect and broadcast: the histogram and lookup have at most ``max_length`` rows.
    histogram = dict(
        sequences.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    bucket_lookup = _build_length_buckets(histogram, buckets, token_budget)
    bucketed = sequences.join(
        F.broadcast(
            create_small_df(lengths.sparkSession, bucket_lookup, _BUCKET_SCHEMA)
        ),
        "n_tokens",
    )
    random_order = [
        F.xxhash64(F.lit(seed), "doc_id", "token_start"),
        *sequences.columns,
    ]
    assigned = with_window_columns(
        bucketed, ["bucket"], random_order, place=row_number()
    ).selectExpr(
        *sequences.columns,
        "bucket",
        "padded_length",
        "first_batch + (place - 1) DIV batch_size AS batch_id",
        "int((place - 1) % batch_size) AS slot",
    )
    return assigned.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def fill_batches(plan: DataFrame, encoded: DataFrame, pad_id: int) -> DataFrame:
    """Build the planned batches: ``batch_id``, ``lengths`` and a padded ``input_ids`` matrix.

    ``encoded`` must have one row per ``doc_id``, with its ``token_ids`` as an array.
    """
    sequences = plan.filter("batch_id IS NOT NULL").join(
        encoded.select("doc_id", "token_ids"), "doc_id"
    )
    padded = sequences.selectExpr(
        "batch_id",
        f"""struct(slot, n_tokens, concat(
            slice(token_ids, int(token_start) + 1, n_tokens),
            array_repeat({pad_id}, padded_length - n_tokens)) AS ids) AS row""",
    )
    batches = padded.groupBy("batch_id").agg(
        F.expr("sort_array(collect_list(row)) AS rows")
    )
    return batches.selectExpr(
        "batch_id", "rows.n_tokens AS lengths", "rows.ids AS input_ids"
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` bucket boundaries that minimise total padding.

    Uses dynamic programming, where ``cost[stop]`` is the minimum padded size of the ``stop``
    shortest lengths. The optimal start of the last bucket is non-decreasing in ``stop``, so each
    layer is solved by divide and conquer.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    cost = cum_counts * [0, *lengths]
    starts_by_layer = [np.zeros_like(cum_counts)]
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost = cost
        cost = np.zeros_like(cum_counts)
        starts = np.zeros_like(cum_counts)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                stop = (low + high) // 2
                candidates = slice(min_start, min(max_start + 1, stop))
                totals = prev_cost[candidates] + lengths[stop - 1] * (
                    cum_counts[stop] - cum_counts[candidates]
                )
                cost[stop], best_start = totals.min(), min_start + int(totals.argmin())
                starts[stop] = best_start
                stack += [
                    (low, stop - 1, min_start, best_start),
                    (stop + 1, high, best_start, max_start),
                ]
        starts_by_layer.append(starts)

    boundaries, stop = [], len(lengths)
    while stop:
        boundaries.append(lengths[stop - 1])
        stop = starts_by_layer.pop()[stop]
    return boundaries[::-1]


def _build_length_buckets(
    histogram: Mapping[int, int], buckets: int, token_budget: int
) -> list[tuple]:
    rows, first_batch, prev_boundary = [], 0, 0
    for bucket, boundary in enumerate(find_optimal_boundaries(histogram, buckets)):
        lengths = [length for length in histogram if prev_boundary < length <= boundary]
        batch_size = token_budget // boundary
        rows += [
            (length, bucket, boundary, batch_size, first_batch) for length in lengths
        ]
        first_batch += -(-sum(map(histogram.get, lengths)) // batch_size)
        prev_boundary = boundary
    return rows
