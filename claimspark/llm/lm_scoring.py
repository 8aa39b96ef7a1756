"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

The two n-gram models consist of the n-gram counts of all documents. They grow with the corpus, so
they stay distributed and are never collected:

1. Documents are hash-partitioned into *blocks* and n-grams into *shards*, each a few megabytes.
2. Each block sends its distinct n-grams and their local counts to the shards. This pre-aggregation
   limits skew: a shard receives an n-gram once per block, however frequent it is.
3. Each shard sums the counts and returns the totals to each block, in request order.
4. Each block then has both models' counts for all of its tokens.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimspark.llm import varints
from claimspark.llm.tasks import (
    sizes_to_offsets,
    unflatten_binary,
    flatten_binary,
    map_slices,
    iter_slices,
    select_text_bytes,
)
from claimspark.llm.words import extend_hashes, tokenize_with_punctuation

# The high bits of an n-gram's hash select the shard; the low bytes are its key within that shard.
_NGRAM_HASH_BYTES = 6
# A shard needs as much memory for one short message as a block does for this many bytes of text.
_TEXT_BYTES_PER_MESSAGE = 2

# A message covers a block's n-grams of one length, with two counts each: target and background.
_RESPONSE_SCHEMA = pa.schema(
    dict.fromkeys(["block", "shard", "length"], pa.int32()) | {"counts": pa.binary()}
)
_REQUEST_SCHEMA = _RESPONSE_SCHEMA.append(pa.field("names", pa.binary()))
_SCORE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_tokens"], pa.int64())
    | dict.fromkeys(["target_loss", "background_loss", "score"], pa.float64())
)


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    weights: tuple[float, ...] = (0.9, 0.3),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    The target model is trained on the documents whose ``doc_id`` is in ``target_ids``, and the
    background model on all documents. Both start from a uniform distribution over a shared
    vocabulary (the case-insensitive words and punctuation of all documents) and interpolate n-gram
    relative frequencies with ``weights[n - 1]`` wherever the context was observed. Scoring is
    leave-one-out: a document's own n-grams are subtracted from the counts, so it gains nothing from
    being in the training data. Its duplicates are still counted, so deduplicate first.

    Losses are mean bits per token, including an end-of-text token. ``score`` is the mean per-token
    loss difference; lower means more similar to the target.

    A null or empty text has only the end-of-text token. Rows with null or duplicate ids are counted
    and scored individually; a null id is never in the target. With no target documents, the target
    model is uniform. Empty input returns no rows, and other columns are ignored. ``block_bytes``
    controls task size and does not affect the result.
    """
    if not weights or not all(0 < weight < 1 for weight in weights):
        raise ValueError("Give a weight between 0 and 1 for each length of n-gram.")
    texts = select_text_bytes(docs)
    vocabulary_size, total_bytes = _compute_corpus_stats(texts)
    num_blocks = choose_block_count(total_bytes, block_bytes)
    models = _NgramModels(
        weights, vocabulary_size, shards=math.ceil(num_blocks * len(weights) / 2)
    )

    # Each target id becomes a marker row with null text, shuffled to the same block as its document.
    target_markers = (
        target_ids.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    )
    by_block = (
        texts.unionByName(target_markers, allowMissingColumns=True)
        .withColumn(
            "block",
            F.expr(f"pmod(hash(coalesce(doc_id, xxhash64(text))), {num_blocks})"),
        )
        .groupBy("block")
    )
    requests = by_block.applyInArrow(
        lambda rows: models.ask(rows), from_arrow_schema(_REQUEST_SCHEMA)
    )
    responses = requests.groupBy("shard").applyInArrow(
        _answer_count_requests, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    return by_block.cogroup(responses.groupBy("block")).applyInArrow(
        lambda rows, totals: models.score(rows, totals),
        from_arrow_schema(_SCORE_SCHEMA),
    )


def choose_block_count(total_bytes: int, block_bytes: int) -> int:
    """Return the number of blocks to partition the corpus into.

    The shard holding a frequent n-gram receives a message from every block. If blocks of
    ``block_bytes`` would be so numerous that this shard needs more memory than a block, the count
    is capped so that both sizes grow with the square root of the corpus size.
    """
    max_blocks = math.sqrt(total_bytes / _TEXT_BYTES_PER_MESSAGE)
    return max(math.ceil(min(total_bytes / block_bytes, max_blocks)), 1)


def _compute_corpus_stats(texts: DataFrame) -> tuple[int, int]:
    """Return the vocabulary size, including the end-of-text token, and the total size in bytes."""

    def extract_distinct_tokens(rows: pa.RecordBatch) -> pa.RecordBatch:
        hashes = tokenize_with_punctuation(rows["text"]).padded(0, 1).hashes
        tokens = pa.array(hashes.view(np.int64)).unique()
        size = np.zeros(len(tokens), np.int64)
        size[0] = rows.nbytes
        return pa.record_batch({"token": tokens, "size": size})

    by_token = map_slices(
        texts, extract_distinct_tokens, "token bigint, size bigint"
    ).groupBy("token")
    return (
        by_token.agg(F.expr("sum(size) size"))
        .selectExpr("count(*)", "nvl(sum(size), 0)")
        .first()
    )


class _TokenBlock:
    """The concatenated token hashes of a block's documents, each text terminated by a zero."""

    def __init__(self, rows: pa.Table):
        docs = rows.filter(rows["text"].is_valid())
        target_ids = rows["doc_id"].filter(rows["text"].is_null()).combine_chunks()
        tokenized = [
            tokenize_with_punctuation(batch["text"]).padded(0, 1)
            for batch in iter_slices(docs, "text")
        ]
        self.doc_ids = docs["doc_id"]
        self.sizes = np.concatenate([words.counts for words in tokenized])
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        self.in_target = np.repeat(
            pc.is_in(self.doc_ids, target_ids).to_numpy(), self.sizes
        )
        self._tokens = np.concatenate([words.hashes for words in tokenized])
        self._docs = np.repeat(np.arange(len(docs)), self.sizes)

    def ngrams(self, max_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-grams of each length from 0 to ``max_length``.

        Each item holds the sorted distinct hashes and the index of the n-gram ending at each token.
        """
        hashes = np.zeros_like(self._tokens)
        yield hashes[:1], np.zeros(len(hashes), np.intp)
        for _ in range(max_length):
            hashes = extend_hashes(self.before(hashes, at_start=0), self._tokens)
            yield np.unique(hashes, return_inverse=True)

    def before(self, values: np.ndarray, at_start: np.ndarray | int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``at_start`` for the first."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = at_start
        return shifted

    def own_counts(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        pair_ids = (
            pa.array(self._docs * len(ngram_ids) + ngram_ids)
            .dictionary_encode()
            .indices.to_numpy()
        )
        return np.bincount(pair_ids)[pair_ids]


@dataclass(frozen=True)
class _NgramModels:
    weights: tuple[float, ...]
    vocabulary_size: int
    shards: int

    def ask(self, rows: pa.Table) -> pa.Table:
        if rows["text"].null_count == len(rows):
            return _REQUEST_SCHEMA.empty_table()
        block, requests = _TokenBlock(rows), []
        for length, (hashes, ngram_ids) in enumerate(block.ngrams(len(self.weights))):
            target_counts = np.bincount(
                ngram_ids[block.in_target], minlength=len(hashes)
            )
            shards, sizes = np.unique(
                (hashes >> 32) * self.shards >> 32, return_counts=True
            )
            keys = (
                hashes.astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, :_NGRAM_HASH_BYTES]
            )
            columns = [
                np.full(len(shards), rows["block"][0].as_py()),
                shards,
                np.full(len(shards), length),
                varints.pack(
                    np.column_stack([target_counts, np.bincount(ngram_ids)]),
                    sizes_to_offsets(sizes),
                ),
                unflatten_binary(
                    keys.ravel(), sizes_to_offsets(sizes) * _NGRAM_HASH_BYTES
                ),
            ]
            requests.append(pa.table(columns, schema=_REQUEST_SCHEMA))
        return pa.concat_tables(requests)

    def score(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        if not len(responses):
            return _SCORE_SCHEMA.empty_table()
        block = _TokenBlock(rows)
        responses = responses.sort_by("shard")
        probs = np.full((2, len(block.in_target)), 1 / self.vocabulary_size)
        for length, (_, ngram_ids) in enumerate(block.ngrams(len(self.weights))):
            totals = varints.unpack(
                responses.filter(pc.field("length") == length)["counts"], 2
            ).T
            own_counts = block.own_counts(ngram_ids)
            counts = [
                totals[0][ngram_ids] - own_counts * block.in_target,
                totals[1][ngram_ids] - own_counts,
            ]
            if length == 0:
                context_counts = counts
                continue
            for prob, count, context_count in zip(probs, counts, context_counts):
                frequency = np.divide(
                    count, context_count, out=prob.copy(), where=context_count > 0
                )
                prob += self.weights[length - 1] * (frequency - prob)
            if length == 1:
                # The start-of-text context occurs as often as the end-of-text token.
                start_counts = [
                    count[block.starts + block.sizes - 1] for count in counts
                ]
            context_counts = [
                block.before(count, start_count)
                for count, start_count in zip(counts, start_counts)
            ]

        target_loss, background_loss = -np.log2(probs)
        losses = (target_loss, background_loss, target_loss - background_loss)
        means = [np.add.reduceat(loss, block.starts) / block.sizes for loss in losses]
        return pa.table([block.doc_ids, block.sizes, *means], schema=_SCORE_SCHEMA)


def _answer_count_requests(questions: pa.Table) -> pa.Table:
    """Aggregate one shard's requests and return corpus-wide counts for each block's n-grams."""
    key_bytes, offsets = flatten_binary(questions["names"])
    offsets = offsets // _NGRAM_HASH_BYTES
    keys = np.zeros((offsets[-1], 8), np.uint8)
    keys[:, :_NGRAM_HASH_BYTES] = key_bytes.reshape(-1, _NGRAM_HASH_BYTES)
    keys[:, -1] = np.repeat(questions["length"].to_numpy(), np.diff(offsets))
    ngram_ids = (
        pa.array(keys.view(np.int64).ravel()).dictionary_encode().indices.to_numpy()
    )
    counts = varints.unpack(questions["counts"], 2).T
    totals = np.column_stack(
        [np.bincount(ngram_ids, count) for count in counts]
    ).astype(np.int64)
    headers = questions.drop(["counts", "names"])
    return headers.append_column("counts", varints.pack(totals[ngram_ids], offsets))
