"""Toxicity scoring and filtering of documents with per-language thresholds."""

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.tasks import (
    map_slices,
    ship_library,
    iter_slices,
    select_text_bytes,
)
from claimspark.llm.text_cnn import (
    TextCnn,
    TrainingConfig,
    fit_text_cnn,
    tokenize_and_hash,
)
from claimspark.llm.words import Words
from claimspark.operators.joins import join_dimension
from claimspark.sources.scratch import materialize

# A deterministic 20% of documents whose labels can be held out to measure accuracy.
IS_HELD_OUT = "(crc32(string(doc_id)) % 5 = 0)"

# One in this many labelled documents is excluded from training and reserved for calibration.
_CALIBRATION_STRIDE = 8
_THRESHOLD_STEPS = 100
# Moving a threshold by 0.1 must avoid at least this many errors.
_THRESHOLD_PENALTY_PER_TENTH = 1


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained network and the labels (``doc_id``, ``toxic``) that were not used to train it.

    ``label_weights`` reweight the unseen clean and toxic labels to the overall class distribution.
    """

    network: TextCnn
    unseen_labels: DataFrame
    label_weights: tuple[float, float] = (1.0, 1.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        examples_per_label: int = 4000,
        max_example_bytes: int = 16_384,
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityClassifier":
        """Train a classifier from ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

        Training runs in a single task on a hash-based sample of at most ``examples_per_label`` full
        texts per class, none longer than ``max_example_bytes``. All other labelled documents are
        used for calibration, weighted to the overall class distribution. Labels other than 0 and 1
        and labels with no matching document are ignored; a document with both labels counts as
        toxic. If either class is missing, every text gets the same score, the smoothed toxic rate.
        """
        doc_labels = (
            labels.filter("toxic IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.expr("max(toxic) toxic"))
        )
        texts = select_text_bytes(docs)
        sizes = texts.groupBy("doc_id").agg(F.expr("sum(length(text) + 1) AS size"))
        labelled = materialize(doc_labels.join(sizes, "doc_id"))
        counts = dict(labelled.groupBy("toxic").count().collect())

        eligible = labelled.filter(
            f"size <= {max_example_bytes} AND pmod(hash(doc_id), {_CALIBRATION_STRIDE}) > 0"
        ).orderBy(F.xxhash64("doc_id"))
        clean, toxic = (
            eligible.filter(f"toxic = {y}").limit(examples_per_label) for y in (0, 1)
        )
        train_labels = materialize(clean.union(toxic))

        odds = (counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 1)
        network = _fit_network(
            texts.join(F.broadcast(train_labels), "doc_id"), odds, training
        )
        unseen = labelled.join(F.broadcast(train_labels), "doc_id", "left_anti").drop(
            "size"
        )
        unseen_counts = dict(unseen.groupBy("toxic").count().collect())
        return cls(network, unseen, _compute_label_weights(counts, unseen_counts))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Score each row and flag it as rejected if it reaches its language's threshold.

        Returns ``doc_id``, ``lang``, ``text_hash``, ``score``, ``threshold`` and ``rejected``. The
        score ranges from 0 to 1 and depends only on the full text. Thresholds are calibrated on the
        unseen labels among ``docs``, and default to 0.5 for a null language or one with no such
        labels. Null text is scored as empty text. Rows with null or duplicate ids are scored
        individually, empty input returns no rows, and other columns are ignored.
        """
        ship_library(docs.sparkSession)
        network_bc = docs.sparkSession.sparkContext.broadcast(self.network)

        def score_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = network_bc.value.scores(tokenize_and_hash(batch["text"]))
            return batch.drop_columns("text").append_column("score", pa.array(scores))

        schema = "doc_id bigint, lang string, text_hash bigint, score double"
        texts = select_text_bytes(
            docs, "string(lang) AS lang", "xxhash64(text) AS text_hash"
        )
        scored = materialize(map_slices(texts, score_slice, schema))
        examples = scored.join(self.unseen_labels, "doc_id")
        thresholds = materialize(fit_language_thresholds(examples, self.label_weights))
        return join_dimension(
            scored, thresholds, ["lang"], "left", spread_by="doc_id"
        ).selectExpr(
            *scored.columns,
            "coalesce(threshold, 0.5) AS threshold",
            "score >= coalesce(threshold, 0.5) AS rejected",
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` does not reject, with all their columns."""
        rejected = self.judge(docs).filter("rejected")
        join_condition = [
            docs["doc_id"].eqNullSafe(rejected["doc_id"]),
            docs["lang"].eqNullSafe(rejected["lang"]),
            F.xxhash64(docs["text"]) == rejected["text_hash"],
        ]
        return docs.join(rejected, join_condition, "left_anti")


def _fit_network(sample: DataFrame, odds: float, training: TrainingConfig) -> TextCnn:
    """Train on an executor to keep the texts and intermediate arrays off the driver.

    ``sample`` has ``doc_id``, ``text`` and ``toxic``. The caller must bound its size.
    """

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        words = Words.joined(
            tokenize_and_hash(chunk["text"]) for chunk in iter_slices(examples, "text")
        )
        network = fit_text_cnn(words, examples["toxic"].to_numpy(), odds, training)
        return pa.table({"network": [pickle.dumps(network)]})

    ship_library(sample.sparkSession)
    fitted = sample.groupBy().applyInArrow(fit, "network binary").collect()
    if not fitted:
        return fit_text_cnn(Words.joined([]), np.zeros(0), odds, training)
    return pickle.loads(fitted[0].network)


def _compute_label_weights(
    counts: dict[int, int], unseen_counts: dict[int, int]
) -> tuple[float, float]:
    """Return inverse sampling weights for unseen clean and toxic labels, scaled to at most 1.

    No row counts as more than one error, so a few rows cannot move a threshold far.
    """
    if len(unseen_counts) < 2:
        return 1.0, 1.0
    clean, toxic = (counts[label] / unseen_counts[label] for label in (0, 1))
    return clean / max(clean, toxic), toxic / max(clean, toxic)


def fit_language_thresholds(
    examples: DataFrame, label_weights: tuple[float, float] = (1.0, 1.0)
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimizes errors on ``score`` and ``toxic``.

    Thresholds are multiples of 0.01 and are regularized towards 0.5, so a language with few
    examples stays close to that default. ``label_weights`` gives the cost of a false positive and
    of a false negative, in that order.
    """
    steps = _THRESHOLD_STEPS
    clean_weight, toxic_weight = label_weights
    histogram = examples.groupBy("lang", F.expr(f"int(score * {steps}) AS step")).agg(
        F.expr("sum(1 - toxic) AS n_clean"), F.expr("sum(toxic) AS n_toxic")
    )
    # Relative to rejecting all rows, toxic rows below a threshold add errors and clean ones save them.
    false_negatives, true_negatives = (
        F.expr(f"sum(if(step < candidate, {n}, 0))") for n in ("n_toxic", "n_clean")
    )
    errors = (
        histogram.selectExpr("*", f"explode(sequence(1, {steps - 1})) AS candidate")
        .groupBy("lang", "candidate")
        .agg(
            (false_negatives * toxic_weight - true_negatives * clean_weight).alias(
                "errors"
            )
        )
    )
    cost = (
        f"errors + abs(candidate / {steps} - 0.5) * 10 * {_THRESHOLD_PENALTY_PER_TENTH}"
    )
    best_threshold = (
        f"min_by(candidate, struct({cost}, candidate)) / {steps} AS threshold"
    )
    return errors.groupBy("lang").agg(F.expr(best_threshold))
