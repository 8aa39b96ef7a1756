"""From raw documents to a plan of training batches, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last return exactly the ``documents`` columns.
Empty input produces empty output at every stage. Each operator documents how it handles null and
duplicate IDs. Every stage starts by releasing memory freed by earlier queries, so that it does not
accumulate over a long session.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.bpe import Vocabulary, count_tokens
from claimspark.llm.line_dedup import drop_repeated_lines
from claimspark.llm.near_dedup import drop_near_duplicates
from claimspark.llm.packing import plan_batches
from claimspark.llm.pii import replace_personal_data, get_surrogate_key
from claimspark.llm.tables import read_corpus_table
from claimspark.llm.toxicity import IS_HELD_OUT, ToxicityClassifier
from claimspark.session import build_session, release_freed_memory
from claimspark.sources.scratch import releasing_scratch, create_scratch_dir

_DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fit on the corpus labels. Null text counts as empty."""
    release_freed_memory(spark)
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(
        f"NOT {IS_HELD_OUT}"
    )
    return ToxicityClassifier.fit(docs, train_labels).drop_toxic(
        docs.select(_DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left empty.

    Documents whose text was already null or empty are kept.
    """
    release_freed_memory(spark)
    deduplicated_df = drop_repeated_lines(docs.select(_DOCUMENT_COLUMNS))
    return _refresh_char_counts(
        deduplicated_df.filter("n_lines_removed = 0 OR text != ''"), "n_lines_removed"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity on 5-word shingles).

    Documents with no words are kept.
    """
    release_freed_memory(spark)
    return drop_near_duplicates(docs.select(_DOCUMENT_COLUMNS))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped."""
    release_freed_memory(spark)
    pseudonymised_df = replace_personal_data(
        docs.select(_DOCUMENT_COLUMNS), get_surrogate_key(spark)
    )
    return _refresh_char_counts(pseudonymised_df, "n_replaced")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's BPE tokens into batches. A document with none gets a row but no batch."""
    release_freed_memory(spark)
    return plan_batches(count_tokens(docs, Vocabulary.multilingual()))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus documents and return the batch plan.

    Each stage's output is written as Parquet to ``<out_dir>/<stage>``, which must not exist yet, and
    read back. ``out_dir`` defaults to a shared scratch directory that lasts as long as the run.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    out_dir = out_dir or create_scratch_dir(spark, "pipeline")
    for name, stage in STAGES:
        with releasing_scratch():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{out_dir}/{name}")
    return docs


def _refresh_char_counts(docs: DataFrame, changes: str) -> DataFrame:
    """Select the ``documents`` columns, recomputing ``n_chars`` where the text changed."""
    n_chars = F.when(F.col(changes) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(_DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="the folder that gets one table per stage")
    options = parser.parse_args()
    run(build_session(), options.corpus, options.out)
