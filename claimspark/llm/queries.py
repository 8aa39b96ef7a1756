"""Entry points that run the corpus operators with production settings on ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession

from claimspark.llm import bpe
from claimspark.llm.embedding_dedup import embedding_duplicate_groups
from claimspark.llm.line_dedup import drop_repeated_lines
from claimspark.llm.lm_scoring import cross_entropy_difference
from claimspark.llm.near_dedup import near_duplicate_groups
from claimspark.llm.packing import plan_batches
from claimspark.llm.pii import replace_personal_data, get_surrogate_key
from claimspark.llm.secret_scan import RULES, find_secrets
from claimspark.llm.sketches import SimilarityRule
from claimspark.llm.tables import read_corpus_table
from claimspark.llm.toxicity import IS_HELD_OUT, ToxicityClassifier
from claimspark.llm.vector_search import ApproximationFile
from claimspark.llm.vectors import IS_VALID_EMBEDDING


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with repeated runs of lines removed, keeping the first occurrence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return drop_repeated_lines(documents.select("doc_id", "text"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to TOKENIZER_DIR.
    """
    vocabulary = bpe.Vocabulary.multilingual(tokenizer_dir)
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def length_bucketed_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the bucket, batch and slot of every BPE token sequence in the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_batches(
        bpe.count_tokens(documents, bpe.Vocabulary.multilingual(tokenizer_dir))
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% similarity on 4-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        documents, SimilarityRule(shingle_words=4, min_percent=80)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the rule-based findings."""

    def format_spans(findings_expr: str) -> str:
        spans_expr = (
            f"transform({findings_expr}, f -> concat_ws(':', f.kind, f.start, f.end))"
        )
        return f"array_join({spans_expr}, ',')"

    kinds = tuple(rule.kind for rule in RULES)
    rule_findings_expr = f"filter(findings, f -> f.kind IN {kinds})"
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(rule_findings_expr)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product matches of every 50th vector, quantized in steps of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        IS_VALID_EMBEDDING
    )
    quantized = vectors.selectExpr(
        "vec_id", "transform(embedding, x -> floor(256D * x)) AS embedding"
    )
    return ApproximationFile.build(quantized).search(
        quantized.filter("vec_id % 50 = 0"), k=5
    )


def quality_likeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, targeting those labelled high quality."""
    high_quality = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"), high_quality
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with PII replaced by surrogates."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return replace_personal_data(
        documents.select("doc_id", "text"), get_surrogate_key(spark)
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group: same label and cosine similarity >= 0.98."""
    return embedding_duplicate_groups(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with 20% of the labels held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {IS_HELD_OUT}"
    )
    predictions = ToxicityClassifier.fit(documents, train_labels).judge(documents)
    return predictions.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "threshold",
        "rejected",
    )
