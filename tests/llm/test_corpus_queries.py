"""Tests for the named corpus queries and the corpus pipeline, using the sample tables."""

import hashlib
import random
import struct
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from claimspark.llm import bpe, queries
from claimspark.llm.pii import SURROGATE_KEY_CONF
from claimspark.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from claimspark.registry import load_equivalent_sql
from claimspark.session import run_concurrently, create_small_df
from corpus_pipeline import STAGES, run
from tests.comparing import collect_rows
from tests.llm.corpora import random_toxic_text, random_text, with_conflicting_columns
from tests.llm.test_bpe import build_reference_encoder
from tests.llm.test_near_dedup import brute_force_near_dedup


@pytest.fixture(scope="module")
def keyed(spark):
    session = spark.newSession()
    session.conf.set(SURROGATE_KEY_CONF, "made up for the test")
    return session


def read_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def write_corpus_dir(spark, data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        create_small_df(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_token_digests(spark, tiny_dir):
    texts = read_texts(tiny_dir)
    encoded = map(build_reference_encoder(bpe.Vocabulary.multilingual()), texts)
    assert sorted(collect_rows(queries.token_digests(spark, tiny_dir))) == [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text.encode()),
        )
        for doc_id, (text, ids) in enumerate(zip(texts, encoded))
    ]


def test_near_duplicate_documents(spark, tiny_dir):
    groups = sorted(collect_rows(queries.near_duplicate_documents(spark, tiny_dir)))
    assert groups == brute_force_near_dedup(read_texts(tiny_dir), width=4)


def test_secret_spans(spark, tmp_path):
    # These credentials are fake.
    text = f'é token = "{"0f" * 12}" AKIA{"Q" * 16} q7Zp2Xv9LmK4sTb8RwY1nHc6'
    data_dir = write_corpus_dir(
        spark, tmp_path, documents=[(1, text, *[None] * 3), (2, *[None] * 4)]
    )
    pattern_spans = "assign:2:35,hex:11:35,access:37:57"
    assert sorted(collect_rows(queries.secret_spans(spark, data_dir))) == [
        (
            1,
            1,
            1,
            1,
            sha256(pattern_spans.encode()),
            f"{pattern_spans},entropy_base64:58:82",
        ),
        (2, 0, 0, 0, sha256(b""), ""),
    ]


def test_nearest_vectors(spark, sample_dir):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'")
    expected = conn.sql(load_equivalent_sql(queries.nearest_vectors)).fetchall()
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(collect_rows(result_df)) == sorted(expected)


def test_predicts_toxicity_for_held_out_documents(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labeled_df = scores_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    error_count, toxic_count = labeled_df.selectExpr(
        "count_if(predicted != toxic)", "sum(toxic)"
    ).first()
    assert error_count <= toxic_count / 2


def test_pipeline_applies_every_stage(keyed, tmp_path):
    rng = random.Random(1)
    footer = "All rights reserved by nobody in particular, now and for ever."
    texts = [
        random_toxic_text(rng, 150) if i % 5 == 0 else random_text(rng, 150)
        for i in range(300)
    ]
    # The email address is fake.
    texts[1:5] = [
        f"{texts[1]}\n{footer}",
        f"{texts[2]}\n{footer}",
        "Ask jo@example.org",
        None,
    ]
    texts[299] = random_text(rng, 200_000)
    texts += [texts[6], f"{texts[7]} again"]
    rows = [(i, text, "en", None, text and len(text)) for i, text in enumerate(texts)]
    labels = [(i, None, int(i % 5 == 0)) for i in range(250)]
    data_dir = write_corpus_dir(keyed, tmp_path, documents=rows, labels=labels)

    plan_df = run(keyed, data_dir, f"{tmp_path}/out")

    cleaned_df = keyed.read.parquet(f"{tmp_path}/out/pii")
    assert cleaned_df.dtypes == read_corpus_table(keyed, data_dir, "documents").dtypes
    assert cleaned_df.filter("NOT n_chars <=> length(text)").count() == 0
    cleaned_texts = dict(collect_rows(cleaned_df.select("doc_id", "text")))
    token_counts = dict(collect_rows(plan_df.groupBy("doc_id").sum("n_tokens")))
    encode = build_reference_encoder(bpe.Vocabulary.multilingual())
    assert token_counts == {
        doc_id: len(encode(text or "")) for doc_id, text in cleaned_texts.items()
    }
    assert cleaned_texts.pop(2) == texts[2].removesuffix(f"\n{footer}")
    assert cleaned_texts[3].startswith(
        "Ask "
    ) and "jo@example" not in cleaned_texts.pop(3)
    assert cleaned_texts == {
        i: texts[i] for i in range(300) if i % 5 and i not in (2, 3)
    }


@pytest.mark.parametrize("rows", [[], [(None,) * 5, *[(1, "", None, None, 0)] * 2]])
def test_stages_pass_through_empty_input_and_null_rows(keyed, tmp_path, rows):
    data_dir = write_corpus_dir(keyed, tmp_path)
    docs_df = with_conflicting_columns(
        create_small_df(keyed, rows, CORPUS_SCHEMAS["documents"])
    )
    *cleaning_results, plan = run_concurrently(
        keyed,
        [
            lambda s=stage: collect_rows(s(keyed, docs_df, data_dir))
            for _, stage in STAGES
        ],
    )
    assert all(
        sorted(result, key=repr) == sorted(rows, key=repr)
        for result in cleaning_results
    )
    assert [row[2] for row in plan] == [0] * len(rows)


@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_releases_freed_memory_before_reading_input(spark, monkeypatch, name):
    original_release = corpus_pipeline.release_freed_memory

    def release_and_raise(session):
        raise InterruptedError(f"released: {original_release(session)}")

    monkeypatch.setattr(corpus_pipeline, "release_freed_memory", release_and_raise)
    with pytest.raises(InterruptedError, match="released: True"):
        dict(STAGES)[name](spark, None, None)
