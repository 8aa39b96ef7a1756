import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from claimspark.llm import bpe
from claimspark.session import create_small_df
from tests.comparing import collect_rows
from tests.llm.corpora import documents, random_text

EDGE_CASE_CHARACTERS = (
    "aesthT'’ \n\r\t\x0b\x1c\x85\xa0 \u3000.,!-09×÷éÈßñ中д٣😀\u0301\0"
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.multilingual()


def build_reference_encoder(vocabulary: bpe.Vocabulary):
    options = {"pat_str": bpe.SPLIT_PATTERN, "special_tokens": {}}
    return tiktoken.Encoding(
        "test", mergeable_ranks=vocabulary.ranks, **options
    ).encode_ordinary


def assert_encoding_matches(
    vocabulary: bpe.Vocabulary, reference_encoder, texts: list[str]
) -> None:
    utf8_texts = [text.encode() for text in texts]
    ids, offsets = vocabulary.encode(pa.array(utf8_texts, pa.binary()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(reference_encoder, texts)
    )
    assert vocabulary.decode(ids, offsets).to_pylist() == utf8_texts


def test_encoding_matches_tiktoken_for_arbitrary_text(vocabulary):
    reference_encoder = build_reference_encoder(vocabulary)
    assigned_chars = st.characters(exclude_categories=["Cs", "Cn"])

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.text(EDGE_CASE_CHARACTERS, max_size=60) | st.text(assigned_chars),
            max_size=5,
        )
    )
    def check(texts):
        assert_encoding_matches(vocabulary, reference_encoder, texts)

    check()


def test_pretokenization_matches_tiktoken_regardless_of_unicode_version(vocabulary):
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(f"{chr(code)}'s " for code in code_points[start::64])
        for start in range(64)
    ]
    assert_encoding_matches(vocabulary, build_reference_encoder(vocabulary), texts)


def test_very_long_pretokens_encode_in_linear_time(vocabulary):
    long_word = random_text(random.Random(0), 20_000).replace(" ", "")
    texts = [long_word, "a" * 50_001, " " * 5_000 + "x", "=" * 9_999, "<|endoftext|>"]
    assert_encoding_matches(vocabulary, build_reference_encoder(vocabulary), texts)


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_tiktoken_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    ]
    tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *multibyte_tokens])
    vocabulary = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(200)]
    assert_encoding_matches(vocabulary, build_reference_encoder(vocabulary), texts)


def test_invalid_utf8_round_trips(vocabulary):
    texts = [random.Random(seed).randbytes(200) for seed in range(50)]
    assert vocabulary.decode(*vocabulary.encode(pa.array(texts))).to_pylist() == texts


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, packed):
    rows = [(1, None), (2, ""), (None, "Grüße"), (3, "a b"), (3, "a b")]
    rows.append((4, "long text " * 300_000))
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, rows), vocabulary, packed), vocabulary
    )
    assert collect_rows(decoded_df.drop("token_ids")) == [
        (i, (text or "").encode()) for i, text in rows
    ]


def test_count_tokens_matches_encoded_length(spark, vocabulary):
    docs_df = documents(spark, [(1, None), (2, "It's 42 Grüße"), (3, " " * 140_000)])
    expected = collect_rows(
        bpe.encode(docs_df, vocabulary).selectExpr("doc_id", "size(token_ids)")
    )
    assert collect_rows(bpe.count_tokens(docs_df, vocabulary)) == expected
    assert vocabulary.count(b"\xff\xfe") == 2


def test_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    rows = [(1, None), (2, [vocabulary.ranks[b"a"], None, -5, 10**6])]
    encoded_df = create_small_df(spark, rows, "doc_id bigint, token_ids array<int>")
    decoded = collect_rows(bpe.decode(encoded_df, vocabulary).select("decoded"))
    assert decoded == [(b"",), ("a\ufffd\ufffd\ufffd".encode(),)]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_rows(
            bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary({b"a": 0})
