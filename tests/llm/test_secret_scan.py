"""All keys and passwords here are made up for the tests."""

import math
import random
import re
import string
from collections import Counter

import pytest

from claimspark.llm.secret_scan import ALLOW_LIST, find_secrets, window_entropies
from tests.comparing import collect_rows
from tests.llm.corpora import documents, random_text

RANDOM_KEY = "q7Zp2Xv9LmK4sTb8RwY1nHc6DgJ3fAe5"


def scan_secret_spans(spark, texts, **kwargs) -> list[list[tuple]]:
    rows = collect_rows(find_secrets(documents(spark, enumerate(texts)), **kwargs))
    return [
        [(f["kind"], f["start"], f["end"]) for f in findings] for _, findings in rows
    ]


def test_sliding_window_entropy_matches_direct_computation():
    text = "".join(random.Random(0).choices("aabcdefg", k=3000))
    windows = [Counter(text[start : start + 20]) for start in range(len(text) - 19)]
    expected = [
        -sum(n / 20 * math.log2(n / 20) for n in counts.values()) for counts in windows
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected, abs=1e-6)


def test_known_patterns_return_leftmost_matches_meeting_min_length(spark):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    fragments = 'Token|api_key|ſecret|=|: |"|AKIA|QX7Z2M4P|a1b2c3d4e5f6|😀| '.split("|")
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]

    for text, spans in zip(texts, scan_secret_spans(spark, texts)):
        expected = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        pattern_spans = [span for span in spans if not span[0].startswith("entropy")]
        assert pattern_spans == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("kind", "alphabet"),
    [
        ("entropy_hex", "0123456789ABCDEF"),
        ("entropy_base36", string.ascii_uppercase + string.digits),
        ("entropy_base64", string.ascii_letters + string.digits + "+/"),
    ],
)
def test_detects_random_keys_by_entropy(spark, kind, alphabet):
    rng = random.Random(2)
    texts = [f"é {''.join(rng.choices(alphabet, k=40))} é" for _ in range(200)]
    spans_per_doc = scan_secret_spans(spark, texts)
    assert sum(any(span[0] == kind for span in spans) for spans in spans_per_doc) >= 196
    assert all(
        2 <= start < end <= 42 for spans in spans_per_doc for _, start, end in spans
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits + "-_",
    ],
)
def test_detects_short_random_keys(spark, alphabet):
    rng = random.Random(4)
    lengths = [20, 22, 23, 24, 32]
    keys = ["".join(rng.choices(alphabet, k=length)) for length in lengths * 500]
    hits_by_length = Counter(
        len(key) for key, spans in zip(keys, scan_secret_spans(spark, keys)) if spans
    )
    assert all(
        hits_by_length[length] >= 0.9 * 500 for length in lengths
    ), hits_by_length
    assert hits_by_length[32] >= 0.98 * 500


def test_benign_strings_are_not_flagged(spark):
    benign_texts = [
        random_text(random.Random(3), 2000),
        "9f3c51d0-7be2-4a68-b1d4-0c5e8a2f6793",
        f"sha256-{RANDOM_KEY}",
        "QuickBrownFoxJumpsOverLazyDog Donaudampfschifffahrtsgesellschaft",
        "usr/share/doc/python/changelog_backup 3141592653589793238462",
        "ABABABAB1212ABABABAB1212ABAB",
    ]
    assert scan_secret_spans(spark, benign_texts) == [[]] * len(benign_texts)


def test_allow_list_suppresses_only_entropy_findings(spark):
    texts = [RANDOM_KEY, f"secret={RANDOM_KEY}"]
    assert scan_secret_spans(spark, texts) == [
        [("entropy_base64", 0, 32)],
        [("assign", 0, 39)],
    ]
    assert scan_secret_spans(spark, texts, allow_list=[*ALLOW_LIST, "^q7Z"]) == [
        [],
        [("assign", 0, 39)],
    ]


def test_handles_null_empty_duplicate_and_large_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "token=abcdef"),
        (3, "token=abc"),
        (3, "token=abc"),
    ]
    rows.append((4, "ü " * 2_000_000 + RANDOM_KEY))
    result = find_secrets(documents(spark, rows)).select("doc_id", "findings.start")
    assert collect_rows(result) == [
        (1, []),
        (2, []),
        (None, [0]),
        (3, []),
        (3, []),
        (4, [4_000_000]),
    ]
    assert scan_secret_spans(spark, []) == []
