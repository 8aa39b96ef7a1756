import random
from collections import Counter
from os.path import commonprefix

import pytest

from claimspark.llm.line_dedup import drop_repeated_lines
from claimspark.llm.suffix_array import suffix_array
from claimspark.session import create_small_df
from tests.comparing import collect_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents, random_text

FOOTER = "This footer is long enough to be a run of lines on its own."


def run_line_dedup(spark, rows, **options) -> list[tuple]:
    result_df = drop_repeated_lines(documents(spark, rows), **options)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines_removed",
    ]
    rows = collect_rows(result_df)
    assert all(row[2:-1] == CONFLICTING_COLUMN_NAMES for row in rows)
    return sorted(((row[0], row[1], row[-1]) for row in rows), key=repr)


def brute_force_line_dedup(
    texts: list[str], min_chars: int, min_count: int = 10
) -> list[tuple]:
    counts = Counter(
        tuple(lines[start:stop])
        for lines in (text.split("\n") for text in texts)
        for stop in range(len(lines) + 1)
        for start in range(stop)
    )
    seen, result = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            runs = [
                tuple(lines[start:stop]) for stop in range(start + 1, len(lines) + 1)
            ]
            for run in runs:
                if run in seen and (
                    sum(map(len, run)) >= min_chars or counts[run] >= min_count
                ):
                    removed_indices.update(range(start, start + len(run)))
            seen.update(runs)
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        result.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return sorted(result, key=repr)


def test_suffix_array_is_sorted_with_correct_lcp_lengths(scattered):
    rng = random.Random(1)
    sequences = [
        rng.choices(range(3), k=rng.choice([1, 2, 8, 9, 30, 64])) for _ in range(40)
    ]
    sequences += [[0] * 150, [0] * 64, [0, 1] * 40, sequences[0], sequences[5] * 3]
    sequences_df = create_small_df(
        scattered, enumerate(sequences), "sequence bigint, symbols array<bigint>"
    )

    rows = collect_rows(suffix_array(sequences_df).orderBy("rank"))

    suffixes = [sequences[sequence_id][offset:] for sequence_id, offset, _, _ in rows]
    assert suffixes == sorted(s[offset:] for s in sequences for offset in range(len(s)))
    assert [row[2] for row in rows] == list(range(1, len(rows) + 1))
    adjacent_pairs = zip([[], *suffixes], suffixes)
    assert [row[3] for row in rows] == [
        len(commonprefix(pair)) for pair in adjacent_pairs
    ]


def make_repetitive_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    common_lines = ["a", "bb", "ccc", "dddddd", "a line of its own length"]
    texts = [
        "\n".join(
            rng.choice(common_lines) if rng.random() < 0.9 else random_text(rng, 4)
            for _ in range(rng.randint(1, 40))
        )
        for _ in range(40)
    ]
    return texts + texts[:3]


@pytest.mark.parametrize("min_chars", [1, 12])
def test_removes_only_later_occurrences(scattered, min_chars):
    texts = make_repetitive_texts(min_chars)
    expected = brute_force_line_dedup(texts, min_chars)
    assert run_line_dedup(scattered, enumerate(texts), min_chars=min_chars) == expected


def test_removes_non_boilerplate_runs_by_min_chars(scattered):
    texts = make_repetitive_texts(12)
    options = {"min_chars": 12, "min_count": 10_000}
    expected = brute_force_line_dedup(texts, **options)
    assert run_line_dedup(scattered, enumerate(texts), **options) == expected


def test_removes_short_boilerplate_but_keeps_infrequent_short_duplicates(spark):
    def make_text(i: int, *body_lines: str) -> str:
        return "\n".join([f"start {i}", *body_lines, f"end {i}", *["And."] * (i < 9)])

    rows = [
        (i, make_text(i, "All rights reserved.", f"middle {i}", "Top"))
        for i in range(10)
    ]
    expected = [(*rows[0], 0)] * 2 + [
        (i, make_text(i, f"middle {i}"), 2) for i in range(1, 10)
    ]
    assert run_line_dedup(spark, [*rows, rows[0]]) == expected


def test_handles_edge_case_rows(spark):
    cases = [
        (1, f"first\n{FOOTER}\nok", f"first\n{FOOTER}\nok", 0),
        (1, f"first\n{FOOTER}\nok", f"first\n{FOOTER}\nok", 0),
        (
            2,
            f"second\r\n\r\n  {FOOTER}\r\n\r\nok\r\nend\r\n",
            "second\r\n\r\nend\r\n",
            2,
        ),
        (3, f"\n\nthird\n \n{FOOTER}\n", "\n\nthird\n ", 1),
        (4, "ok\nfourth", "ok\nfourth", 0),
        (5, FOOTER, "", 1),
        (6, None, None, 0),
        (7, "", "", 0),
        (8, " \n\n", " \n\n", 0),
        (None, FOOTER, FOOTER, 0),
    ]
    expected = sorted(
        ((doc_id, *expected_values) for doc_id, _, *expected_values in cases), key=repr
    )
    assert run_line_dedup(spark, [case[:2] for case in cases]) == expected


def test_removes_only_duplicate_lines_from_very_long_text(spark):
    lines = [f"line {i}" for i in range(4000)]
    long_line = "x" * 1_000_000
    rows = [(1, "\n".join(lines)), (2, "\n".join([long_line, *lines[7:], "the end"]))]
    assert run_line_dedup(spark, rows) == [
        (1, rows[0][1], 0),
        (2, f"{long_line}\nthe end", 3993),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []


def test_downstream_filter_adds_only_one_line_split_to_plan(spark):
    result_df = drop_repeated_lines(
        documents(spark, [(1, FOOTER), (2, FOOTER)])
    ).filter("text != ''")
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all")
        == 2
    )
