"""Detect credentials in text using regex rules and Shannon entropy."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimspark.llm.tasks import map_slices, select_text_bytes


class Rule(NamedTuple):
    """A regex valid in both ``re`` and RE2. Its last capture group, if any, is the secret."""

    kind: str
    pattern: str
    min_secret_length: int = 0


class CharacterClass(NamedTuple):
    """An alphabet for encoded keys, with a window size and entropy threshold in bits per character."""

    kind: str
    characters: str
    window: int
    min_entropy: float


class Finding(NamedTuple):
    """A span in code points, end exclusive. ``entropy`` is the maximum over its windows."""

    kind: str
    start: int
    end: int
    entropy: float | None = None


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_secret_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Smallest alphabets first. About 95% of uniformly random windows reach each threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, min_entropy=3.0),
    CharacterClass("entropy_base36", "0-9A-Z", window=20, min_entropy=3.5),
    CharacterClass("entropy_base36", "0-9a-z", window=20, min_entropy=3.5),
    CharacterClass("entropy_base64", r"0-9A-Za-z+/_\-", window=20, min_entropy=3.75),
    CharacterClass("entropy_base64", r"0-9A-Za-z+/_\-", window=24, min_entropy=4.0),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # Subresource Integrity hashes
    r"(?i)example|placeholder|changeme|redacted",  # documentation placeholders
    r"(?i)abcdefgh|01234567|qwertyui",  # alphabets and keyboard rows
    r"^([a-z/_-]+|[A-Z/_-]+|[0-9/_+-]+)$",  # words, constants, paths and numbers
    r"^([A-Z]?[a-z]{2,}+[/_-]?)++$",  # camelCase identifiers
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(zip(Finding._fields, [pa.string(), pa.int64(), pa.int64(), pa.float64()]))
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Scan each row's full text and return its ``doc_id`` and ``findings``.

    Findings are sorted by start offset, then by rule and class order. Each rule reports its
    leftmost non-overlapping matches. In addition, every long run of the classes' characters is a
    candidate: it is scanned with a sliding window per class, and windows with high Shannon entropy
    are merged into spans. Candidates that match a pattern in ``allow_list`` are skipped, as are
    spans already covered by earlier findings. Rule matches are never suppressed.

    A null or empty text has no findings. Rows are scanned independently, so null and duplicate ids
    pass through; other columns are ignored. No shuffle is required.
    """
    scanner = _SecretScanner(rules, classes, allow_list)

    def scan_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        findings = pa.array(scanner.scan(batch["text"]), _FINDINGS_TYPE)
        return pa.record_batch({"doc_id": batch["doc_id"], "findings": findings})

    finding_type = "struct<kind: string, start: bigint, end: bigint, entropy: double>"
    return map_slices(
        select_text_bytes(docs),
        scan_slice,
        f"doc_id bigint, findings array<{finding_type}>",
    )


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the entropy of each sliding window of ``text``, in bits per character.

    The entropy is ``log2(window) - sum(c * log2(c)) / window`` over the character counts ``c``.
    Each step is O(1), since it only updates the counts of the characters that enter and leave.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts, total = Counter(), 0.0
    for position, char_in in enumerate(text):
        total += terms[counts[char_in] + 1] - terms[counts[char_in]]
        counts[char_in] += 1
        if position + 1 >= window:
            yield round(math.log2(window) - total / window, 6)
            char_out = text[position + 1 - window]
            total += terms[counts[char_out] - 1] - terms[counts[char_out]]
            counts[char_out] -= 1


class _SecretScanner:
    def __init__(
        self,
        rules: Sequence[Rule],
        classes: Sequence[CharacterClass],
        allow_list: Sequence[str],
    ):
        if not classes:
            raise ValueError("Give at least one character class.")
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._classes = [
            (c, re.compile(f"[{c.characters}]{{{c.window},}}")) for c in classes
        ]
        self._allowed = [re.compile(pattern) for pattern in allow_list]
        alphabet = "".join(c.characters for c in classes)
        min_window = min(c.window for c in classes)
        self._candidate = re.compile(f"[{alphabet}]{{{min_window},}}")

    def scan(self, texts: pa.Array) -> list[list[Finding]]:
        findings: list[list[Finding]] = [[] for _ in range(len(texts))]
        for rule, pattern in self._rules:
            for row_index, text in _iter_matching_texts(pattern, texts):
                findings[row_index].extend(
                    Finding(rule.kind, *match.span())
                    for match in pattern.finditer(text)
                    if len(match[pattern.groups]) >= rule.min_secret_length
                )
        for row_index, text in _iter_matching_texts(self._candidate, texts):
            findings[row_index].extend(
                self._further_findings(text, findings[row_index])
            )
        return [
            sorted(row_findings, key=lambda finding: finding.start)
            for row_findings in findings
        ]

    def _further_findings(
        self, text: str, rule_findings: list[Finding]
    ) -> list[Finding]:
        covered = bytearray(len(text))
        entropy_findings = []
        for _, start, end, _ in rule_findings:
            covered[start:end] = b"\1" * (end - start)
        for candidate in self._candidate.finditer(text):
            if any(
                allow_pattern.search(candidate[0]) for allow_pattern in self._allowed
            ):
                continue
            for character_class, pattern in self._classes:
                for run in pattern.finditer(text, *candidate.span()):
                    for span in _find_high_entropy_spans(
                        run[0], run.start(), character_class
                    ):
                        if 0 in covered[span.start : span.end]:
                            covered[span.start : span.end] = b"\1" * (
                                span.end - span.start
                            )
                            entropy_findings.append(span)
        return entropy_findings


def _iter_matching_texts(
    pattern: re.Pattern, texts: pa.Array
) -> Iterator[tuple[int, str]]:
    """Yield the row index and decoded text of each text that matches ``pattern``.

    Prefiltering with Arrow's regex kernel avoids converting most texts to Python strings.
    """
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern.pattern)
    ).to_pylist():
        yield row_index, texts[row_index].as_py().decode(errors="replace")


def _find_high_entropy_spans(
    run: str, offset: int, character_class: CharacterClass
) -> list[Finding]:
    kind, _, window, min_entropy = character_class
    spans: list[Finding] = []
    for start, entropy in enumerate(window_entropies(run, window), offset):
        if entropy < min_entropy:
            continue
        end = start + window
        if spans and start <= spans[-1].end:
            prev_span = spans.pop()
            start = prev_span.start
            entropy = max(entropy, prev_span.entropy)
        spans.append(Finding(kind, start, end, entropy))
    return spans
