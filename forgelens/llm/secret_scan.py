"""Secret detection in text, using known patterns and sliding-window entropy.

Any long run of characters used in encoded keys is a candidate. Each character class has its own
threshold, since random hex cannot reach the entropy of random base64. Unlike whole-string entropy,
window entropy is not diluted by a low-entropy prefix or padding.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm.arrays import decode_utf8
from forgelens.llm.frames import extend, text_bytes

# Finding kinds, in tie-break order for findings with the same start position.
PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "entropy")

# Patterns for an assignment to a sensitive name, an AWS access key id and a long lowercase hex string.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

_IDENTIFIER_PART_PATTERN = r"(?:[a-z]++|[A-Z]++(?![a-z]))?+(?:[A-Z][a-z]++)*+\d{0,4}+"

# High-entropy strings that are not secrets. Each pattern must match the entire candidate.
ALLOW_LIST = (
    # UUIDs
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Numbers, dates and ranges
    r"[0-9/+=_-]+",
    # Long words, identifiers and paths
    rf"{_IDENTIFIER_PART_PATTERN}(?:[/+=_-]{_IDENTIFIER_PART_PATTERN})*+",
    # Alphabets and placeholders
    r"(?i).*(?:abcdefgh|01234567|example|placeholder|changeme).*",
    # Integrity hashes in lockfiles and web pages
    r"(?:integrity=)?sha(?:1|256|384|512)-.+",
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class CharacterClass:
    """A regex character class (without brackets) and its entropy threshold in bits per character."""

    characters: str
    min_entropy: float


# Hex, uppercase base32 or base36, and base64. The thresholds are calibrated for 20-character
# windows, so that about 90% of random windows from the class reach them.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 3.1),
    CharacterClass("0-9A-Z", 3.6),
    CharacterClass(r"0-9A-Za-z+/=_\-", 3.8),
)


def sliding_window_entropies(string: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character.

    The entropy is log2(window) - sum(c * log2(c)) / window over the character counts c. Each step
    changes two counts, so the sum is updated in constant time.
    """
    terms = [0.0, *(count * log2(count) for count in range(1, window + 1))]
    counts, total = Counter(), 0.0
    for position, incoming in enumerate(string):
        if position >= window:
            outgoing = string[position - window]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        if position >= window - 1:
            yield (terms[window] - total) / window


class SecretScanner:
    """Detects and redacts secrets. The allow list only suppresses entropy-based findings."""

    def __init__(
        self,
        char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
        window: int = 20,
        allow_list: Sequence[str] = ALLOW_LIST,
    ) -> None:
        def compile_run_pattern(characters: str) -> re.Pattern:
            return re.compile(f"[{characters}]{{{window},}}")

        self._window = window
        self._candidates = compile_run_pattern(
            "".join(c.characters for c in char_classes)
        )
        self._classes = [
            (compile_run_pattern(c.characters), c.min_entropy) for c in char_classes
        ]
        self._allow_list = [re.compile(pattern) for pattern in allow_list]

    def scan(self, text: str) -> list[Span]:
        spans = [*_find_pattern_spans(text), *self._entropy_spans(text)]
        return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))

    def redact(self, text: str, mask: str) -> str:
        clean_parts, position = [], 0
        for start, end in _merge_intervals([span[1:] for span in self.scan(text)]):
            clean_parts.append(text[position:start])
            position = end
        return mask.join([*clean_parts, text[position:]])

    def _entropy_spans(self, text: str) -> Iterator[Span]:
        """Yield the entire run if any window has high entropy, so keys are not partially redacted."""
        for candidate in self._candidates.finditer(text):
            if self._is_allowed(candidate[0]):
                continue
            flagged_spans = [
                run.span()
                for run_pattern, min_entropy in self._classes
                for run in run_pattern.finditer(text, *candidate.span())
                if not self._is_allowed(run[0])
                and any(
                    entropy >= min_entropy
                    for entropy in sliding_window_entropies(run[0], self._window)
                )
            ]
            yield from (
                ("entropy", start, end)
                for start, end in _merge_intervals(flagged_spans)
            )

    def _is_allowed(self, string: str) -> bool:
        return any(pattern.fullmatch(string) for pattern in self._allow_list)


def _find_pattern_spans(text: str) -> Iterator[Span]:
    if ":" in text or "=" in text:
        for match in _ASSIGNMENT_PATTERN.finditer(text):
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
                yield "assign", *match.span()
    yield from (
        ("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)
    )
    yield from (("hex", *match.span()) for match in _HEX_PATTERN.finditer(text))


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Add a ``secrets`` column listing all findings as structs of ``kind``, ``start`` and ``end``.

    Positions are 0-based code point offsets with exclusive ends. An assignment's span includes the
    name. Findings are sorted by start, then in ``SECRET_KINDS`` order; different kinds may overlap.

    A null or empty text has no findings. Duplicate rows get the same findings, and empty input
    returns no rows. Other columns are preserved, including nulls, but an existing ``secrets`` column
    is replaced. Even very long texts are scanned in full, in linear time. No shuffle is needed.
    """
    scanner = scanner or SecretScanner()
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    @F.arrow_udf("array<struct<kind string, start bigint, end bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.scan(text) for text in decode_utf8(texts)], spans_type)

    return extend(docs, scan(text_bytes()), lambda findings: {"secrets": findings})


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in ``text`` with ``mask``.

    Overlapping or adjacent findings share one mask. All rows are kept, and a null text stays null.
    """
    scanner = scanner or SecretScanner()

    @F.arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        pairs = ((text, scanner.redact(text, mask)) for text in decode_utf8(texts))
        return pa.array(
            [None if new == old else new for old, new in pairs], pa.string()
        )

    return docs.withColumn("text", F.coalesce(redact_or_null(text_bytes()), "text"))


def format_findings(secrets: Column) -> Column:
    """Format findings as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
