"""Text statistics, computed as a single expression of built-in functions with no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelens.llm.frames import WORD_PATTERN, let

SYMBOL_PATTERN = r"[#*$%&|<>]"
# The most common words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for with as was on be by this are from
    der die das und den von zu mit ist des sich im auf für nicht ein eine dem
    le la les de un une et du en est que qui pour dans au sur pas
    el los las y del se por con para una su al no lo
""".split()

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_unusual_chars",
    "n_sentence_ends",
    "n_stop_words",
)

_REPEAT_WINDOW = 3
# Matches anything except letters, combining marks, whitespace and ordinary prose punctuation.
_UNUSUAL_CHAR_PATTERN = r"""[^a-z\s\p{L}\p{M}.,;:?'"()\-\p{Pi}\p{Pf}。、，]"""
_SENTENCE_END_PATTERN = r"""[.?。](?:(?<=。)|(?=["')\p{Pf}]?(?:\s|$)))"""


def compute_text_measures(text: Column) -> Column:
    """Return a struct of the bigint counts in ``MEASURES`` for a non-null text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines containing a word,
    and ``n_dup_lines`` those that duplicate an earlier one. ``n_repeat_words`` counts the words
    covered by any trigram that occurs more than once.
    """

    def build_measures(words: Column, lines: Column) -> Column:
        measures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_unusual_chars": F.regexp_count(text, F.lit(_UNUSUAL_CHAR_PATTERN)),
            "n_sentence_ends": F.regexp_count(text, F.lit(_SENTENCE_END_PATTERN)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        }
        return F.struct(
            *(measures[name].cast("bigint").alias(name) for name in MEASURES)
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(lines_with_words, lambda lines: build_measures(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams, comparing n-grams as text only if their hashes match."""
    offsets = range(_REPEAT_WINDOW)

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in offsets]

    hashed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW),
        lambda start: F.shiftleft(F.hash(*ngram_at(start)).cast("bigint"), 32) + start,
    )
    candidate_starts = F.transform(
        _filter_duplicate_keys(hashed_ngrams, lambda entry: F.shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    candidate_ngrams = F.transform(
        candidate_starts,
        lambda start: F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("key"), start.alias("start")
        ),
    )
    repeated_positions = F.transform(
        _filter_duplicate_keys(candidate_ngrams, lambda entry: entry["key"]),
        lambda entry: F.array(*(entry["start"] + offset for offset in offsets)),
    )
    count = F.size(F.array_distinct(F.flatten(repeated_positions)))
    return F.when(F.size(words) > _REPEAT_WINDOW, count).otherwise(0)


def _filter_duplicate_keys(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key is not unique. The key must be their primary sort field."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: (
                key_fn(entry) == key_fn(F.get(sorted_entries, index - 1))
            )
            | (key_fn(entry) == key_fn(F.get(sorted_entries, index + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)
