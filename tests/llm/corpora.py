"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from tests.support.frames import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or nt ea".split(),
    "south": "ción ado que mente ar ez os as ue ie ll rr ñ bo ga ja".split(),
    "east": "ска ов ий ни про ст ло ва ен ко ра ть ся жи ду ще".split(),
}
STOPWORDS = {
    "north": ["the", "of", "and"],
    "south": ["de", "la", "que"],
    "east": ["и", "в", "не"],
}

# Output and intermediate column names used by the operators, plus some edge-case names.
CONFLICTING_COLUMNS = (
    "_work _WORK_ size score kept removed digest chunk rank row place count ids offset sequence_id "
    "piece length start votes quality target whole cutoff draw secrets n_replaced label shard a.b"
).split()


def prose(seed: int, words: int = 120, language: str = "north") -> str:
    rng = random.Random(f"{language}{seed}")
    sentences = []
    while words > 0:
        length = min(words, rng.randint(6, 14))
        sentence = [
            (
                rng.choice(STOPWORDS[language])
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 3)))
            )
            for _ in range(length)
        ]
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words -= length
    return "".join(sentences).strip()


def make_documents_df(spark, rows):
    """Build a DataFrame from texts (assigned sequential IDs) or ``(doc_id, text, ...)`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def conflicting_columns_preserved(result_df, *output_cols: str) -> bool:
    """Return whether all conflicting columns other than ``output_cols`` are unchanged."""
    passthrough_cols = [
        F.col(f"`{name}`") for name in CONFLICTING_COLUMNS if name not in output_cols
    ]
    return result_df.select(
        F.array_distinct(F.array(*passthrough_cols))
    ).distinct().collect() == [(["mine"],)]


LONG_TEXT = prose(0, 150_000)

# Null, empty, blank and very long texts, a duplicate row, a tie, and nulls in all other columns.
EDGE_CASE_ROWS = [
    (1, None, "north", "web"),
    (2, "", "north", "web"),
    (3, " \t\r\n\x0b\x0c", None, "web"),
    (4, LONG_TEXT, "north", "books"),
    (5, prose(5), "north", None),
    (5, prose(5), "north", None),
    (6, prose(5), "north", "web"),
    (None, prose(7, language="south"), "south", "web"),
    (None, None, None, None),
]
