import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from forgelens.llm import linking, plans
from forgelens.llm.arrays import splitmix64
from forgelens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from forgelens.llm.partenum import PartEnum
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows, collect_dicts

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def reference_duplicate_groups(rows) -> list[tuple]:
    shingle_sets = []
    for _, text, *_ in rows:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {words[n : n + 5] for n in range(max(len(words) - 4, 1))} - {()}
        )
    labels = list(range(len(rows)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(set_a), len(set_b)))
        if labels[a] != labels[b] and min_size and 5 * min_size >= 4 * max_size:
            if 9 * len(set_a & set_b) >= 4 * (min_size + max_size):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    min_doc_ids = {}
    for doc_id, label in sorted(
        (r[0], label) for r, label in zip(rows, labels) if r[0] is not None
    ):
        min_doc_ids.setdefault(label, doc_id)
    return [
        (row[0], len(shingles), min_doc_ids.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"w{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(Fraction(4, 5)),
        PartEnum(Fraction(4, 5), surplus=1),
        PartEnum(Fraction(1, 2), parts=5, omitted=2),
        PartEnum(Fraction(9, 10), parts=1, omitted=0),
        PartEnum(Fraction(1)),
    ],
)
def test_similar_sets_always_share_a_probe(scheme):
    rng, sets = random.Random(3), []
    for cluster in range(150):
        size = rng.choice([1, 2, 4, 5, 9, 10, 20, 45, 80, 200])
        pool = range(
            cluster * 150, cluster * 150 + size + size // rng.choice([4, 8]) + 1
        )
        sets += [set(rng.sample(pool, rng.randint(size, len(pool)))) for _ in range(5)]
    features = splitmix64(
        np.array([value for members in sets for value in members], np.uint64) + 1
    )
    signatures = scheme.sign(features, np.array([len(members) for members in sets]))
    counts = Counter(signatures.values.ravel().tolist())
    set_indices, values = scheme.probes(signatures, np.vectorize(counts.get))
    probes = [set(values[set_indices == index]) for index in range(len(sets))]
    similar_pairs = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if b - a < 10 and len(set_a & set_b) >= scheme.threshold * len(set_a | set_b)
    ]
    assert len(similar_pairs) > 100 and all(
        probes[a] & probes[b] for a, b in similar_pairs
    )


def test_sample_matches_brute_force(spark, sample, sample_texts):
    assert_rows(
        plans.near_duplicate_components(spark, sample),
        reference_duplicate_groups(sample_texts),
    )


def test_groups_chains_borderline_matches_and_boilerplate_with_small_chunks_and_blocks(
    spark,
):
    rng, chain = random.Random(5), [prose(1, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    borderline_texts = [
        apply_random_edits(prose(2, 100), rng.randint(1, 3), rng) for _ in range(150)
    ]
    boilerplate = [f"{prose(3, 100)} {prose(100 + n, n)}" for n in range(1, 50)]
    texts = chain + borderline_texts + boilerplate
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), chunk_bytes=9000, block_features=1500
    )
    assert_rows(groups_df, reference_duplicate_groups(rows), *RESULT_COLUMNS)


def test_comparisons_scale_linearly_on_large_near_duplicate_group(spark, monkeypatch):
    tile_row_counts = []
    original_merges = linking._merges
    monkeypatch.setattr(
        linking,
        "_merges",
        lambda tiles, threshold: tile_row_counts.append(tiles.count())
        or original_merges(tiles, threshold),
    )
    rng = random.Random(6)
    docs = make_documents_df(
        spark, [apply_random_edits(prose(4, 150), 1, rng) for _ in range(1500)]
    )
    groups_df = find_near_duplicate_groups(docs, block_features=5000)
    assert_rows(groups_df.groupBy("component_id").count(), [(0, 1500)])
    # With about 75 blocks, an all-pairs comparison would need 75 rows per document.
    assert sum(tile_row_counts) < 15 * 1500


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, LONG_TEXT + " more"),
        (None, prose(5)),
        (10, ""),
        (11, "Two  WORDS"),
    ]
    rows += [(12, "two\nwords"), (13, "É"), (14, "é"), (15, "two\xa0words")]
    # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
    rows += [(16, "a b c d e f g h"), (17, "a b c d e f g h i"), (18, "a b c d e f g")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert_rows(
        find_near_duplicate_groups(docs),
        reference_duplicate_groups(rows),
        *RESULT_COLUMNS,
    )
    deduplicated_df = drop_near_duplicates(docs)
    expected_ids = [1, 2, 3, 4, 5, None, None, 10, 11, 13, 14, 15, 16, 18]
    assert_rows(deduplicated_df, [(doc_id,) for doc_id in expected_ids], "doc_id")
    assert deduplicated_df.columns == docs.columns and conflicting_columns_preserved(
        deduplicated_df
    )


def test_handles_empty_input(spark):
    assert collect_dicts(find_near_duplicate_groups(make_documents_df(spark, []))) == []
