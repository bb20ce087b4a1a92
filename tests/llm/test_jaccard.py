"""Tests that the Jaccard similarity join finds the same pairs and components as a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from featureworks.llm import fragments
from featureworks.llm.components import connected_components
from featureworks.llm.jaccard import JaccardJoin
from featureworks.llm.queries import near_duplicate_groups
from featureworks.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def shingles(text):
    words = tuple((text or "").encode().lower().split())
    return {words[start : start + 5] for start in range(max(len(words) - 4, 1))} - {()}


def reference_similar_pairs(texts):
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    sizes = ((i, j, len(a & b), len(a | b)) for (i, a), (j, b) in pairs)
    return [
        (i, j, overlap, overlap / union)
        for i, j, overlap, union in sizes
        if 4 * overlap >= 3 * union > 0
    ]


def reference_components(texts):
    labels = list(range(len(texts)))
    for i, j, *_ in reference_similar_pairs(texts):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles(text)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicates on both sides of the threshold, overlapping excerpts, shared templates and edge cases."""
    words = generate_random_text(2, 400).split()
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "a b c",
        "A\tb  c",
        "a " * 5000,
        "a a a a a",
    ]
    texts += [
        apply_random_edits(generate_random_text(1, 90), seed, seed % 5)
        for seed in range(60)
    ]
    texts += [
        " ".join(words[start : start + rng.randint(40, 70)])
        for start in rng.choices(range(330), k=80)
    ]
    texts += [
        f"{generate_random_text(3, 60)} {generate_random_text(100 + seed, seed)}"
        for seed in range(5, 30)
    ]
    texts += [generate_random_text(4, length) for length in (34, 44)] + [
        generate_random_text(5, length) for length in (34, 45)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "layout", [{}, {"rare_limit": 1, "fragment_postings": 1000, "max_tasks": 3}]
)
def test_components_match_brute_force_regardless_of_partitioning(spark, texts, layout):
    assert_rows_equal(
        JaccardJoin(**layout).components(create_documents(spark, texts)),
        reference_components(texts),
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, texts):
    pairs, members = JaccardJoin(rare_limit=4).links(create_documents(spark, texts))
    canonical_ids = [
        texts.index(text) if shingles(text) else doc_id
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        pairs,
        [
            pair
            for pair in reference_similar_pairs(texts)
            if pair[0] in canonical_ids and pair[1] in canonical_ids
        ],
    )
    assert [
        row["representative"] for row in collect_sorted_by_id(members)
    ] == canonical_ids


def test_deduplicate_keeps_one_row_per_group(spark):
    text = generate_random_text(1, 200)
    other = generate_random_text(2, 50)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (5, text),
        (7, other),
        (7, other),
        (None, text),
        (8, None),
        (9, None),
    ]
    documents = with_conflicting_columns(
        create_local_dataframe(
            spark, [*rows, (10, "a"), (10, "b")], "doc_id long, text string"
        )
    )
    deduplicated_df = JaccardJoin().deduplicate(documents)
    assert deduplicated_df.columns == documents.columns
    assert [row["doc_id"] for row in collect_sorted_by_id(deduplicated_df)] == [
        None,
        3,
        7,
        8,
        9,
        10,
    ]


def test_shingle_shared_by_all_documents_causes_no_pairs_or_fragment_skew():
    batch = pa.record_batch(
        {
            "id": range(2000),
            "text": [f"one two three four five own{i}" for i in range(2000)],
        }
    )
    segments = pa.Table.from_batches(
        fragments.deal_segments([batch], width=5, fragments=8, rare_limit=4)
    )
    fragment_sizes = Counter()
    for row in segments.to_pylist():
        fragment_sizes[row["fragment"]] += len(row["grams"])
    assert max(fragment_sizes.values()) < 1.3 * fragment_sizes.total() / 8
    sorted_batches = segments.sort_by("fragment").to_batches(1)
    overlaps = pa.Table.from_batches(
        fragments.count_overlaps(sorted_batches, rare_limit=4, buffer=100)
    )
    assert overlaps["id_b"].null_count == overlaps.num_rows == 2000


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in range(1001, 2001)),
    ]
    assert_rows_equal(
        connected_components(create_local_dataframe(spark, edges, "a long, b long")),
        expected,
    )


def test_report_matches_brute_force(spark, small_data):
    texts = [row["text"] for row in read_table_rows(small_data, "documents")]
    assert_rows_equal(
        near_duplicate_groups(spark, small_data), reference_components(texts)
    )
