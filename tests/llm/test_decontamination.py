"""Tests that suffix array decontamination matches a brute-force n-gram comparison."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureworks.llm.decontamination import Decontaminator
from featureworks.llm.queries import benchmark_contamination
from featureworks.llm.suffix_arrays import suffix_array
from featureworks.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_ngram_overlap(text, items, width=10):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(width, len(item_words))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_all_suffixes(tokens):
    tokens = [*tokens, 3]
    assert suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@pytest.mark.parametrize("layout", [{}, {"shard_bytes": 300, "block_bytes": 250}])
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, layout):
    items = [
        (item_id, generate_random_text(1000 + item_id, 20, vocabulary=3))
        for item_id in range(8, 12)
    ]
    items += [
        (1, "W0, w0! W2"),
        (1, "word"),
        (None, "日本語。"),
        (2, None),
        (3, "?!"),
        (4, "a " * 40),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5000,
        *(generate_random_text(seed % 40, 12, vocabulary=3) for seed in range(50)),
    ]
    decontaminator = Decontaminator(
        create_local_dataframe(spark, items, ITEMS_SCHEMA), min_words=6, **layout
    )
    rows = collect_sorted_by_id(
        decontaminator.find_matches(
            with_conflicting_columns(create_documents(spark, texts))
        )
    )
    expected = [reference_ngram_overlap(text, items, 6) for text in texts]
    assert [(row["n_words"], row["n_hit"], row["item_ids"]) for row in rows] == expected
    assert 10 < sum(n_hit > 0 for _, n_hit, _ in expected) < len(texts) - 10


def test_locates_longest_match_and_removes_only_contaminated_documents(spark):
    item_words = generate_random_text(1, 40).split()
    texts = [
        "x y z " + " ".join(item_words[5:22]) + " z",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        None,
    ]
    decontaminator = Decontaminator(
        create_local_dataframe(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA)
    )
    documents = with_conflicting_columns(create_documents(spark, texts))
    first = collect_sorted_by_id(decontaminator.find_matches(documents))[0]
    assert first["matches"] == [
        {"start": 3, "length": 17, "item_id": "7", "item_start": 5}
    ]
    assert first["longest_match"] == 17
    assert (
        collect_sorted_by_id(decontaminator.remove_contaminated(documents))
        == collect_sorted_by_id(documents)[1:]
    )


def test_empty_benchmark_removes_nothing(spark):
    clean_df = Decontaminator(
        create_local_dataframe(spark, [], ITEMS_SCHEMA)
    ).remove_contaminated(create_documents(spark, EDGE_CASE_TEXTS))
    assert [row["text"] for row in collect_sorted_by_id(clean_df)] == EDGE_CASE_TEXTS


def test_report_matches_brute_force(spark, small_data):
    items = [tuple(row.values()) for row in read_table_rows(small_data, "benchmark")]
    rows = collect_sorted_by_id(benchmark_contamination(spark, small_data))
    assert any(row["contaminated"] for row in rows)
    for row, document in zip(
        rows, read_table_rows(small_data, "documents"), strict=True
    ):
        n_words, n_hit, matched_ids = reference_ngram_overlap(document["text"], items)
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (
            n_words,
            n_hit,
            len(matched_ids),
        )
        assert (
            row["items_sha256"]
            == hashlib.sha256(",".join(matched_ids).encode()).hexdigest()
        )
