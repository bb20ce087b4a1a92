"""Tests that sampled segmentations follow the lattice distribution, are reproducible and decode losslessly."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from featureworks.llm.pieces import DEFAULT_MODEL, PieceCodec
from featureworks.llm.queries import sampled_pieces
from featureworks.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents,
    collect_sorted_by_id,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec()


def enumerate_segmentations(codec, data):
    if not data:
        return [()]
    prefix_lengths = [
        length for length in range(1, len(data) + 1) if data[:length] in codec.pieces
    ]
    return [
        (codec.pieces[data[:n]], *rest)
        for n in prefix_lengths
        for rest in enumerate_segmentations(codec, data[n:])
    ]


def encode_piece_ids(codec, documents, **options):
    return [
        row["piece_ids"]
        for row in collect_sorted_by_id(codec.encode(documents, **options))
    ]


def test_encode_decode_round_trip_is_lossless(spark, codec):
    rng = random.Random(5)
    characters = "ab  \n\t▁é日😀\U0010ffff\x00<s>"
    texts = [
        *EDGE_CASE_TEXTS,
        "  lead and trail  ",
        " " * 100,
        *("".join(rng.choices(characters, k=n)) for n in range(200)),
    ]
    documents = with_conflicting_columns(create_documents(spark, texts))
    rows = collect_sorted_by_id(
        codec.decode(codec.encode(documents, alpha=0.1, verify=True))
    )
    assert [row["decoded"] for row in rows] == texts and all(
        row["lossless"] for row in rows
    )
    assert [row["piece_ids"] for row in rows[:2]] == [None, []]


@pytest.mark.parametrize("text", [None, ""])
def test_encodes_batch_with_null_keys_and_no_text(spark, codec, text):
    documents = create_local_dataframe(
        spark, [(None, text)] * 2, "doc_id long, text string"
    )
    assert [row.decoded for row in codec.decode(codec.encode(documents)).collect()] == [
        text
    ] * 2


def test_sample_frequencies_match_enumerated_distribution(spark, codec):
    paths = enumerate_segmentations(codec, " thé  and".encode())
    n_samples = 20_000
    weights = np.array(
        [np.exp(0.1 * codec.log_probabilities[list(path)].sum()) for path in paths]
    )
    observed = Counter(
        map(
            tuple,
            encode_piece_ids(
                codec, create_documents(spark, ["thé  and"] * n_samples), alpha=0.1
            ),
        )
    )
    assert len(observed) > 20 and set(observed) <= set(paths)
    expected = n_samples * weights / weights.sum()
    assert all(
        abs(observed[path] - mean) < 5 * np.sqrt(mean) + 2
        for path, mean in zip(paths, expected)
    )


def test_large_alpha_selects_most_likely_segmentation(spark, codec):
    best_path = max(
        enumerate_segmentations(codec, b" unthinkably"),
        key=lambda path: codec.log_probabilities[list(path)].sum(),
    )
    assert encode_piece_ids(
        codec, create_documents(spark, ["unthinkably"]), alpha=1000
    ) == [list(best_path)]


def test_sampling_is_deterministic_per_key_and_seed(spark, codec, small_data):
    documents = create_documents(
        spark, [row["text"] for row in read_table_rows(small_data, "documents")]
    )
    baseline = encode_piece_ids(codec, documents.coalesce(1))
    assert (
        encode_piece_ids(codec, documents.filter("doc_id >= 50").repartition(7))
        == baseline[50:]
    )
    assert sum(
        a != b for a, b in zip(baseline, encode_piece_ids(codec, documents, seed=1))
    ) > 0.9 * len(baseline)


def test_sentencepiece_decodes_report_output(spark, small_data):
    processor = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    rows = collect_sorted_by_id(sampled_pieces(spark, small_data))
    for row, document in zip(
        rows, read_table_rows(small_data, "documents"), strict=True
    ):
        assert (
            row["lossless"] and processor.decode(row["piece_ids"]) == document["text"]
        )
