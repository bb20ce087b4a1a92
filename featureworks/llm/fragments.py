"""Executor-side steps of the Jaccard join: partition shingle sets into fragments and count overlaps per fragment."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from featureworks.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_runs,
)
from featureworks.llm.words import NON_BLANK, split_words, text_slices

SEGMENTS_SCHEMA = "fragment int, common boolean, ids array<long>, sizes array<int>, lengths array<int>, grams array<long>"
RESULTS_SCHEMA = (
    "id_a long, size_a int, id_b long, size_b int, overlap int, grams array<long>"
)
SLICE_BYTES = 4 << 20


class Postings(NamedTuple):
    """Parallel arrays holding the shingle hash, document id and document set size of each shingle occurrence."""

    grams: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray

    def take(self, indexer: np.ndarray) -> "Postings":
        """Select postings by index array or boolean mask."""
        return Postings(*(values[indexer] for values in self))

    def distinct(self) -> "Postings":
        """Return the deduplicated postings, sorted by shingle and then by id."""
        return self.take(_distinct_sort_indices(self.grams, self.ids))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes, with row indices. A shorter text is one shingle."""
    words = split_words(texts, NON_BLANK)
    hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    starts = ranges(words.offsets[:-1], shingle_counts)
    row_indices = lengths_to_parent_indices(shingle_counts)
    word_counts = words.counts[row_indices]
    grams = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        grams = mix64(grams + hashes[starts + offset] * (offset < word_counts))
    order = _distinct_sort_indices(grams.view(np.int64), row_indices)
    return grams.view(np.int64)[order], row_indices[order]


def deal_segments(
    batches: Iterable[pa.RecordBatch], width: int, fragments: int, rare_limit: int
) -> Iterator[pa.RecordBatch]:
    """Convert ``id`` and ``text`` to ``SEGMENTS_SCHEMA`` batches, splitting each document's shingle set by fragment.

    A fragment is a range of shingle hashes. It receives only as many postings of a shingle as it needs to classify it
    as common. The excess is flagged ``common`` and partitioned by document id, so frequent shingles do not cause skew.
    """
    for batch in batches:
        for row_slice in text_slices(batch["text"], SLICE_BYTES):
            grams, row_indices = shingle_sets(batch["text"][row_slice], width)
            ids = batch["id"][row_slice].to_numpy()
            sizes = np.bincount(row_indices).astype(np.int32)
            is_first_for_id = np.isin(
                np.arange(len(ids)), np.unique(ids, return_index=True)[1]
            )
            postings = Postings(grams, ids[row_indices], sizes[row_indices]).take(
                is_first_for_id[row_indices]
            )
            capped, excess = _split_excess_postings(postings, rare_limit)
            yield _pack_postings(capped, fragments, common=False)
            yield _pack_postings(excess, fragments, common=True)


def refine_segments(
    batches: Iterable[pa.RecordBatch], fragments: int
) -> Iterator[pa.RecordBatch]:
    """Re-split ``SEGMENTS_SCHEMA`` batches into ``fragments``, a multiple of the original fragment count."""
    for batch in batches:
        postings, is_common = _unpack_postings(batch)
        yield _pack_postings(postings.take(~is_common), fragments, common=False)
        yield _pack_postings(postings.take(is_common), fragments, common=True)


def count_overlaps(
    batches: Iterable[pa.RecordBatch], rare_limit: int, buffer: int
) -> Iterator[pa.RecordBatch]:
    """Convert ``SEGMENTS_SCHEMA`` batches, already grouped by fragment, to per-fragment ``RESULTS_SCHEMA`` batches.

    Pair rows hold the partial ``overlap`` of two documents, counting shingles that occur in at most ``rare_limit``
    documents. Rows with a null ``id_b`` hold a document's remaining, common ``grams``. Common shingles are flushed
    every ``buffer`` postings, so memory scales with the fragment's distinct shingle count, not with shingle frequency.
    """
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch["fragment"].to_numpy()))
    )
    for _, fragment_batches in groupby(
        chunks, lambda chunk: chunk["fragment"][0].as_py()
    ):
        yield from _count_fragment(fragment_batches, rare_limit, buffer)


def _count_fragment(
    batches: Iterable[pa.RecordBatch], rare_limit: int, buffer: int
) -> Iterator[pa.RecordBatch]:
    buffered, n_since_flush = [], 0
    for batch in batches:
        postings, is_common = _unpack_postings(batch)
        yield _build_common_shingle_batch(postings.take(is_common))
        buffered.append(postings.take(~is_common))
        n_since_flush += len(is_common)
        if n_since_flush > buffer:
            capped, excess = _split_excess_postings(
                _merge_postings(buffered), rare_limit
            )
            buffered, n_since_flush = [capped], 0
            yield _build_common_shingle_batch(excess)
    if buffered:
        postings = _merge_postings(buffered)
        _, lengths = find_runs(postings.grams)
        doc_freq = np.repeat(lengths, lengths)
        yield _build_common_shingle_batch(postings.take(doc_freq > rare_limit))
        yield from _count_pair_overlaps(
            postings.take((doc_freq > 1) & (doc_freq <= rare_limit)), buffer
        )


def _distinct_sort_indices(grams: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return indices that sort and deduplicate (gram, id) pairs. Few shingles repeat, so only ties are sorted by id."""
    order = np.argsort(grams)
    _, lengths = find_runs(grams[order])
    tied = np.flatnonzero(np.repeat(lengths > 1, lengths))
    order[tied] = order[tied][np.lexsort((ids[order[tied]], grams[order[tied]]))]
    return order[find_runs(grams[order], ids[order])[0]]


def _merge_postings(parts: list[Postings]) -> Postings:
    return Postings(*map(np.concatenate, zip(*parts))).distinct()


def _split_excess_postings(
    postings: Postings, rare_limit: int
) -> tuple[Postings, Postings]:
    """Split postings, already sorted by shingle, into the first ``rare_limit + 1`` per shingle and the excess."""
    starts, lengths = find_runs(postings.grams)
    is_excess = ranges(np.zeros_like(starts), lengths) > rare_limit
    return postings.take(~is_excess), postings.take(is_excess)


def _pack_postings(
    postings: Postings, fragments: int, *, common: bool
) -> pa.RecordBatch:
    hashes = (
        mix64(postings.ids.view(np.uint64))
        if common
        else postings.grams.view(np.uint64)
    )
    fragment_ids = ((hashes >> 32) * np.uint64(fragments) >> 32).astype(np.int64)
    order = np.argsort(
        fragment_ids << 32 | np.unique(postings.ids, return_inverse=True)[1]
    )
    fragment_ids, (grams, ids, sizes) = fragment_ids[order], postings.take(order)
    segment_starts, lengths = find_runs(fragment_ids, ids)
    row_starts, segment_counts = find_runs(fragment_ids[segment_starts])
    offsets = lengths_to_offsets(segment_counts)
    columns = {
        "fragment": fragment_ids[segment_starts[row_starts]].astype(np.int32),
        "common": np.full(len(row_starts), common),
        "ids": pa.ListArray.from_arrays(offsets, ids[segment_starts]),
        "sizes": pa.ListArray.from_arrays(offsets, sizes[segment_starts]),
        "lengths": pa.ListArray.from_arrays(offsets, lengths.astype(np.int32)),
        "grams": pa.ListArray.from_arrays(lengths_to_offsets(lengths)[offsets], grams),
    }
    return pa.record_batch(columns)


def _unpack_postings(batch: pa.RecordBatch) -> tuple[Postings, np.ndarray]:
    ids, sizes, lengths, grams = (
        batch[name].flatten().to_numpy()
        for name in ("ids", "sizes", "lengths", "grams")
    )
    is_common = np.repeat(
        batch["common"].to_numpy(zero_copy_only=False),
        batch["grams"].value_lengths().to_numpy(),
    )
    return (
        Postings(grams, np.repeat(ids, lengths), np.repeat(sizes, lengths)),
        is_common,
    )


def _build_common_shingle_batch(postings: Postings) -> pa.RecordBatch:
    grams, ids, sizes = postings.take(np.argsort(postings.ids))
    starts, lengths = find_runs(ids)
    return _build_result_batch(
        id_a=ids[starts],
        size_a=sizes[starts],
        grams=pa.ListArray.from_arrays(lengths_to_offsets(lengths), grams),
    )


def _count_pair_overlaps(postings: Postings, buffer: int) -> Iterator[pa.RecordBatch]:
    """Pair each posting with the subsequent postings of the same shingle and count overlaps per document pair."""
    grams, ids, sizes = postings
    starts, lengths = find_runs(grams)
    n_pairs = np.repeat(starts + lengths, lengths) - np.arange(len(grams)) - 1
    _, first_indices, doc_indices = np.unique(
        ids, return_index=True, return_inverse=True
    )
    for chunk in np.array_split(np.arange(len(grams)), n_pairs.sum() // buffer + 1):
        pairs = (
            np.repeat(doc_indices[chunk], n_pairs[chunk]) << 32
            | doc_indices[ranges(chunk + 1, n_pairs[chunk])]
        )
        pairs, overlaps = np.unique(pairs, return_counts=True)
        a = first_indices[pairs >> 32]
        b = first_indices[pairs & 0xFFFFFFFF]
        yield _build_result_batch(
            id_a=ids[a],
            size_a=sizes[a],
            id_b=ids[b],
            size_b=sizes[b],
            overlap=overlaps.astype(np.int32),
        )


def _build_result_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n_rows = len(columns["id_a"])
    int64 = pa.int64()
    int32 = pa.int32()
    types = {
        "id_a": int64,
        "size_a": int32,
        "id_b": int64,
        "size_b": int32,
        "overlap": int32,
        "grams": pa.list_(int64),
    }
    return pa.record_batch(
        {
            name: columns.get(name, pa.nulls(n_rows, dtype))
            for name, dtype in types.items()
        }
    )
