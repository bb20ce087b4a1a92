"""A word-level suffix array over one shard of training text, queried with every suffix of the test texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from featureworks.llm.arrays import (
    bounded_slices,
    lengths_to_parent_indices,
    ranges,
    find_runs,
)
from featureworks.llm.words import Words

NO_WORD = -1
OCCURRENCES_PER_BATCH = 1 << 20
MATCH_DTYPE = np.dtype(
    [(name, np.int64) for name in ("text", "start", "length", "item", "item_start")]
)


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start position of each suffix, in sorted suffix order. The last token must be unique.

    Uses prefix doubling, sorting only the groups that are still tied (Larsson and Sadakane, 2007).
    """
    order = np.arange(len(tokens))
    tied = np.arange(len(tokens))
    rank = np.empty(len(tokens), np.int64)
    keys = tokens
    depth = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        starts, lengths = find_runs(keys[key_order])
        rank[suffixes] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        keys = rank[order[tied]] << 32 | rank[order[tied] + depth]
        depth *= 2
    return order


class _TokenSequence:
    """Texts concatenated into one token array, each followed by its terminator."""

    def __init__(self, words: Words, codes: np.ndarray, terminators: np.ndarray | int):
        self.tokens = np.insert(codes.astype(np.int64), words.offsets[1:], terminators)
        self.starts = words.offsets + np.arange(len(words.offsets))
        self.owners = lengths_to_parent_indices(words.counts + 1)


class ShardIndex:
    """Suffix array for a shard of training texts. Unique terminators keep matches from crossing text boundaries."""

    def __init__(self, words: Words):
        self._vocabulary = words.vocabulary
        self._texts = _TokenSequence(
            words, words.codes, len(words.vocabulary) + np.arange(len(words.counts))
        )
        self._order = suffix_array(self._texts.tokens)

    def longest_matches(self, items: Words, min_words: int) -> np.ndarray:
        """Find verbatim matches of at least ``min_words`` words, or of a whole item if the item is shorter.

        Matches contained in a longer match of the same item are dropped. Returns ``MATCH_DTYPE`` records, with
        positions measured in words, ordered by text and start.
        """
        shard_codes = (
            pc.index_in(items.vocabulary, self._vocabulary)
            .fill_null(NO_WORD)
            .to_numpy()
        )
        test = _TokenSequence(items, shard_codes[items.codes], NO_WORD)
        train = self._texts
        min_lengths = np.minimum(items.counts, min_words)[test.owners]
        match_batches = [np.empty(0, MATCH_DTYPE)]
        for test_positions, train_positions, length in self._occurrences(
            test.tokens, min_lengths
        ):
            is_left_maximal = (
                test.tokens[test_positions - 1] != train.tokens[train_positions - 1]
            )
            test_positions = test_positions[is_left_maximal]
            train_positions = train_positions[is_left_maximal]
            text_indices = train.owners[train_positions]
            item_indices = test.owners[test_positions]
            lengths = np.full(len(train_positions), length)
            fields = [
                text_indices,
                train_positions,
                lengths,
                item_indices,
                test_positions - test.starts[item_indices],
            ]
            match_batches.append(
                self._outermost(np.rec.fromarrays(fields, MATCH_DTYPE))
            )
        matches = self._outermost(np.concatenate(match_batches))
        matches = matches[np.argsort(matches["start"], kind="stable")]
        matches["start"] -= train.starts[matches["text"]]
        return matches

    def _occurrences(
        self, test_tokens: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield batches of test and training suffix pairs, with their longest common prefix length in words.

        Each test suffix narrows its suffix array range one word at a time. Training suffixes that leave the range at
        a given depth share a prefix of exactly that many words with it.
        """
        suffixes = np.flatnonzero(test_tokens != NO_WORD)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self._order))
        depth = 0
        while len(suffixes):
            targets = test_tokens[suffixes + depth]
            next_low = self._bisect(low, high, depth, targets)
            next_high = self._bisect(next_low, high, depth, targets + 1)
            for starts, ends in ((low, next_low), (next_high, high)):
                selected = np.flatnonzero(
                    (starts < ends) & (depth >= min_lengths[suffixes])
                )
                counts = (ends - starts)[selected]
                for batch in bounded_slices(counts, OCCURRENCES_PER_BATCH):
                    train_positions = self._order[
                        ranges(starts[selected[batch]], counts[batch])
                    ]
                    yield np.repeat(
                        suffixes[selected[batch]], counts[batch]
                    ), train_positions, depth
            active = next_low < next_high
            suffixes = suffixes[active]
            low = next_low[active]
            high = next_high[active]
            depth = depth + 1

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose token at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            below = self._texts.tokens[self._order[middle] + depth] < targets[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        return low

    def _outermost(self, matches: np.ndarray) -> np.ndarray:
        matches = matches[
            np.lexsort(
                (
                    matches["item_start"],
                    -matches["length"],
                    matches["start"],
                    matches["item"],
                )
            )
        ]
        max_ends = np.maximum.accumulate(
            matches["item"] * len(self._order) + matches["start"] + matches["length"]
        )
        return matches[find_runs(max_ends)[0]]
