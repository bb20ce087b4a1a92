"""SentencePiece encoding with reproducible subword sampling, and lossless decoding.

Training on varied segmentations regularizes a model. Each row's random stream depends only on its key and a seed, so
its segmentation is deterministic across runs, partitionings and task retries, and is resampled with each epoch's seed.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from featureworks.functions.columns import column
from featureworks.functions.draws import draw
from featureworks.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, ranges
from featureworks.llm.lattice import NO_PIECE, Lattice, PieceTrie
from featureworks.llm.rows import with_text_results
from featureworks.llm.words import SPACE, to_binary_array, texts_to_utf8

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
SLICE_BYTES = 1 << 20


class PieceCodec:
    """Codec for a SentencePiece model with byte fallback. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    The model file is read on the driver, and executors receive only the piece tables. Unigram scores are already log
    probabilities. BPE models store merge ranks instead, which are converted to probabilities using Zipf's law.
    """

    def __init__(self, model_file: str | Path | None = None):
        model = SentencePieceProcessor(
            model_file=str(
                model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
            )
        )
        ids = range(model.get_piece_size())
        self._byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(model.is_byte(piece_id) for piece_id in self._byte_pieces.tolist()):
            raise ValueError("a model without byte fallback cannot spell every text")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        )
        self.pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode(): piece_id
            for piece_id in normal_ids
        }
        if any(b" " in piece.lstrip(b" ") for piece in self.pieces):
            raise ValueError("pieces that span several words are not supported")
        id_to_bytes = {piece_id: piece for piece, piece_id in self.pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_pieces.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in ids], pa.binary()
        )
        self._trie = PieceTrie(self.pieces)
        self.log_probabilities = _log_probabilities(
            np.array([model.get_score(piece_id) for piece_id in ids]), self.pieces
        )

    def encode(
        self,
        documents: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        *,
        alpha: float = 0.5,
        seed: int = 0,
        verify: bool = False,
    ) -> DataFrame:
        """Add ``piece_ids``, a segmentation sampled with probability proportional to ``P(segmentation) ** alpha``.

        ``alpha=0`` samples uniformly, and a large ``alpha`` gives the most likely segmentation. As in SentencePiece, a
        space is prepended to the text. No normalization is applied. Null text gives null, and empty text gives an empty
        array. Rows with the same key, including null, use the same random stream.

        ``verify`` also adds ``lossless``, which indicates whether the pieces decode back to the text. Chaining
        :meth:`decode` allows the same round-trip check, but needs a second Python worker per task.
        """

        def encode_batch(texts: pa.Array, seeds: pa.Array) -> list[pa.Array]:
            id_lists = self._sample(texts, seeds.to_numpy().view(np.uint64), alpha)
            if not verify:
                return [id_lists]
            return [
                id_lists,
                pc.equal(self._spell(id_lists), texts.cast(pa.binary())).fill_null(
                    True
                ),
            ]

        schema = (
            "piece_ids array<int>, lossless boolean"
            if verify
            else "piece_ids array<int>"
        )
        return with_text_results(
            documents,
            encode_batch,
            schema,
            text,
            draw([key], seed, "pieces"),
            slice_bytes=SLICE_BYTES,
        )

    def decode(
        self, encoded: DataFrame, piece_ids: str = "piece_ids", output: str = "decoded"
    ) -> DataFrame:
        """Add a column with the decoded text, which exactly matches the input to :meth:`encode`.

        Null input gives null. Control pieces are dropped, invalid UTF-8 bytes are replaced with U+FFFD, and an id
        outside the vocabulary raises an error.
        """
        decode_udf = F.arrow_udf(lambda id_lists: self._spell(id_lists), "binary")
        return encoded.withColumn(
            output, F.make_valid_utf8(decode_udf(column(piece_ids)).cast("string"))
        )

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes, removing the space prepended during encoding."""
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        parts = pa.ListArray.from_arrays(
            offsets, self._spellings.take(id_lists.flatten()), mask=id_lists.is_null()
        )
        joined = pc.binary_join(parts, pa.scalar(b""))
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )

    def _sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample a segmentation for each text.

        Each word, including its leading spaces, is forward-filtered once per batch and sampled once per occurrence.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        text_bytes, text_offsets = texts_to_utf8(prefixed)
        data = np.frombuffer(text_bytes, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        vocab_bytes, vocab_offsets = texts_to_utf8(words.dictionary)
        log_weights = alpha * self.log_probabilities
        lattice = Lattice(
            np.frombuffer(vocab_bytes, np.uint8),
            vocab_offsets,
            self._trie,
            self._byte_pieces,
            log_weights,
        )

        counts = np.diff(np.searchsorted(word_offsets, text_offsets))
        positions = ranges(np.zeros_like(counts), counts).astype(np.uint64)
        sampled_ids = lattice.sample(
            words.indices.to_numpy(),
            mix64(np.repeat(seeds, counts) + positions * GOLDEN_GAMMA),
        )
        ends = np.flatnonzero(sampled_ids != NO_PIECE)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, text_offsets), sampled_ids[ends], mask=texts.is_null()
        )


def _log_probabilities(scores: np.ndarray, pieces: dict[bytes, int]) -> np.ndarray:
    """Return the log probability of every piece id. Byte and special pieces get the minimum over the normal pieces."""
    normal_ids = np.array(sorted(pieces.values()))
    normal_scores = scores[normal_ids]
    if np.array_equal(normal_scores, normal_scores.round()):
        frequencies = 1 / np.arange(1, len(normal_ids) + 1)
        normal_scores = np.log(frequencies / frequencies.sum())
    log_probabilities = np.full(len(scores), normal_scores.min())
    log_probabilities[normal_ids] = normal_scores
    return log_probabilities
