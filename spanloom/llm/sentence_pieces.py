"""SentencePiece encoding and decoding without a shuffle.

The ``sentencepiece`` package is used only to load the model and normalise text. Each normalised
batch is split into words that keep their leading space markers. The distinct words are tokenised
by ``PrefixViterbi``, and their token ids are then reassembled in the original order.
"""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from spanloom.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    to_struct_array,
)
from spanloom.llm.piece_lattice import PrefixViterbi, Vocabulary
from spanloom.llm.tasks import chunk_by_weight, apply_text_udf

SPACE_MARKER = "▁"

# Larger batches reuse more work across repeated words and shared prefixes.
_ENCODE_BATCH_BYTES = 6 << 20
_DECODE_BATCH_IDS = 1 << 20


class PieceModel:
    """A unigram or BPE model whose pieces do not cross word boundaries (the SentencePiece default).

    The model file is read on the driver, so executors do not need a copy.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()

    def encode(self, column: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, preserving nulls."""
        normalised = [
            self._processor.normalize(text or "") for text in column.to_pylist()
        ]
        data, text_offsets = from_binary_array(pa.array(normalised, pa.large_string()))
        word_offsets = _word_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        ids, offsets = self._viterbi.encode(
            words.dictionary.take(order)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        inverse = np.argsort(order)[words.indices.to_numpy()]
        ids_by_word = to_list_array(np.array(ids, np.int32), np.array(offsets)).take(
            inverse
        )
        ids_by_text = to_list_array(
            ids_by_word.values,
            ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets)),
        )
        return (
            pc.if_else(column.is_null(), None, ids_by_text)
            if column.null_count
            else ids_by_text
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, preserving nulls."""
        ids = id_lists.flatten()
        unk_id = self._processor.unk_id()
        ids = ids.fill_null(unk_id).to_numpy()
        is_out_of_range = (ids < 0) | (ids >= len(self._surfaces))
        surfaces = self._surfaces.take(np.where(is_out_of_range, unk_id, ids))
        offsets = id_lists.offsets.to_numpy()
        joined = pc.binary_join(
            to_list_array(surfaces, offsets - offsets[0]), b""
        ).to_pylist()
        dummy_prefix = (
            b" " if self._processor.normalize("a").startswith(SPACE_MARKER) else b""
        )
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace") for text in joined
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The pieces available for segmentation. All-integer scores are read as BPE merge ranks."""
        model = self._processor
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        piece_to_id = {model.id_to_piece(piece_id): piece_id for piece_id in normal_ids}
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in piece_to_id):
            raise ValueError("the model has pieces that span several words")
        scores = {
            piece: model.get_score(piece_id) for piece, piece_id in piece_to_id.items()
        }
        byte_ids = tuple(
            piece_id for piece_id in range(len(model)) if model.is_byte(piece_id)
        )
        is_bpe = all(score.is_integer() for score in scores.values())
        return Vocabulary(piece_to_id, scores, is_bpe, model.unk_id(), byte_ids)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _viterbi(self) -> PrefixViterbi:
        return PrefixViterbi(self.vocabulary)

    @cached_property
    def _surfaces(self) -> pa.Array:
        model = self._processor

        def decode_piece(piece_id: int) -> bytes:
            if model.is_byte(piece_id):
                return bytes([int(model.id_to_piece(piece_id).strip("<>"), 16)])
            if model.is_control(piece_id) or model.is_unknown(piece_id):
                return model.decode([piece_id]).encode()
            return model.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()

        return pa.array(
            [decode_piece(piece_id) for piece_id in range(len(model))], pa.binary()
        )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each text and run of space markers, plus the final end offset."""
    first, second, third = SPACE_MARKER.encode()
    markers = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[markers[np.diff(markers, prepend=-4) > 3]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` for each ``text``, and ``round_trip``, true if decoding restores the text.

    The round trip fails if normalisation changes the text or it contains a literal space marker.
    All rows are preserved. Empty text yields an empty list, and null text yields null ids.
    Existing columns with the same names are overwritten.
    """

    def encode(column: pa.Array) -> pa.Array:
        ids = model.encode(column)
        return to_struct_array(
            ids=ids, round_trip=pc.equal(model.decode(ids), column).fill_null(True)
        )

    return apply_text_udf(
        docs, encode, "ids ARRAY<INT>, round_trip BOOLEAN", _ENCODE_BATCH_BYTES
    )


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add or overwrite ``text`` with the decoded ``ids``, preserving all rows and nulls.

    Control ids decode to an empty string, null or out-of-range ids decode as the unknown piece,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("STRING")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_by_weight(np.diff(batch.offsets) + 1, _DECODE_BATCH_IDS):
                yield model.decode(batch[chunk])

    return df.withColumn("text", decode("ids"))
