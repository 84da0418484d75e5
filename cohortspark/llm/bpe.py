"""Encode documents to BPE token ids and decode them back, without a shuffle.

Each task processes text in multi-megabyte chunks and applies merges to all of a chunk's distinct
words at once, so the merge cost of a word is independent of its frequency.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.arrays import (
    binary_array,
    slice_by_size,
    distinct,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    slice_by_bytes,
)
from cohortspark.llm.bpe_vocabulary import Vocabulary
from cohortspark.llm.corpus import select_utf8_texts

# Bytes of text per pair index and per output batch, respectively.
_INDEX_BYTES = 18 << 20
_RESULT_BYTES = 1 << 20

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, match_special: bool = True
) -> DataFrame:
    """Encode every row, including duplicates, as ``doc_id`` and ``token_ids``.

    No extra tokens are added. Special-token strings map to their ids if ``match_special`` is set
    and are otherwise encoded as plain text. Null and empty texts produce no tokens, long texts are
    never truncated, and invalid UTF-8 is replaced with U+FFFD.
    """
    return select_utf8_texts(docs_df).mapInArrow(
        lambda batches: _encode_batches(batches, vocabulary, match_special),
        _ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode every row of ``doc_id`` and ``token_ids`` to ``doc_id`` and ``text``.

    Special tokens are included in the output. Null and unknown ids are skipped, and a null array
    is treated as empty.
    """

    def decode_batches(batches):
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "text", vocabulary.decode(batch[1])
            )

    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<long>")
    )
    return tokens_df.mapInArrow(decode_batches, "doc_id long, text string")


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, match_special: bool = True
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass to check which text tokenisation preserves.

    Adds the ``decoded`` text and ``ids_sha256``, the checksum of the token ids serialised as
    little-endian 32-bit integers.
    """

    def round_trip_batches(batches):
        for batch in _encode_batches(batches, vocabulary, match_special):
            packed = (ids.values.to_numpy().astype("<u4") for ids in batch["token_ids"])
            checksums = pa.array([hashlib.sha256(ids).hexdigest() for ids in packed])
            decoded = vocabulary.decode(batch["token_ids"])
            yield batch.append_column("ids_sha256", checksums).append_column(
                "decoded", decoded
            )

    schema = f"{_ENCODED_SCHEMA}, ids_sha256 string, decoded string"
    return select_utf8_texts(docs_df).mapInArrow(round_trip_batches, schema)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, match_special: bool
) -> Iterator[pa.RecordBatch]:
    split_words = vocabulary.word_splitter(match_special)
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["text"], _INDEX_BYTES)
        ):
            data, offsets = flatten_bytes(chunk["text"])
            boundaries = _find_fragment_boundaries(data, offsets)
            fragments, fragment_indices = distinct(binary_array(data, boundaries))
            doc_fragment_offsets = np.searchsorted(boundaries, offsets)
            fragment_token_ids = _encode_fragments(fragments, vocabulary, split_words)
            for row_slice in slice_by_size(np.diff(offsets), _RESULT_BYTES):
                bounds = doc_fragment_offsets[row_slice.start : row_slice.stop + 1]
                token_ids = _joined(
                    fragment_token_ids,
                    fragment_indices[bounds[0] : bounds[-1]],
                    bounds - bounds[0],
                )
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"][row_slice], "token_ids": token_ids}
                )


def _find_fragment_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split texts before each space followed by non-whitespace. No word spans such a boundary."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_MAY_START_SPACE[data[1:][spaces]]]] = is_boundary[offsets] = (
        True
    )
    return np.flatnonzero(is_boundary)


def _encode_fragments(
    fragments: pa.Array, vocabulary: Vocabulary, split_words
) -> pa.Array:
    """Return the token ids of each fragment."""
    word_to_index: dict[str, int] = {}
    word_indices, word_counts = [], []
    for fragment in fragments.cast(pa.string()).to_numpy(zero_copy_only=False):
        words = split_words(fragment)
        word_indices += [
            word_to_index.setdefault(word, len(word_to_index)) for word in words
        ]
        word_counts.append(len(words))
    word_token_ids = vocabulary.encode_words(list(word_to_index))
    return _joined(
        word_token_ids,
        np.array(word_indices, np.int64),
        lengths_to_offsets(word_counts),
    )


def _joined(
    lists: pa.Array, indices: np.ndarray, group_offsets: np.ndarray
) -> pa.Array:
    """Gather the lists at ``indices`` and concatenate each group delimited by ``group_offsets``."""
    selected = lists.take(indices)
    return list_array(selected.values, selected.offsets.to_numpy()[group_offsets])
