"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortspark.llm.components import find_connected_components
from cohortspark.llm.corpus import texts
from cohortspark.llm.pigeonring import SLICE_ROWS, find_spanning_edges
from cohortspark.operators.crowding import salted_join
from cohortspark.sources.scratch import materialise

# Matches the seed of Spark's built-in xxhash64.
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    Text with fewer than ``shingle_words`` words is one shingle, and text with no words hashes to 0.
    """
    normalised = b" ".join(text.lower().split())
    if not normalised:
        return 0
    boundaries = np.flatnonzero(
        np.frombuffer(b" " + normalised + b" ", np.uint8) == ord(" ")
    )
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width]
    ends = boundaries[width:] - 1
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalised[a:b], SEED) for a, b in spans], ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), signed=True
    )


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``doc_id`` and SimHash ``fingerprint`` of each row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    def fingerprint_batches(batches):
        for batch in batches:
            strings = batch["text"].cast(pa.binary())
            fingerprints = [
                compute_simhash(text.as_py(), shingle_words) for text in strings
            ]
            yield batch.select(["doc_id"]).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    return texts(docs).mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits. Null texts
    and texts with no words share fingerprint 0. Rows with the same ``doc_id`` are deduplicated to
    the smallest fingerprint. Identical fingerprints are collapsed before the search, so exact
    duplicates add only one row to it. Long texts are not truncated: every shingle contributes.
    """
    hashed = fingerprint_documents(docs, shingle_words)
    fingerprints = materialise(
        hashed.groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    )
    nodes = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("count")
        )
    )
    roots = find_connected_components(
        find_spanning_edges(nodes, max_distance, slice_rows)
    )
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    members = salted_join(fingerprints, components, "fingerprint", counts=nodes)
    return members.select("doc_id", "fingerprint", "component_id")
