"""Incrementally updatable fingerprints of a document's paragraph multiset.

Each paragraph is hashed to a high-dimensional vector, and a fingerprint is their element-wise sum modulo 2^32: the
lattice hash of Bellare and Micciancio, "A new paradigm for collision-free hashing" (1997). Paragraph vectors contain
small odd integers centred on zero, so the inner product of two fingerprints estimates their paragraph overlap. The
trade-off is that the hash resists accidental collisions only, not adversarial ones.

All public functions return column expressions that depend only on their arguments in the current row.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, sha2

from casesift.llm.arrays import as_bytes, map_texts
from casesift.tasks import ship_module_to_executors

NUM_DIMENSIONS = 256
FINGERPRINT_DTYPE = np.dtype("<i4")
EMPTY_FINGERPRINT = bytes(NUM_DIMENSIONS * FINGERPRINT_DTYPE.itemsize)
PARAGRAPH_BATCH_SIZE = 4096


def fingerprint(text: Column) -> Column:
    """Compute the binary fingerprint of a text, treating each non-blank line as a paragraph.

    Paragraph order is ignored, but duplicates count. Null, empty and blank texts map to `EMPTY_FINGERPRINT`.
    """
    return map_texts(
        text,
        lambda texts: pa.array(
            map(_sum_paragraph_hashes, as_bytes(texts)), pa.binary()
        ),
        "binary",
    )


def combine_fingerprints(left: Column, right: Column, times: int = 1) -> Column:
    """Return the fingerprint `left + times * right`. Nulls are treated as `EMPTY_FINGERPRINT`."""

    def add(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in _decode_fingerprints(left_batch)
                + _decode_fingerprints(right_batch) * FINGERPRINT_DTYPE.type(times)
            ],
            pa.binary(),
        )

    return arrow_udf(add, "binary")(left, right)


def insert(base_fingerprint: Column, text: Column) -> Column:
    """Add the paragraphs of `text` to a fingerprint. Their position in the document does not matter."""
    return combine_fingerprints(base_fingerprint, fingerprint(text))


def delete(base_fingerprint: Column, text: Column) -> Column:
    """Remove the paragraphs of `text` from a fingerprint. An absent paragraph has a negative count until inserted."""
    return combine_fingerprints(base_fingerprint, fingerprint(text), times=-1)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1, of two paragraph multisets from their fingerprints.

    The standard error is about 0.04, and only equal fingerprints score 1. Nulls are treated as `EMPTY_FINGERPRINT`.
    """

    def tanimoto(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        a = _decode_fingerprints(left_batch).astype(np.float64)
        b = _decode_fingerprints(right_batch).astype(np.float64)
        dot = np.maximum(np.einsum("ij,ij->i", a, b), 0)
        sq_distance = np.square(a - b).sum(axis=1)
        return pa.array(
            np.divide(
                dot, dot + sq_distance, out=np.ones(len(a)), where=sq_distance > 0
            )
        )

    return arrow_udf(tanimoto, "double")(left, right)


def fingerprint_digest(fingerprint_col: Column) -> Column:
    """Return a fingerprint's 64-character SHA-256 hex digest, a grouping key that cannot be updated incrementally."""
    return sha2(fingerprint_col, 256)


def _sum_paragraph_hashes(text: bytes) -> bytes:
    paragraphs = [line for line in text.splitlines() if line.strip()]
    total = np.full(NUM_DIMENSIONS, len(paragraphs), FINGERPRINT_DTYPE)
    for start in range(0, len(paragraphs), PARAGRAPH_BATCH_SIZE):
        hashes = [
            hashlib.shake_128(line).digest(NUM_DIMENSIONS)
            for line in paragraphs[start : start + PARAGRAPH_BATCH_SIZE]
        ]
        total += 2 * np.frombuffer(b"".join(hashes), np.int8).reshape(
            -1, NUM_DIMENSIONS
        ).sum(axis=0, dtype=FINGERPRINT_DTYPE)
    return total.tobytes()


def _decode_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(fingerprints.fill_null(EMPTY_FINGERPRINT).to_pylist()),
        FINGERPRINT_DTYPE,
    ).reshape(len(fingerprints), NUM_DIMENSIONS)


ship_module_to_executors(__name__)
