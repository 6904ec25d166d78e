"""Per-document shingle set profiles that let the similarity join avoid shuffling most texts."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casesift.llm.arrays import iter_chunk_slices, lengths_to_offsets, concat_ranges
from casesift.llm.shingles import HIGHEST_LEVEL, build_shingle_sets
from casesift.tasks import ship_module_to_executors

# Too many shingles per hash group make unrelated sets look similar, so larger sets get more groups (a power of two).
FEWEST_GROUPS, SHINGLES_PER_GROUP = 256, 8
# Number of one-byte cells in the frequency level table, independent of corpus size.
LEVEL_CELLS = 1 << 22
# Two documents sharing a shingle may just be duplicates; three in one chunk of a few megabytes indicate it is common.
MIN_CHUNK_FREQUENCY = 3


def build_set_profiles(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Compute the shingle set's `size`, `digest`, group `counts` and `prefix` for each row of `doc_id` and `text`.

    The prefix holds the set's rarest shingles, one more than a similar set can be missing, so the prefixes of two
    similar sets always overlap. This holds for any global shingle order; a good order only reduces false positives.
    """
    levels = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(texts, shingle_size)
    )

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            sets = build_shingle_sets(chunk["text"], shingle_size, levels.value)
            sizes = sets.sizes()
            max_missing = (
                sizes
                * (threshold.denominator - threshold.numerator)
                // threshold.denominator
            )
            prefix_lengths = np.minimum(max_missing + 1, sizes)
            columns = {
                "doc_id": chunk["doc_id"],
                "size": sizes,
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, sets.each()), pa.binary()
                ),
                "counts": pa.array(map(_encode_group_counts, sets.each()), pa.binary()),
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths),
                    sets.keys[concat_ranges(sets.offsets[:-1], prefix_lengths)],
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        compute_profiles,
        "doc_id long, size long, digest binary, counts binary, prefix array<long>",
    )


def count_vector(counts: bytes) -> np.ndarray:
    """Decode a profile's binary `counts` into an integer array."""
    return np.frombuffer(counts, f"u{counts[0]}", offset=1)


def _encode_group_counts(keys: np.ndarray) -> bytes:
    """Encode shingle counts per group in the smallest integer dtype that fits, prefixed by a one-byte item size."""
    num_groups = max(FEWEST_GROUPS, 1 << (len(keys) // SHINGLES_PER_GROUP).bit_length())
    counts = np.bincount(keys & (num_groups - 1), minlength=num_groups)
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
    return bytes([downcast_counts.itemsize]) + downcast_counts.tobytes()


def _estimate_frequency_levels(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Estimate a frequency level per hash cell, which is 0 unless its shingles recur unusually often within chunks."""

    def count_frequent_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches(batches):
            keys, doc_counts = np.unique(
                build_shingle_sets(chunk["text"], shingle_size).keys, return_counts=True
            )
            is_frequent = doc_counts >= MIN_CHUNK_FREQUENCY
            yield pa.record_batch(
                {
                    "cell": keys[is_frequent] & (LEVEL_CELLS - 1),
                    "documents": doc_counts[is_frequent],
                }
            )

    chunk_counts = texts.select("text").mapInArrow(
        count_frequent_shingles, "cell long, documents long"
    )
    cells, doc_counts = (
        chunk_counts.groupBy("cell").agg(F.sum("documents")).toArrow().columns
    )
    frequencies = np.zeros(LEVEL_CELLS, np.float32)
    frequencies[cells.to_numpy()] = doc_counts.to_numpy()
    excess = np.maximum(frequencies - 2 * np.median(frequencies), 0)
    return np.ceil(np.log2(1 + excess) / 4).clip(max=HIGHEST_LEVEL).astype(np.uint8)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    )


ship_module_to_executors(__name__)
