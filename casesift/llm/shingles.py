"""Word shingle sets encoded as sorted integer keys.

Keys sort shingles from likely rare to likely common. From the most significant bits down, a key holds the shingle's
corpus frequency level, its inverted length (short words tend to be frequent), and a 54-bit hash that identifies it.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from casesift.llm.arrays import (
    byte_lengths,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from casesift.tasks import ship_module_to_executors

HASH_BITS, LENGTH_BITS = 54, 6
LEVEL_SHIFT = HASH_BITS + LENGTH_BITS
HIGHEST_LEVEL = 7
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Flattened shingle sets. The set for text `i` is `keys[offsets[i]:offsets[i + 1]]`, in ascending order."""

    keys: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        """Return each set as a separate array."""
        return [self.keys[start:end] for start, end in pairwise(self.offsets.tolist())]


def build_shingle_sets(
    texts: pa.Array, width: int, frequency_levels: np.ndarray | None = None
) -> ShingleSets:
    """Return the distinct `width`-word shingles of each text, ASCII-lowercased. A shorter text yields one shingle.

    `frequency_levels` is a lookup table of values from 0 to `HIGHEST_LEVEL`, indexed by the low bits of the hash.
    """
    keys, offsets = _shingle_keys(texts, width)
    if frequency_levels is not None:
        keys |= (
            frequency_levels[keys & (len(frequency_levels) - 1)].astype(np.int64)
            << LEVEL_SHIFT
        )
    for start, end in pairwise(offsets.tolist()):
        keys[start:end].sort()
    is_first = np.ones(len(keys) + 1, bool)
    is_first[1:-1] = keys[1:] != keys[:-1]
    is_first[offsets] = True
    return ShingleSets(keys[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets])


def _shingle_keys(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Pad short texts with empty words so that one sliding window handles every text.
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    codes = np.insert(
        words.codes, np.repeat(words.offsets[1:], padding), len(words.vocabulary)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*words.vocabulary.to_pylist(), b""]), np.uint64
    )[codes]
    max_length = (1 << LENGTH_BITS) - 1
    word_lengths = (
        np.append(byte_lengths(words.vocabulary), 0)
        .clip(max=max_length)
        .astype(np.int32)[codes]
    )

    num_windows = max(len(codes) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    lengths = np.zeros(num_windows, np.int32)
    for i in range(width):
        hashes *= MULTIPLIER
        hashes += word_hashes[i : i + num_windows]
        lengths += word_lengths[i : i + num_windows]
    keys = (max_length - lengths.clip(max=max_length)).astype(np.int64) << HASH_BITS
    keys |= (hashes >> 64 - HASH_BITS).view(np.int64)

    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    return keys[
        concat_ranges(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


ship_module_to_executors(__name__)
