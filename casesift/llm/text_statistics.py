"""Language-agnostic text quality statistics based on character classes, word lengths and repetition."""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from casesift.llm.arrays import as_bytes, byte_lengths, map_texts, split_words
from casesift.tasks import ship_module_to_executors

SENTENCE_MARKS = ".,;:?'\"()-"
CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "sentence_mark_share": SENTENCE_MARKS,
    "symbol_share": "".join(
        char for char in string.punctuation if char not in SENTENCE_MARKS
    ),
    "line_break_share": "\n",
}
STATISTICS = (
    *CHARACTER_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "word_length_spread",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "finished_line_share",
)
SHORT_WORD_BYTES = 3

_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in CHARACTER_CLASSES.values()
    ],
    float,
)


def text_statistics(text: Column) -> Column:
    """Compute `STATISTICS` over the full text as an array column. All values are 0 for null or blank text."""
    return map_texts(text, _compute_batch_statistics, "array<float>")


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    word_lengths = byte_lengths(words.vocabulary)
    stats = np.zeros((len(texts), len(STATISTICS)), np.float32)
    for row, (text, codes) in enumerate(
        zip(as_bytes(texts), np.split(words.codes, words.offsets[1:-1]))
    ):
        if len(codes):
            stats[row] = [
                *_character_statistics(text),
                *_word_statistics(codes, word_lengths[codes]),
                *_line_statistics(text),
            ]
    return pa.FixedSizeListArray.from_arrays(stats.ravel(), len(STATISTICS)).cast(
        pa.list_(pa.float32())
    )


def _character_statistics(text: bytes) -> list[float]:
    byte_probs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_probs = byte_probs[byte_probs > 0]
    return [
        *(_CHARACTER_CLASS_MASKS @ byte_probs),
        -nonzero_probs @ np.log2(nonzero_probs),
    ]


def _word_statistics(codes: np.ndarray, word_lengths: np.ndarray) -> list[float]:
    word_count = len(codes)
    mean_length = word_lengths.sum() / word_count
    frequencies = np.unique(codes, return_counts=True)[1]
    bigrams = np.sort(codes[:-1].astype(np.int64) << 32 | codes[1:])
    return [
        math.log1p(word_count),
        math.log1p(mean_length),
        np.abs(word_lengths - mean_length).sum() / word_count / mean_length,
        np.count_nonzero(word_lengths <= SHORT_WORD_BYTES) / word_count,
        len(frequencies) / word_count,
        (frequencies.max() - 1) / word_count,
        np.count_nonzero(bigrams[1:] == bigrams[:-1]) / word_count,
    ]


def _line_statistics(text: bytes) -> list[float]:
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    punctuated_count = sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines)
    return [
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        punctuated_count / len(lines),
    ]


ship_module_to_executors(__name__)
