"""Batch encoding of texts to token IDs using a Hugging Face `tokenizers` file."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from casesift.llm.arrays import (
    as_binary,
    as_bytes,
    byte_lengths,
    lengths_to_offsets,
    split_words,
)
from casesift.tasks import ship_module_to_executors

# Per-worker word cache limit. Once it is reached, words that are not in the current chunk are evicted.
REMEMBERED_BYTES = 32 << 20
TEXTS_PER_CALL = WORDS_PER_TEXT = 128
# Separates words that are tokenized together. Chosen because it rarely occurs in real text.
TEXT_SEPARATOR = " \x01 "
# A tokenizer that drops whitespace and never uses context across it encodes this the same whole or word by word.
PROBE_TEXT = " Two  words,\tit's 12 345\n\n(of the) Ends.\r\né . . ' s "


class Encoder:
    """A tokenizer that is loaded on the driver and broadcast to the executors.

    If it encodes words independently, each Python worker caches the token IDs per word. This is many times faster
    than tokenizing the full text and produces the same IDs.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: Path):
        tokenizer = Tokenizer.from_file(str(tokenizer_file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        separator, probe, *words = tokenizer.encode_batch(
            [TEXT_SEPARATOR, PROBE_TEXT, *PROBE_TEXT.split()], add_special_tokens=False
        )
        self._divider_ids = separator.ids
        self.by_word = probe.ids == [
            token_id for word in words for token_id in word.ids
        ]
        self.id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        # Workers reuse their copy of a broadcast value across tasks, so anything cached in it persists too.
        self._state = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset. No special tokens are added."""
        if not self.by_word:
            return self._tokenize(as_bytes(texts))
        words = split_words(texts)
        encoded = self._look_up(words.vocabulary).take(words.codes)
        offsets = (
            lengths_to_offsets(byte_lengths(encoded))[words.offsets]
            // self.id_type.itemsize
        )
        return (
            np.frombuffer(encoded.buffers()[2] or b"", self.id_type, offsets[-1]),
            offsets,
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token IDs of distinct words, tokenizing only the cache misses.

        The cache is an Arrow table, which uses a fifth of the memory of a Python dict.
        """
        state = self._state.value
        cache = state.get("words") or pa.table({"word": words[:0], "ids": words[:0]})
        positions = pc.index_in(cache["word"], words)
        hits = cache.filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)

        ids, offsets = self._tokenize_words(words.take(miss_indices).to_pylist())
        new_entries = pa.table(
            {"word": words.take(miss_indices), "ids": as_binary(ids, np.diff(offsets))}
        )
        state["words"] = pa.concat_tables(
            [
                cache if cache.nbytes < REMEMBERED_BYTES else hits.combine_chunks(),
                new_entries,
            ]
        )
        return (
            pa.concat_tables([hits, new_entries])["ids"]
            .combine_chunks()
            .take(np.argsort(np.append(hit_indices, miss_indices)))
        )

    def _tokenize_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in separator-joined batches, at half the cost of passing them to `_tokenize` individually.

        Falls back to per-word tokenization if the separator's token ID does not identify the word boundaries.
        """
        batches = (
            words[start : start + WORDS_PER_TEXT]
            for start in range(0, len(words), WORDS_PER_TEXT)
        )
        ids, _ = self._tokenize(
            [TEXT_SEPARATOR.encode().join([*batch, b""]) for batch in batches]
        )
        word_ends = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(self._divider_ids) != 1 or len(word_ends) != len(words):
            return self._tokenize(words)
        return np.delete(ids, word_ends), np.append(
            0, word_ends - np.arange(len(word_ends))
        )

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        state = self._state.value
        if "tokenizer" not in state:
            # Avoid CPU oversubscription, since Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
        ids, lengths = [], []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + TEXTS_PER_CALL]
            ]
            for encoding in state["tokenizer"].encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return np.array(ids, self.id_type), lengths_to_offsets(
            np.array(lengths, np.int64)
        )


ship_module_to_executors(__name__)
