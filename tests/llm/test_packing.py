"""Tests for sequence packing: reassembled chunks must match tokenizing each text individually."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casesift.execution import create_literal_df
from casesift.llm.differencing import assign_windows, partition
from casesift.llm.encoding import Encoder
from casesift.llm.jobs import packed_sequences
from casesift.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack_documents
from casesift.llm.tables import tokenizer_file
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    sample_dir,
    read_table_rows,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizers(spark):
    return Encoder(spark, tokenizer_file(WORD_BPE)), Tokenizer.from_file(
        str(tokenizer_file(WORD_BPE))
    )


def encode_texts(tokenizer_name, texts, end_id=1):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def check_packing_and_get_padding(chunks, capacity):
    """Assert that each sequence's chunks are contiguous and within capacity, then return the padding ratio."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sequence_lengths.total() / (capacity * len(sequence_lengths))


def test_differencing_matches_textbook_examples():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(partition(lengths, 2), lengths)) == [14, 16]
    assert sorted(np.bincount(partition(lengths, 3), lengths)) == [8, 11, 11]
    assert (
        assign_windows(lengths, 16).max() == 1
        and assign_windows(lengths, 15).max() == 2
    )
    assert assign_windows(lengths, 15, most_windows=2) is None


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 100), min_size=1, max_size=60).map(np.array),
    st.integers(1, 12),
)
def test_windows_are_balanced_and_within_capacity(lengths, num_windows):
    assert (
        np.ptp(np.bincount(partition(lengths, num_windows), lengths, num_windows))
        <= lengths.max()
    )
    assert np.bincount(assign_windows(lengths, 100), lengths).max() <= 100


@pytest.mark.parametrize("name, end_id", [(WORD_BPE, 1), (BYTE_BPE, 70_000)])
def test_packs_each_token_exactly_once_for_edge_case_and_duplicate_rows(
    spark, cluster_plans, name, end_id
):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, rng.randint(1, 99)) for _ in range(200)],
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows += [rows[20]] * 100 + [(None, "no id", None)]
    documents_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), "ids", "pool", "start"
    )
    options = {"end_id": end_id, "capacity": 128, "pool_bytes": 60_000}
    packed_df, rerun_df = (
        pack_documents(documents_df, tokenizer_file(name), **options) for _ in range(2)
    )
    chunks = packed_df.collect()

    token_ids = encode_texts(name, [text for _, text, _ in rows], end_id)
    expected = Counter(
        (row[0], len(ids), *token)
        for row, ids in zip(rows, token_ids)
        for token in enumerate(ids)
    )
    actual = [
        (c.doc_id, c.doc_tokens, *token)
        for c in chunks
        for token in enumerate(np.frombuffer(c.ids, TOKEN_ID_DTYPE), c.start)
    ]
    assert Counter(actual) == expected and all(
        len(chunk.ids) == 4 * chunk.length for chunk in chunks
    )
    assert check_packing_and_get_padding(chunks, 128) < 0.02 and collect_sorted_rows(
        packed_df
    ) == collect_sorted_rows(rerun_df)
    assert len({chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_id == 20}) > 2
    assert Encoder(spark, tokenizer_file(name)).by_word == (name == WORD_BPE)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("aB's1. \n\x01\x1c\x85\xa0\u0301Σİ<|>") | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(tokenizers, texts):
    encoder, reference_tokenizer = tokenizers
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("casesift.llm.encoding.REMEMBERED_BYTES", 1000)
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def test_packs_sample_with_low_padding_ratio(spark, tmp_path):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(sample_dir("sf0.001"), "documents")
    }
    token_ids = dict(zip(texts, encode_texts(WORD_BPE, texts.values())))
    chunks = packed_sequences(
        spark, sample_dir("sf0.001"), output_dir=str(tmp_path)
    ).collect()
    packed_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(chunks):
        assert (start, doc_tokens) == (packed_lengths[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], TOKEN_ID_DTYPE)
        )
        packed_lengths[doc_id] += length
    assert (
        packed_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
        and check_packing_and_get_padding(chunks, 2048) <= 0.01
    )
    assert (
        sum(row["length"] for row in read_table_rows(str(tmp_path), "sequences"))
        == packed_lengths.total()
    )


def test_splits_documents_only_to_limit_padding_or_fit_capacity(spark):
    documents_df = make_documents(spark, ["the " * 69] * 300)
    options = {"tokenizer_file": tokenizer_file(WORD_BPE), "end_id": 1, "capacity": 128}
    assert (
        check_packing_and_get_padding(
            pack_documents(documents_df, **options).collect(), 128
        )
        < 0.03
    )
    assert {
        chunk.length
        for chunk in pack_documents(documents_df, max_padding=1, **options).collect()
    } == {70}
    assert pack_documents(make_documents(spark, ["the " * 255]), **options).count() == 2
    assert pack_documents(documents_df.limit(0), **options).isEmpty()


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    def to_bytes(*token_ids):
        return np.array(token_ids, TOKEN_ID_DTYPE).tobytes()

    chunks = [
        (0, 2, 1, 11, to_bytes(7)),
        (0, 0, 2, 10, to_bytes(5, 6)),
        (1, 0, 4, 12, to_bytes(1, 2, 3, 4)),
    ]
    chunks_df = create_literal_df(
        spark,
        chunks,
        "sequence_id long, offset long, length long, doc_id long, ids binary",
    )
    expected = [
        (0, to_bytes(5, 6, 7, 9, 9, 9), 3, [10, 11], [0, 2]),
        (1, to_bytes(1, 2, 3, 4), 4, [12], [0]),
    ]
    assert_rows_equal(assemble_sequences(chunks_df, capacity=6, pad_id=9), expected)
