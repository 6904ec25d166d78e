"""Compare shared-trie token counts with a per-word reference segmentation."""

import random

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from casesift.llm.arrays import iter_chunk_slices
from casesift.llm.jobs import unigram_token_counts
from casesift.llm.tables import tokenizer_file
from casesift.llm.token_counts import (
    FALLBACK_PENALTY,
    WORD_START,
    count_tokens,
    build_piece_automaton,
    read_piece_scores,
    count_pieces_per_word,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, sample_dir, read_table_rows

TOKEN_SCORES = {
    "▁": -2.0,
    "▁ka": -3.0,
    "ka": -2.5,
    "lo": -2.5,
    "kalo": -4.0,
    "x": -3.0,
    "xxx": -3.5,
    "é": -5.0,
    "a": -3.0,
}


def viterbi_count(word, scores):
    pieces = {
        bytes([byte]): min(scores.values(), default=0) - FALLBACK_PENALTY
        for byte in range(256)
    }
    pieces |= {
        piece.replace(WORD_START, " ").encode(): score
        for piece, score in scores.items()
    }
    text = f" {word}".encode()
    best = [(0.0, 0)]
    max_piece_length = max(map(len, pieces))
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in reversed(range(max(0, end - max_piece_length), end))
            if text[start:end] in pieces
        ]
        candidates = [
            (best[start][0] + pieces[text[start:end]], best[start][1] + 1)
            for start in starts
        ]
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        max_size=25,
    ),
    st.lists(st.text("abéz", max_size=12), min_size=12, max_size=40),
)
def test_trie_counts_match_viterbi_per_word(scores, words):
    counts = count_pieces_per_word(
        pa.array(words, pa.string()).cast(pa.binary()), build_piece_automaton(scores)
    )
    assert counts.tolist() == [viterbi_count(word, scores) for word in words]


def test_count_tokens_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 300)]
    documents = with_conflicting_columns(make_documents(spark, texts), "n_tokens")
    counts_df = count_tokens(documents.union(documents), TOKEN_SCORES)
    expected = [
        (
            doc_id,
            len(split_words(text)),
            sum(viterbi_count(word, TOKEN_SCORES) for word in split_words(text)),
            "extra",
        )
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "n_pre_tokens", "n_tokens", "`odd.name`"),
        expected * 2,
    )
    assert count_tokens(documents.limit(0), TOKEN_SCORES).isEmpty()


def test_sample_counts_match_reference_unigram_and_approximate_bpe(spark):
    model_file = tokenizer_file("piece_bpe_32k.model")
    fallback = [(f"<0x{byte:02X}>", -99.0) for byte in range(256)]
    unigram = Unigram(
        [("<unk>", -99.0), *read_piece_scores(model_file).items(), *fallback], 0, True
    )
    words_by_doc = {
        row["doc_id"]: split_words(row["text"])
        for row in read_table_rows(sample_dir("sf0.001"), "documents")
    }
    expected = [
        (doc_id, len(words), sum(len(unigram.tokenize(WORD_START + w)) for w in words))
        for doc_id, words in words_by_doc.items()
    ]
    assert_rows_equal(unigram_token_counts(spark, sample_dir("sf0.001")), expected)

    bpe = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    assert (
        0.9
        < sum(row[2] for row in expected)
        / sum(len(bpe.encode(" ".join(words))) for words in words_by_doc.values())
        < 1.05
    )


def test_chunk_slices_cover_all_texts_with_bounded_size():
    texts = pa.array(["x" * 7, None, "", "y" * 100, "z" * 3, "z" * 3, "z" * 9])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 10)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(sum(len(text or "") for text in chunk[:-1]) < 10 for chunk in chunks)
