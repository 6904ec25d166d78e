"""Token counting under a unigram model, without re-tokenizing repeated words.

The distinct pre-tokens in a chunk of documents are inserted into a byte trie. The best segmentation score of a prefix
does not depend on what follows, so the Viterbi forward pass runs once per trie node, and each pre-token's terminal
node holds its token count. Document totals are sums of these counts, so no shuffle is needed.
"""

import math
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casesift.llm.arrays import byte_lengths, map_texts, lengths_to_offsets, split_words
from casesift.tasks import ship_module_to_executors

WORD_START = "▁"
# Score penalty for byte fallback, relative to the rarest piece.
FALLBACK_PENALTY = 10.0
NO_PIECE, ROOT = 0, 1
# Vectorization is not worth the overhead for trie levels with at most this many active words.
FEW_BRANCHES = 8


class PieceAutomaton(NamedTuple):
    """A vocabulary automaton: `step[state, byte]` is the next state; `score[state]` is finite for complete pieces."""

    step: np.ndarray
    score: np.ndarray


def count_tokens(documents_df: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """Add `n_pre_tokens` and `n_tokens`, the number of pieces in the most likely segmentation of the full `text`.

    `scores` maps pieces to log probabilities. A pre-token is `WORD_START` plus a run of characters other than ASCII
    whitespace. Each byte not covered by a piece counts as one token, and ties go to the segmentation with the
    shortest last piece. Null and blank texts have no tokens. Rows are counted independently, including duplicates.
    Existing `n_pre_tokens` and `n_tokens` columns are overwritten and all others are preserved.
    """
    automaton_bc = documents_df.sparkSession.sparkContext.broadcast(
        tuple(build_piece_automaton(scores))
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        token_offsets = lengths_to_offsets(
            count_pieces_per_word(
                words.vocabulary, PieceAutomaton(*automaton_bc.value)
            )[words.codes]
        )
        columns = [np.diff(words.offsets), np.diff(token_offsets[words.offsets])]
        return pa.StructArray.from_arrays(columns, ["n_pre_tokens", "n_tokens"])

    counts = map_texts(
        col("text"), count_batch_tokens, "n_pre_tokens long, n_tokens long"
    )
    return documents_df.withColumns(
        {name: counts[name] for name in ("n_pre_tokens", "n_tokens")}
    )


def read_piece_scores(model_file: Path) -> dict[str, float]:
    """Read the log probabilities of the non-special pieces in a SentencePiece model.

    A BPE model stores merge ranks instead, which are converted to probabilities using Zipf's law. The resulting
    counts are those of a unigram model over the same vocabulary, so they only approximate the BPE counts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in piece_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def build_piece_automaton(scores: Mapping[str, float]) -> PieceAutomaton:
    """Compile a vocabulary into an automaton. `WORD_START` is encoded as a space, which no word contains."""
    fallback_score = min(scores.values(), default=0.0) - FALLBACK_PENALTY
    piece_scores = {bytes([byte]): fallback_score for byte in range(256)}
    piece_scores |= {
        piece.replace(WORD_START, " ").encode(): score
        for piece, score in scores.items()
        if piece
    }
    states = {b"": ROOT}
    for piece in piece_scores:
        for end in range(1, len(piece) + 1):
            states.setdefault(piece[:end], len(states) + 1)

    transitions = np.full(
        (len(states) + 1, 256), NO_PIECE, np.min_scalar_type(len(states))
    )
    score = np.full(len(states) + 1, -np.inf)
    for prefix, state in states.items():
        if prefix:
            transitions[states[prefix[:-1]], prefix[-1]] = state
            score[state] = piece_scores.get(prefix, -np.inf)
    return PieceAutomaton(transitions, score)


def count_pieces_per_word(
    words: pa.BinaryArray, automaton: PieceAutomaton
) -> np.ndarray:
    """Return the number of pieces in each word, building and scoring the trie one level at a time.

    Each node in the current level has one row in `state`, `score` and `count`. Column `j` tracks the piece that
    started `j` bytes before the node: its automaton state, and the best segmentation preceding it.
    """
    offsets = lengths_to_offsets(byte_lengths(words) + 1)
    data = np.frombuffer(b" " + b" ".join(words.to_pylist()), np.uint8)
    piece_counts = np.zeros(len(words), np.int64)

    active_words = np.arange(len(words))
    position = offsets[:-1]
    node = np.zeros(len(words), np.int64)
    state = np.full((1, 1), ROOT)
    score = np.zeros((1, 1))
    count = np.zeros((1, 1), np.int32)
    while len(active_words) > FEW_BRANCHES:
        edges, node = np.unique(node << 8 | data[position], return_inverse=True)
        parent, byte = edges >> 8, edges & 255
        state = automaton.step[state[parent], byte[:, None]]
        score = score[parent]
        count = count[parent]

        forward_scores = score + automaton.score[state]
        best = np.arange(len(edges)), forward_scores.argmax(axis=1)
        has_live_state = state.any(axis=0)
        state = np.column_stack(
            [np.full(len(edges), ROOT, state.dtype), state[:, has_live_state]]
        )
        score = np.column_stack([forward_scores[best], score[:, has_live_state]])
        count = np.column_stack([count[best] + 1, count[:, has_live_state]])

        position = position + 1
        at_end = position == offsets[active_words + 1]
        piece_counts[active_words[at_end]] = count[node[at_end], 0]
        active_words = active_words[~at_end]
        position = position[~at_end]
        node = node[~at_end]

    for word_index, start, row in zip(active_words, position, node):
        hypotheses = list(
            zip(state[row].tolist(), score[row].tolist(), count[row].tolist())
        )
        piece_counts[word_index] = _follow_branch(
            data[start : offsets[word_index + 1]].tobytes(), hypotheses, automaton
        )
    return piece_counts


def _follow_branch(
    suffix: bytes, hypotheses: list[tuple[int, float, int]], automaton: PieceAutomaton
) -> int:
    """Extend a node's (state, score, count) hypotheses over one word's suffix and return the final piece count."""
    transitions = memoryview(automaton.step)
    state_scores = memoryview(automaton.score)
    for byte in suffix:
        hypotheses = [
            (next_state, score, count)
            for state, score, count in hypotheses
            if (next_state := transitions[state, byte])
        ]
        state, score, count = max(
            hypotheses,
            key=lambda hypothesis: hypothesis[1] + state_scores[hypothesis[0]],
        )
        hypotheses.insert(0, (ROOT, score + state_scores[state], count + 1))
    return hypotheses[0][2]


ship_module_to_executors(__name__)
