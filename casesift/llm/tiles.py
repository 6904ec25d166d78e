"""Similarity self-join within tiles, which are groups of documents small enough for one task.

Pairs are pruned with a count-vector bound, then verified on their shingle sets. Candidate pairs are stored as one
bitmap per document in a tile instead of as rows, and only documents with a candidate are joined to their text.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casesift.execution import materialize, get_parallelism
from casesift.llm.arrays import iter_chunk_slices
from casesift.llm.count_tree import meets_threshold, find_candidate_pairs
from casesift.llm.selection import distinct_by_id, filter_by_ids
from casesift.llm.set_profiles import count_vector
from casesift.llm.shingles import build_shingle_sets
from casesift.tasks import ship_module_to_executors

TILE_COLUMNS = ["leader", "tile_row", "tile_column"]
CANDIDATE_SCHEMA = "leader long, tile_row long, tile_column long, doc_id long, label long, partners binary"


def find_spanning_edges(
    points_df: DataFrame, texts_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return edges (`a`, `b`), at most one per point, that connect the same labels as all similar pairs within tiles.

    `points_df` has the `TILE_COLUMNS`, `doc_id`, `counts` and a `label` shared by documents known to be connected.
    """

    def merge_components(tile: pa.Table) -> pa.Table:
        sets = _TileSets(tile, width)
        initial_labels = tile["label"].to_numpy()
        labels = initial_labels.copy()
        for row, candidates in sets.partners():
            # Among near-duplicates, the first few candidates connect a document to the rest, which are then skipped.
            batch_size = 4
            while len(candidates := candidates[labels[candidates] != labels[row]]):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
                matches = batch[
                    meets_threshold(
                        sets.overlaps(row, batch),
                        sets.sizes[row],
                        sets.sizes[batch],
                        threshold,
                    )
                ]
                if len(matches):
                    labels_to_merge = np.append(labels[matches], labels[row])
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return pa.table(
            {
                "a": labels[labels != initial_labels],
                "b": initial_labels[labels != initial_labels],
            }
        )

    return (
        _find_candidates(points_df, texts_df, threshold)
        .groupBy(TILE_COLUMNS)
        .applyInArrow(merge_components, "a long, b long")
    )


def find_similar_pairs(
    points_df: DataFrame, texts_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return every pair `a` < `b` that meets the threshold, with its `similarity`, once per tile containing both."""

    def verify_pairs(tile: pa.Table) -> pa.Table:
        sets = _TileSets(tile, width)
        ids = tile["doc_id"].to_numpy()
        pair_tables = []
        for row, candidates in sets.partners():
            overlap = sets.overlaps(row, candidates)
            size = sets.sizes[row]
            other_sizes = sets.sizes[candidates]
            pair_ids = {
                "a": np.minimum(ids[row], ids[candidates]),
                "b": np.maximum(ids[row], ids[candidates]),
            }
            pairs = pa.table(
                {**pair_ids, "similarity": overlap / (size + other_sizes - overlap)}
            )
            pair_tables.append(
                pairs.filter(meets_threshold(overlap, size, other_sizes, threshold))
            )
        return pa.concat_tables(pair_tables).combine_chunks()

    return (
        _find_candidates(points_df, texts_df, threshold)
        .groupBy(TILE_COLUMNS)
        .applyInArrow(verify_pairs, "a long, b long, similarity double")
    )


def _find_candidates(
    points_df: DataFrame, texts_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the points in any candidate pair, with `text` and a `partners` bitmap over those points in id order."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        vectors = list(map(count_vector, tile["counts"].to_pylist()))
        adjacency = find_candidate_pairs(vectors, tile["label"].to_numpy(), threshold)
        rows = np.flatnonzero(adjacency.any(axis=1))
        rows = rows[np.argsort(ids[rows])]
        adjacency, first_indices = (
            adjacency[rows[:, None], rows],
            np.unique(ids[rows], return_index=True)[1],
        )
        if len(first_indices) < len(rows):
            adjacency = np.logical_or.reduceat(
                np.logical_or.reduceat(adjacency, first_indices, axis=0),
                first_indices,
                axis=1,
            )
        bitmaps = pa.array(
            [bits.tobytes() for bits in np.packbits(adjacency, axis=1)], pa.binary()
        )
        return (
            tile.drop_columns("counts")
            .take(rows[first_indices])
            .append_column("partners", bitmaps)
        )

    # Use a fixed partition count because the rows are small but expensive to process.
    partitioned_df = points_df.select(
        *TILE_COLUMNS, "doc_id", "label", "counts"
    ).repartition(get_parallelism(points_df.sparkSession), *TILE_COLUMNS)
    candidates_df = materialize(
        partitioned_df.groupBy(TILE_COLUMNS).applyInArrow(prune_tile, CANDIDATE_SCHEMA)
    )
    return candidates_df.join(
        distinct_by_id(filter_by_ids(texts_df, candidates_df), "text"), "doc_id"
    )


class _TileSets:
    """The shingle sets of a tile's candidates, dictionary-encoded so that a membership test is one array lookup."""

    def __init__(self, tile: pa.Table, width: int):
        texts = tile["text"].combine_chunks()
        sets = [
            keys
            for chunk in iter_chunk_slices(texts)
            for keys in build_shingle_sets(texts[chunk], width).each()
        ]
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self.sizes = np.array([len(keys) for keys in sets])
        self._sets = np.split(encoded.indices.to_numpy(), np.cumsum(self.sizes[:-1]))
        self._is_member = np.zeros(len(encoded.dictionary), bool)
        self._bits = tile["partners"].to_pylist()
        self._bit_of_row = np.unique(tile["doc_id"].to_numpy(), return_inverse=True)[1]

    def partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index with its candidates among the preceding rows, skipping rows that have none."""
        for row, bitmap in enumerate(self._bits):
            earlier_rows = np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmap, np.uint8))[self._bit_of_row[:row]]
            )
            if len(earlier_rows):
                yield row, earlier_rows

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the number of shingles that `row` shares with each of `other_rows`."""
        self._is_member[self._sets[row]] = True
        is_shared = self._is_member[
            np.concatenate([self._sets[other] for other in other_rows])
        ]
        self._is_member[self._sets[row]] = False
        return np.add.reduceat(
            is_shared,
            np.cumsum(self.sizes[other_rows]) - self.sizes[other_rows],
            dtype=np.int64,
        )


ship_module_to_executors(__name__)
