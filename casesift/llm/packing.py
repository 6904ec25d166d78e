"""Packing tokenized documents into training sequences with little padding.

Documents are split at the sequence capacity, and the pieces are hash-partitioned into pools of a few megabytes, so
long or heavily duplicated documents do not cause skew. This is the only shuffle. Within each pool, multiway
differencing packs the pieces shorter than the capacity into evenly loaded windows. If that leaves too much padding,
some pieces are split further to fill the gaps, starting with the tails of long documents.
"""

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from casesift.execution import get_parallelism
from casesift.llm.arrays import (
    as_binary,
    as_bytes,
    byte_lengths,
    iter_chunk_slices,
    lengths_to_offsets,
    concat_ranges,
)
from casesift.llm.differencing import assign_windows
from casesift.llm.encoding import Encoder
from casesift.tasks import ship_module_to_executors

POOL_BYTES = 4 << 20
# Per-document overhead added to the text size, which bounds the number of pieces in a pool.
DOCUMENT_BYTES = 512
# Fractions of a pool's pieces to split into fillers, tried in order until the padding is low enough.
FILLER_SHARES = (0, 1 / 8, 1 / 4, 1 / 2, 1)
# Relative offsets at which a piece is split into fillers. Differencing needs small items of many sizes.
FILLER_CUTS = (0, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 1)
TOKEN_ID_DTYPE = np.dtype("<u4")

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: Path,
    *,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token `ids`, `sequence_id` and `offset`.

    A document is encoded as the tokens of its full `text` followed by `end_id`, `doc_tokens` in total. A piece holds
    `length` tokens beginning at `start`, as little-endian unsigned 32-bit integers. The pieces of a sequence are
    contiguous from offset 0, and sequence ids are unique but not consecutive. `max_padding` is the fraction of
    padding tolerated without further splitting; at 1, a document that fits in a sequence is never split.

    A null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and rows with a null
    id. Ties are broken by id and content, so reruns are deterministic. Other columns are ignored. Empty input yields
    an empty result.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = Encoder(documents.sparkSession, tokenizer_file)
    id_dtype = np.promote_types(encoder.id_type, np.min_scalar_type(end_id))
    texts = documents.select(col("doc_id").cast("long"), "text")
    total_bytes = texts.agg(
        F.sum(zeroifnull(octet_length("text")).cast("long") + DOCUMENT_BYTES)
    ).first()[0]

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids.astype(id_dtype, copy=False), offsets[1:], end_id)
            doc_keys = pa.record_batch(
                {"doc_id": chunk["doc_id"], "copy": _number_duplicates(chunk, seen)}
            )
            yield _split_at_capacity(doc_keys, ids, np.diff(offsets) + 1, capacity)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, id_dtype, capacity, max_padding)

    pieces = texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, copy long, start long, doc_tokens long, ids binary",
    )
    pool_id = pmod(
        xxhash64("doc_id", "copy", "start", "ids"),
        lit(math.ceil((total_bytes or 1) / pool_bytes)),
    )
    pooled = pieces.withColumn("pool", pool_id.cast("int")).drop("copy")
    # Pools are few and equally sized, so round-robin assignment balances tasks far better than hash partitioning.
    repartitioned = pooled.repartitionById(
        get_parallelism(documents.sparkSession), "pool"
    )
    return repartitioned.groupBy("pool").applyInArrow(pack, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids`, unpadded `length`, and the `doc_ids` and `offsets` of its pieces.

    A sequence is padded to the capacity unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    pad_length = (
        when(bit_count("length") == 1, 0)
        .otherwise(capacity - col("length"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    ids = concat(
        aggregate(
            "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        ),
        padding,
    )
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), "length", doc_ids, offsets)


def _number_duplicates(batch: pa.RecordBatch, seen: Counter) -> np.ndarray:
    """Return 0 for a row's first occurrence in this partition, and a unique id for each later duplicate.

    Duplicates are interchangeable, so a retried task produces the same numbering regardless of row order.
    """
    copy_ids = np.zeros(batch.num_rows, np.int64)
    partition_id = TaskContext.get().partitionId()
    for index, key in enumerate(
        zip(
            batch["doc_id"].to_pylist(),
            map(xxhash.xxh3_64_intdigest, as_bytes(batch["text"])),
        )
    ):
        if prior_count := seen[key]:
            copy_ids[index] = partition_id << 32 | prior_count
        seen[key] += 1
    return copy_ids


def _split_at_capacity(
    batch: pa.RecordBatch, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-doc_tokens // capacity)
    doc_index = np.repeat(np.arange(len(counts)), counts)
    start = concat_ranges(np.zeros_like(counts), counts) * capacity
    length = np.minimum(doc_tokens[doc_index] - start, capacity)
    columns = [
        *batch.take(doc_index).columns,
        start,
        doc_tokens[doc_index],
        as_binary(ids, length),
    ]
    return pa.record_batch(columns, [*batch.column_names, "start", "doc_tokens", "ids"])


def _pack_pool(
    pool: pa.Table, id_dtype: np.dtype, capacity: int, max_padding: float
) -> pa.Table:
    pool = pool.sort_by(
        [
            ("doc_tokens", "descending"),
            *[(name, "ascending") for name in ("doc_id", "start", "ids")],
        ]
    )
    lengths = byte_lengths(pool["ids"].combine_chunks()) // id_dtype.itemsize
    piece_index, offset_in_piece, length, window = _place_pieces(
        lengths, capacity, max_padding
    )

    order = np.argsort(window, kind="stable")
    pool_offsets = lengths_to_offsets(length[order])[:-1]
    offset = np.empty_like(length)
    offset[order] = (
        pool_offsets - pool_offsets[np.searchsorted(window[order], window[order])]
    )
    columns = {
        "doc_id": pool["doc_id"].take(piece_index),
        "start": pool["start"].to_numpy()[piece_index] + offset_in_piece,
        "length": length,
        "ids": as_binary(
            np.frombuffer(b"".join(pool["ids"].to_pylist()), id_dtype).astype(
                TOKEN_ID_DTYPE
            ),
            length,
        ),
        "doc_tokens": pool["doc_tokens"].take(piece_index),
        "sequence_id": pool["pool"][0].as_py() << 32 | window,
        "offset": offset,
    }
    return pa.table(columns)


def _place_pieces(
    lengths: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, ...]:
    """Split pieces as needed and return each segment's piece index, offset in that piece, length and window, in order."""
    partial_indices = np.flatnonzero(lengths < capacity)
    num_full = len(lengths) - len(partial_indices)
    min_windows = lengths.sum() / capacity
    max_windows = (
        max(math.ceil(min_windows), min_windows / (1 - max_padding)) - num_full
        if max_padding < 1
        else math.inf
    )
    for share in FILLER_SHARES:
        split_points = np.ceil(np.tile(FILLER_CUTS, (len(lengths), 1)))
        split_points[partial_indices[: math.ceil(share * len(partial_indices))]] = (
            FILLER_CUTS
        )
        boundaries = (split_points * lengths[:, None]).astype(np.int64)
        piece_index, segment_index = np.nonzero(np.diff(boundaries))
        length = np.diff(boundaries)[piece_index, segment_index]
        assignments = assign_windows(
            length[length < capacity], capacity, max_windows if share < 1 else math.inf
        )
        if assignments is not None:
            break
    window = np.empty_like(length)
    window[length == capacity], window[length < capacity] = (
        np.arange(num_full),
        num_full + assignments,
    )
    return piece_index, boundaries[piece_index, segment_index], length, window


ship_module_to_executors(__name__)
