"""Weighted source mixing that maintains the target proportions throughout the training stream.

Each source's documents are reshuffled every epoch, and their words are split into fixed-size blocks. The stream is a
sequence of slots holding one block each. Slot `i` maps to the point `i / phi mod 1`, where phi is the golden ratio,
and takes the next block of the source whose cumulative weight interval contains that point. This low-discrepancy
sequence covers the unit interval more evenly than random sampling, so each source stays within a few blocks of its
target share.

Sources stay in a DataFrame and are never collected to the driver, so they can be high-cardinality, such as the hosts
of a web crawl.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    rint,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from casesift.execution import create_literal_df, materialize, get_parallelism
from casesift.llm.selection import broadcast_if_small
from casesift.operators.ranking import with_running_totals, with_rank

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
# Each source's grid points are distributed in runs of this size, so that no single task explodes a large source.
LINES_PER_RUN = 1 << 16

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A training stream mixed from weighted sources.

    `documents` has `doc_id`, `source`, `size`, and the `source_size` and `target` of that source. Each row of `spans`
    places `length` words of a document, beginning at word `start` and read in `epoch`, at `offset` within a `slot`.
    """

    documents: DataFrame
    spans: DataFrame
    has_size: Column
    seed: int

    def usage(self) -> DataFrame:
        """Return `documents` with each one's word count `taken`, including repeats, and its `first_slot`."""
        totals = self.spans.groupBy(_document_key()).agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = self.documents.select("*", _document_key()).join(
            totals, "identity", "left"
        )
        return joined.drop("identity").fillna(0, ["taken"])

    def resample(self, df: DataFrame) -> DataFrame:
        """Return each non-empty input row, unchanged, once per epoch in which the stream reads at least half of it.

        Each row can compute its own sort key within its source, so only the last key read from each source is
        needed. The rows are shuffled only if there are too many sources to broadcast.
        """
        reads = self.spans.groupBy(_document_key(), "epoch").agg(
            F.sum("length").alias("read")
        )
        qualifying = reads.join(
            self.documents.select("*", _document_key()), "identity"
        ).filter("2 * read >= size")
        cutoffs = qualifying.groupBy("source").agg(
            F.max(_shuffle_sort_key(col("epoch"), self.seed)).alias("end")
        )

        wrapped = df.filter(self.has_size).select(
            "doc_id", "source", struct("*").alias("row")
        )
        with_cutoffs = _join_sources(wrapped, materialize(cutoffs))
        last_epoch = col("end.epoch")
        num_copies = last_epoch + (
            _shuffle_sort_key(last_epoch, self.seed) <= col("end")
        ).cast("int")
        return with_cutoffs.select(
            "row", explode(array_repeat(lit(0), num_copies))
        ).select("row.*")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Build a mixture of `share` times the total document size, meeting each source's target to the nearest word.

    `weights` is either a mapping from source to weight, with missing sources weighted 0, or a sequence cycled over
    the sources in code point order, nulls last. No document is read more than `max_epochs` times. `size` defaults to
    the word count of `text`.

    A null source is treated as a regular source. Null and blank texts have size 0 and are never sampled. Rows with
    the same `doc_id` and `source`, compared null-safely, form one document with their sizes summed. Other columns are
    ignored. Empty input yields an empty mixture. The result is deterministic for the same rows and seed, regardless
    of row order or partitioning.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not len(weight_values) or not all(
        0 <= weight < math.inf for weight in weight_values
    ):
        raise ValueError(
            "expected at least one weight, and none that is negative or not finite"
        )
    has_size = col("text").rlike(WORD_PATTERN) if size is None else size > 0
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    row_sizes = documents.select(
        "doc_id", "source", greatest(size, lit(0)).cast("long").alias("size")
    )
    doc_sizes = materialize(
        row_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )

    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    ranked_sources = with_rank(sources, [asc_nulls_last("source")], "stream")
    targets = add_capped_targets(
        _add_weights(ranked_sources, weights), share, max_epochs
    )
    quotas = materialize(targets.withColumn("quota", rint("target").cast("long")))
    docs_with_quotas = _join_sources(doc_sizes, quotas)

    slots = build_schedule(
        quotas.selectExpr(
            "stream", f"(quota + {block_size - 1}) div {block_size} AS blocks"
        )
    )
    spans = _split_into_blocks(docs_with_quotas, block_size, seed).join(
        slots.hint("merge"), ["stream", "block"]
    )
    return Mixture(
        docs_with_quotas.select("doc_id", "source", "size", "source_size", "target"),
        spans.select("slot", "offset", "source", "doc_id", "epoch", "start", "length"),
        has_size,
        seed,
    )


def add_capped_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add a `target` size to each source, given a unique `stream`, a `source_size` and a `weight`.

    A budget of `share` times the total size is allocated by weight. Each target is capped at `max_epochs` times its
    source size, and the excess is redistributed by weight until none exceeds its cap. The uncapped sources are those
    with the highest size-to-weight ratio, so each source is evaluated as the last uncapped one, and the candidate
    with the largest remaining budget per unit of weight is chosen.
    """
    size = col("source_size")
    weight = col("weight")
    order = [try_divide(size, weight).desc_nulls_first(), "stream"]
    running_totals = with_running_totals(
        sources, order, {"open_size": size, "open_weight": weight}
    )
    remaining = (
        col("open_size_total") * float(share)
        - (col("open_size_total") - col("open_size")) * max_epochs
    )
    candidates = running_totals.filter(weight > 0).select(
        remaining.alias("left"), "open_weight"
    )
    budget, uncapped_weight = candidates.orderBy(
        desc(col("left") / col("open_weight")), "left"
    ).first() or (0.0, 1.0)
    return sources.withColumn(
        "target", least(size * max_epochs, weight * budget / uncapped_weight)
    )


def build_schedule(streams: DataFrame, lines_per_run: int = LINES_PER_RUN) -> DataFrame:
    """Assign a `stream` and its zero-based `block` to each `slot`, given the number of `blocks` per `stream`.

    Slots map onto an integer grid with one point per slot, and the cumulative weights assign each point to a stream.
    The mapping is a permutation, so each stream gets exactly as many slots as it has blocks.
    """
    spark = streams.sparkSession
    num_slots = streams.agg(F.sum("blocks")).first()[0] or 0
    point = (
        col("slot").cast("decimal(20)") * _golden_stride(num_slots) % max(num_slots, 1)
    )
    slot_points = (
        spark.range(num_slots).toDF("slot").withColumn("point", point.cast("long"))
    )

    intervals = with_running_totals(
        streams.filter("blocks > 0"), ["stream"], {"end": col("blocks")}
    )
    end, run_start = col("end"), col("first")
    runs = intervals.withColumn(
        "first", explode(sequence(end - col("blocks"), end - 1, lit(lines_per_run)))
    )
    grid_point = explode(sequence(run_start, least(run_start + lines_per_run, end) - 1))
    stream_points = runs.repartition(get_parallelism(spark), "first").select(
        "stream", grid_point.alias("point")
    )

    assignments = materialize(
        slot_points.join(stream_points.hint("merge"), "point").select("slot", "stream")
    )
    ranked = with_running_totals(assignments, ["slot"], {"rank": lit(1)}, by=["stream"])
    return ranked.select("slot", "stream", (col("rank") - 1).alias("block"))


def _golden_stride(num_slots: int) -> int:
    """Return a stride near `num_slots / phi` that is coprime to `num_slots`, so it visits every grid point.

    For an even spread, choose the candidate with the smallest sum of squared continued fraction terms.
    """

    def continued_fraction_cost(stride: int) -> int:
        total, remainder = 0, num_slots
        while stride:
            total, remainder, stride = (
                total + (remainder // stride) ** 2,
                stride,
                remainder % stride,
            )
        return total

    ideal = round(num_slots * INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(1, ideal - 200), ideal + 200), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, num_slots) == 1),
        key=continued_fraction_cost,
    )


def _add_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's `weight`, looked up by name or by its one-based `stream` index."""
    if not isinstance(weights, Mapping):
        index = ((col("stream") - 1) % len(weights)).cast("int")
        return sources.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), index)
        )
    rows = [(name, float(weight)) for name, weight in weights.items()]
    weights_df = create_literal_df(
        sources.sparkSession, rows, "source string, weight double"
    )
    return _join_sources(sources, weights_df, "left").fillna(0.0, ["weight"])


def _join_sources(
    df: DataFrame, source_stats: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized table of per-source values, using null-safe equality on `source`."""
    renamed = source_stats.withColumnRenamed("source", "name")
    lookup = broadcast_if_small(renamed, zeroifnull(octet_length("name")) + 64)
    return df.join(lookup, col("source").eqNullSafe(col("name")), how).drop("name")


def _split_into_blocks(documents: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota, and split the documents at block boundaries."""
    epoch = explode(sequence(lit(0), expr("int((quota - 1) div source_size)"))).alias(
        "epoch"
    )
    doc_epochs = documents.filter("size > 0 AND quota > 0").select(
        "stream", "source", "doc_id", "size", "quota", epoch
    )
    shuffled = doc_epochs.withColumn(
        "draw", _shuffle_sort_key(col("epoch"), seed)["draw"]
    )
    with_offsets = with_running_totals(
        shuffled, ["epoch", "draw", "doc_id"], {"end": col("size")}, by=["stream"]
    )
    trimmed = with_offsets.withColumns(
        {"begin": col("end") - col("size"), "end": least("end", "quota")}
    )

    block = explode(
        expr(f"sequence(begin div {block_size}, (`end` - 1) div {block_size})")
    )
    block_start = col("block") * block_size
    start = greatest("begin", block_start)
    end = least("end", block_start + block_size)
    spans = trimmed.filter(col("begin") < col("end")).withColumn("block", block)
    return spans.withColumns(
        {
            "offset": start - block_start,
            "start": start - col("begin"),
            "length": end - start,
        }
    )


def _shuffle_sort_key(epoch: Column, seed: int) -> Column:
    """Return the sort key that orders a document within its source's stream."""
    return struct(
        epoch.alias("epoch"),
        xxhash64(lit(seed), epoch, "doc_id").alias("draw"),
        "doc_id",
    )


def _document_key() -> Column:
    """Return the document join key. Wrapping the fields in a struct makes the join null-safe."""
    return struct("doc_id", "source").alias("identity")
