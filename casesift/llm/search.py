"""Exact top-k search by inner product, with one KD-tree for each shard of the vectors.

Vectors are hashed into shards and queries into blocks, both of bounded size. Each block first searches one shard. A
query's kth best score from that shard is then used as a lower bound in all other shards, to prune bounding boxes
early and avoid returning lower-scoring matches.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from casesift.execution import materialize, get_parallelism
from casesift.llm.kd_tree import MIN_SCORE, top_k
from casesift.operators.ranking import get_top_n_per_group
from casesift.tasks import ship_module_to_executors

MATCH_COLUMNS = ["query_id", "vec_id", "score"]
MATCH_SCHEMA = ", ".join(f"{name} long" for name in MATCH_COLUMNS)
MAX_COMPONENT = 2.0**62
# Minimum shard size when a table is split into extra shards to use all available cores.
MIN_SHARD_ROWS = 256


def quantize(embedding: Column, scale: float) -> Column:
    """Quantize each component to `floor(scale * x)`, clamped to +/-2^62. Null or non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        scaled = least(greatest(value * scale, lit(-MAX_COMPONENT)), lit(MAX_COMPONENT))
        return when(F.abs(value) < math.inf, floor(scaled))

    return transform(embedding.cast("array<double>"), quantize_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query, as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller id, and a
    query never matches its own id. Rows with a null id, vector or component are dropped. Shorter vectors are treated
    as zero-padded, and scores saturate at the bounds of a long. Rows are deduplicated; distinct vectors with the same
    id are separate candidates, but share one result list as queries. Empty input yields an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, num_shards = _assign_partitions(
        vectors, shard_rows, "shard", get_parallelism(vectors.sparkSession)
    )
    queries, num_blocks = _assign_partitions(queries, block_rows, "block", 1)
    queries = queries.withColumnsRenamed({"vec_id": "query_id", "vector": "query"})
    is_initial_shard = col("block") % num_shards == col("shard")

    def search(query_df: DataFrame, predicate: Column) -> DataFrame:
        query_df = query_df.withColumn(
            "shard", explode(sequence(lit(0), lit(num_shards - 1)))
        ).filter(predicate)
        vector_df = vectors.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        ).filter(predicate)
        cogrouped = vector_df.groupBy("shard", "block").cogroup(
            query_df.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda left, right: _search_shard(left, right, k), MATCH_SCHEMA
        )

    matches = search(queries.withColumn("floor", lit(MIN_SCORE)), is_initial_shard)
    if num_shards > 1:
        matches = materialize(matches)
        lower_bounds = matches.groupBy("query_id").agg(
            when(F.count("*") >= k, F.min("score")).alias("floor")
        )
        matches = matches.union(
            search(queries.join(lower_bounds, "query_id", "left"), ~is_initial_shard)
        )
    top_matches = get_top_n_per_group(
        matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _assign_partitions(
    df: DataFrame, rows_per_partition: int, column: str, parallelism: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with a hash partition id in `column`, and the number of partitions."""
    valid_df = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )
    valid_df = materialize(
        valid_df.select(
            col("vec_id").cast("long"), col("vector").cast("array<long>")
        ).distinct()
    )
    count = valid_df.count()
    num_parts = max(
        1,
        math.ceil(count / rows_per_partition),
        min(parallelism, count // MIN_SHARD_ROWS),
    )
    return (
        valid_df.withColumn(
            column, pmod(xxhash64("vec_id", "vector"), lit(num_parts)).cast("int")
        ),
        num_parts,
    )


def _search_shard(shard: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    if not shard.num_rows or not query_block.num_rows:
        return pa.table(dict.fromkeys(MATCH_COLUMNS, np.zeros(0, np.int64)))
    vectors = _to_matrix(shard["vector"])
    queries = _to_matrix(query_block["query"])
    num_dims = min(vectors.shape[1], queries.shape[1])
    vector_ids = shard["vec_id"].to_numpy()
    query_ids = query_block["query_id"].to_numpy()
    lower_bounds = query_block["floor"].fill_null(MIN_SCORE).to_numpy()
    matches = top_k(
        vector_ids,
        vectors[:, :num_dims],
        query_ids,
        queries[:, :num_dims],
        lower_bounds,
        k,
    )
    return pa.table(list(matches), MATCH_COLUMNS)


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


ship_module_to_executors(__name__)
