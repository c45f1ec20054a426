"""Exact top-k search by inner product over a forest of M-trees.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cause no skew.
Queries are partitioned into blocks. Each (block, shard) pair is processed by one task, which builds
and searches the shard's tree; a final shuffle merges the per-shard results into the global top k.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.llm.mtree import NO_SCORE, MTree, Search
from fleetwake.workspace import written

_QUERY_BATCH_SIZE = 2048
# Below this squared norm, the inner product of any two vectors fits in a long.
_MAX_SQUARED_NORM = 9.2e18


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` of floor(``scale`` * x) for each ``embedding``.

    Rows with a null id are dropped, as are vectors that are null, contain a null or non-finite
    component, or have a norm large enough to overflow a score. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        embeddings.filter(
            F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.transform(scaled, lambda x: F.floor(x))).alias("vector"))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    page_size: int = 128,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both inputs must match the output of :func:`quantise`, which removes nulls and duplicates. A
    query never matches the vector with its own id, and gets fewer than ``k`` rows if there are not
    enough others. Ties go to the smaller ``vec_id``. Shorter vectors are zero-padded. If either
    input is empty, no rows are returned. Other columns are ignored.

    A task holds about ``shard_rows`` vectors and ``block_rows`` queries. Each input is shuffled
    once per block or shard of the other, so set both sizes as high as memory allows.
    """
    if k < 1 or page_size < 2:
        raise ValueError(
            "k must be at least 1, and a page must hold at least 2 entries"
        )
    queries, vectors = (
        written(df.select("vec_id", "vector")) for df in (queries, vectors)
    )
    n_partitions = {
        "block": queries.count() // block_rows + 1,
        "shard": vectors.count() // shard_rows + 1,
    }

    def partition_and_replicate(df: DataFrame, partition_col: str, replica_col: str):
        partition_id = F.pmod(
            F.xxhash64("vec_id"), F.lit(n_partitions[partition_col])
        ).cast("int")
        replica_id = F.explode(
            F.sequence(F.lit(0), F.lit(n_partitions[replica_col] - 1))
        )
        return df.select(
            "*", partition_id.alias(partition_col), replica_id.alias(replica_col)
        ).groupBy(*n_partitions)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, page_size)

    candidates = (
        partition_and_replicate(queries, "block", "shard")
        .cogroup(partition_and_replicate(vectors, "shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, page_size: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if block.num_rows and shard.num_rows:
        all_vectors = pa.concat_arrays(
            [*block["vector"].chunks, *shard["vector"].chunks]
        )
        queries, vectors = np.split(_to_matrix(all_vectors), [block.num_rows])
        tree = MTree(shard["vec_id"].to_numpy(), vectors, page_size)
        for start in range(0, block.num_rows, _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_ids = block["vec_id"][batch].to_numpy()
            top_k = Search(tree, query_ids, queries[batch], k).run()
            hit_idx = np.nonzero(top_k.scores != NO_SCORE)
            results.append(
                np.stack(
                    [query_ids[hit_idx[0]], top_k.ids[hit_idx], top_k.scores[hit_idx]]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
