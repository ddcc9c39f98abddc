"""Exact search for the vectors with the largest inner products.

Each component of a vector is a term, and its value the term's weight.  Similar
candidates are put into blocks of 128, and a block keeps every term's largest
and smallest weight.  Summed over a query's terms they bound the score of all
its members.  A query visits blocks by falling bound, scores a block's members
from their stored components, and stops once the next bound lies below its
k-th best score.

Queries meet all candidates in groups of fixed size, whatever the table's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certlake.sources.tables import read_table

CANDIDATES = 16_384
QUERIES = 1_024
BLOCK = 128
PIVOTS = 64

SCHEMA = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = vectors.flatten().to_numpy()
    return out


def _similar_first(vectors: np.ndarray) -> np.ndarray:
    """An order in which vectors with the same nearest pivot are neighbours."""
    pivots = vectors[:: max(1, len(vectors) // PIVOTS)][:PIVOTS]
    for _ in range(3):
        near = np.argmax(vectors @ pivots.T - np.square(pivots).sum(axis=1) / 2, axis=1)
        counts = np.bincount(near, minlength=len(pivots))
        sums = np.zeros_like(pivots)
        np.add.at(sums, near, vectors)
        pivots = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], pivots)
    return np.argsort(near, kind="stable")


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, candidate number and score of each query's best ``k``.

    Equal scores go to the smaller id.  A query doesn't find its own id.
    """
    n = len(ids)
    largest = float(np.abs(queries).sum(axis=1).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    exact = np.int64 if largest * (n + 1) < 1 << 53 else object  # Python integers have no limit
    if exact is object:
        queries, vectors = (np.vectorize(int, otypes=[object])(x) for x in (queries, vectors))
    by_id = np.argsort(ids, kind="stable")[::-1]
    place = np.empty(n, np.int64)
    place[by_id] = np.arange(n)  # larger for a smaller id
    order = _similar_first(vectors.astype(np.float64))
    blocks = [order[i : i + BLOCK] for i in range(0, n, BLOCK)]
    high, low = (np.array([f(vectors[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = positive @ high.T + negative @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    # A score and the candidate's place make one number that sorts as wanted.
    nothing = -(1 << 62) if exact is np.int64 else -(1 << 200)
    best = np.full((len(queries), k), nothing, dtype=exact)
    going = np.arange(len(queries))
    for turn in range(len(blocks)):
        block = visits[going, turn]
        going = going[(bounds[going, block] + 1) * n > best[going].min(axis=1)]
        if not len(going):
            break
        block = visits[going, turn]
        for number in np.unique(block).tolist():
            rows, members = going[block == number], blocks[number]
            keys = (queries[rows] @ vectors[members].T).astype(exact) * n + place[members].astype(exact)
            keys[query_ids[rows][:, None] == ids[members]] = nothing
            found = np.concatenate([best[rows], keys], axis=1)
            best[rows] = np.partition(found, found.shape[1] - k, axis=1)[:, -k:] if exact is np.int64 else np.sort(found, axis=1)[:, -k:]
    row, column = np.nonzero(best != nothing)
    keys = best[row, column]
    return row, by_id[(keys % n).astype(np.int64)], (keys // n).astype(np.int64)


def top_products(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` best other rows for each query among ``vectors`` (vec_id, vector).

    ``vector`` holds whole numbers as doubles.  Rows whose vector or vec_id is
    null, or that hold a null or non-finite component, take no part, and
    copies of a row count once.  Returns query_id, rank from 1, vec_id, score.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where(F.col("vec_id").isNotNull() & usable).distinct()
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("queries"), F.max(F.size("vector")).alias("width")).first()
    parts, turns, width = -(-size.n // CANDIDATES), -(-size.queries // QUERIES), size.width or 0

    def dealt(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        others = F.sequence(F.lit(0).cast("long"), F.lit(max(m, 1) - 1).cast("long"))
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1)))).withColumn(other, F.explode(others))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        query_ids, ids = queries["vec_id"].to_numpy(), candidates["vec_id"].to_numpy()
        row, found, score = search_blocks(_matrix(queries["vector"], width), query_ids, _matrix(candidates["vector"], width), ids, k)
        return pa.table({"query_id": query_ids[row], "vec_id": ids[found], "score": score})

    queries = dealt(rows.where(is_query), "turn", turns, "part", parts).groupBy("part", "turn")
    candidates = dealt(rows, "part", parts, "turn", turns).groupBy("part", "turn")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = queries.cogroup(candidates).applyInArrow(search, SCHEMA).withColumn("rank", rank)
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all of them."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = read_table(spark, source_dir, "embeddings").where(finite)
    return top_products(rows.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 20 == 0)
