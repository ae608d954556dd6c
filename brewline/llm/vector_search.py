"""Exact nearest vectors by inner product, with a vector-approximation file.

Vectors are whole numbers. The file keeps only the leading bits of each component, the cell that it lies in.
A scan over the cells bounds every score from above; exact vectors are then read in the order of these
bounds, until the k-th best score found beats every bound that is left. Rows and queries meet in blocks of
limited size, each a task of its own, and the best k of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, queries in a block, bits kept of a component, and exact vectors read at a time.
ROWS, QUERIES, CELL_BITS, READ = 4096, 4096, 6, 64
#: Scaled components from this size on could exceed 64 bits in a score. Their vectors are scored with numbers of any length.
WIDE = 2.0**28


def scaled(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``size`` and the components ``floor(scale * x)`` as bytes of doubles, of vectors that take part."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, x in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = x.values.to_numpy(zero_copy_only=False).astype(float) if x.is_valid else np.zeros(0)
                with np.errstate(invalid="ignore", over="ignore"):
                    whole = np.floor(scale * values)
                if key is not None and len(whole) and np.isfinite(whole).all():
                    rows.append((key, len(whole), whole.tobytes()))
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.binary()), strict=True)], ["id", "size", "vector"])

    return vectors.select(F.col(id_col).cast("long"), F.col(vector_col)).mapInArrow(run, "id long, size int, vector binary")


def search_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id, and ids and scores of its best k rows (ties to the smaller id), itself excluded."""
    exact = float(np.abs(rows).max()) * float(np.abs(queries).max()) * rows.shape[1] < 2**53
    low = rows.min(axis=0)
    bits = max(0, int((rows.max(axis=0) - low).max()).bit_length() - CELL_BITS)
    cells = (rows - low) >> bits
    corner, width = (cells << bits) + low, (1 << bits) - 1
    kind = float if exact else np.int64  # whole numbers below 2^53 are exact in either
    most = (queries.astype(kind) @ corner.T.astype(kind)).astype(np.int64) + width * np.maximum(queries, 0).sum(axis=1)[:, None]
    for query_id, query, bound in zip(query_ids, queries, most, strict=True):
        order = np.argsort(-bound, kind="stable")
        order = order[ids[order] != query_id]
        best, scores, at = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while at < len(order) and (len(best) < k or bound[order[at]] >= scores[-1]):
            some = order[at: at + READ]
            best, scores = np.append(best, ids[some]), np.append(scores, rows[some] @ query)
            first = np.lexsort((best, -scores))[:k]
            best, scores, at = best[first], scores[first], at + READ
        yield int(query_id), best, scores


def search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """As ``search_block``, for components of any size. Scores beyond 64 bits become the nearest 64-bit number."""
    wide, wide_queries = (np.abs(m).max(axis=1) >= WIDE for m in (rows, queries))
    exact = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    large = exact(rows[wide])
    if (~wide).any() and (~wide_queries).any():
        found = search_block(ids[~wide], rows[~wide].astype(np.int64), query_ids[~wide_queries], queries[~wide_queries].astype(np.int64), k)
    else:
        found = ((int(q), np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in query_ids[~wide_queries])

    def ranked(query_id: int, pairs: list[tuple[int, int]]) -> tuple[int, np.ndarray, np.ndarray]:
        best = sorted((-score, i) for i, score in pairs if i != query_id)[:k]
        return query_id, np.array([i for _, i in best], np.int64), np.array([max(-(2**63), min(2**63 - 1, -s)) for s, _ in best], np.int64)

    for (query_id, best, scores), query in zip(found, queries[~wide_queries], strict=True):
        if len(large):
            more = zip(ids[wide].tolist(), large @ exact(query[None])[0], strict=True)
            yield ranked(query_id, [*zip(best.tolist(), scores.tolist(), strict=True), *more])
        else:
            yield query_id, best, scores
    if wide_queries.any():
        every = exact(rows)
        for query_id, query in zip(query_ids[wide_queries].tolist(), exact(queries[wide_queries]), strict=True):
            yield ranked(query_id, list(zip(ids.tolist(), every @ query, strict=True)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, id and ``score`` of the k best rows of ``vectors`` for each query.

    A query skips the row with its own id. Only vectors of one size are compared. Vectors that are null or
    empty, or hold a null or non-finite component, take no part; nor do rows without an id. Fewer than k other
    rows are all returned. Rows that share an id are each a result. Scores are exact up to 64 bits.
    """
    rows, asked = scaled(vectors, scale, id_col, vector_col), scaled(queries, scale, id_col, vector_col)
    blocks, query_blocks = -(-vectors.count() // ROWS) or 1, -(-queries.count() // QUERIES) or 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = rows.withColumn("block", own(blocks)).withColumn("query_block", spread(query_blocks))
    right = asked.withColumn("for_queries", own(query_blocks)).withColumn("for_block", spread(blocks)).withColumnRenamed("size", "for_size")

    def run(held: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if held.num_rows and wanted.num_rows:
            matrix = lambda t: np.frombuffer(b"".join(t.column("vector").to_pylist())).reshape(t.num_rows, -1)
            found = list(search(held.column("id").to_numpy(), matrix(held), wanted.column("id").to_numpy(), matrix(wanted), k))
        ids, best, scores = zip(*found, strict=True) if found else ([], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
        return pa.table({"query_id": np.repeat(np.array(ids, np.int64), [len(b) for b in best] if found else []), "id": np.concatenate(best), "score": np.concatenate(scores)})

    found = left.groupBy("block", "query_block", "size").cogroup(right.groupBy("for_block", "for_queries", "for_size")).applyInArrow(run, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
