"""Exact top-k inner-product search over vectors grouped by length.

Vectors are sorted by length and packed into blocks.  A query goes through a
block in buckets of similar length.  The k-th best product so far, divided by
the query's length and the bucket's largest, is the cosine a vector of the
bucket must reach.  Where that is high, vectors whose largest-weight
coordinate cannot reach it are left out; elsewhere those too short for it
are.  All others are multiplied out, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.storage import stored

BLOCK_VECTORS = 8192
BUCKET_VECTORS = 1024
BLOCK_QUERIES = 1024
COORDINATE_COSINE = 0.7  # from here on a single coordinate rules out many vectors


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` vectors in the order they arrive: ids, values and their width."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        rows: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            width = max(map(len, rows))
            values = np.zeros((len(rows), width))
            for i, row in enumerate(rows):
                values[i, :len(row)] = row
            packed = pa.record_batch(
                [pa.array([np.array(ids, np.int64).tobytes()]), pa.array([values.tobytes()]), pa.array([width], pa.int32())],
                ["ids", "vectors", "width"],
            )
            ids.clear()
            rows.clear()
            return packed

        for batch in batches:
            for vec_id, row in zip(batch.column("vec_id").to_pylist(), batch.column("vector")):
                ids.append(vec_id)
                rows.append(row.values.to_numpy())
                if len(rows) == size:
                    yield block()
        if rows:
            yield block()

    return vectors.select("vec_id", "vector").mapInArrow(pack, "ids binary, vectors binary, width int")


def _within_reach(query: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors can have this cosine with the unit ``query``, going by its largest coordinate."""
    at = int(np.argmax(np.abs(query)))
    share = query[at]
    slack = np.sqrt(max(0.0, 1 - cosine**2) * max(0.0, 1 - share**2)) + 1e-9
    return units[:, at] * np.sign(share) >= abs(share) * cosine - slack


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """The k best (query id, vector id, product) of each query among one block of vectors.

    Equal products are ordered by the smaller vector id.  A vector with the
    query's own id is not a candidate.
    """
    lengths = np.sqrt((vectors**2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    sizes = np.sqrt((queries**2).sum(1))
    best = [(np.empty(0), np.empty(0, np.int64))] * len(queries)
    least = np.full(len(queries), -np.inf)
    for start in range(0, len(ids), BUCKET_VECTORS):
        part = slice(start, start + BUCKET_VECTORS)
        bucket, names, norms = vectors[part], ids[part], lengths[part]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosines = np.where(sizes * norms[0] > 0, least / (sizes * norms[0]), np.where(least > 0, np.inf, -np.inf))
        near = np.flatnonzero((cosines > COORDINATE_COSINE) & (cosines <= 1 + 1e-9))
        far = np.flatnonzero(cosines <= COORDINATE_COSINE)
        products: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(near):
            units = bucket / np.maximum(norms, 1e-300)[:, None]
            for q in near:
                reached = np.flatnonzero(_within_reach(queries[q] / sizes[q], units, min(1.0, cosines[q])))
                products.append((q, reached, bucket[reached] @ queries[q]))
        if len(far):
            # Positive thresholds need a length; the smallest one of these queries decides for all.
            need = np.where(least[far] > 0, least[far] / np.maximum(sizes[far], 1e-300), 0).min()
            reach = int(np.count_nonzero(norms >= need * (1 - 1e-9)))
            scores = queries[far] @ bucket[:reach].T
            for q, row in zip(far, scores):
                chosen = np.flatnonzero(row >= least[q])
                products.append((q, chosen, row[chosen]))
        for q, chosen, row in products:
            keep = (row >= least[q]) & (names[chosen] != query_ids[q])
            scores, found = np.concatenate([best[q][0], row[keep]]), np.concatenate([best[q][1], names[chosen][keep]])
            top = np.lexsort((found, -scores))[:k]
            best[q] = scores[top], found[top]
            if len(top) == k:
                least[q] = scores[top[-1]]
    return [(query_ids[q], found, scores) for q, (scores, found) in enumerate(best)]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k highest inner products of each query: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and vector (array of whole numbers as double);
    products must stay below 2**53.  A query has no product with the row of
    its own id; ties go to the smaller vec_id; a query gets fewer rows if
    there are fewer vectors.  A shorter vector counts as padded with zeros.
    Rows with a NULL id, a NULL vector, or a NULL or non-finite component take
    no part.  Every block of queries meets every block of vectors once.
    """
    sound = F.col("vec_id").isNotNull() & F.forall("vector", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    kept = stored(vectors.select("vec_id", "vector").where(sound), "vectors")
    lanes = max(1, -(-kept.count() // BLOCK_VECTORS))
    length = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    by_length = kept.withColumn("length", length).repartitionByRange(lanes, F.desc("length"), "vec_id")
    blocks = stored(_packed(by_length.sortWithinPartitions(F.desc("length"), "vec_id"), BLOCK_VECTORS), "blocks")
    asked = _packed(queries.select("vec_id", "vector").where(sound).repartition(max(1, lanes // 8), "vec_id"), BLOCK_QUERIES)
    lane = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    asked = asked.select(*(F.col(c).alias(f"query_{c}") for c in asked.columns), lane.alias("lane"))
    pairs = asked.join(blocks.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int")), "lane").drop("lane")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                value = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                query_ids, ids = np.frombuffer(value["query_ids"], np.int64), np.frombuffer(value["ids"], np.int64)
                width = max(value["width"], value["query_width"])
                sides = []
                for name, own in (("query_vectors", value["query_width"]), ("vectors", value["width"])):
                    matrix = np.frombuffer(value[name]).reshape(-1, own) if own else np.zeros((len(query_ids if name[0] == "q" else ids), 0))
                    sides.append(np.pad(matrix, ((0, 0), (0, width - own))))
                found = best_in_block(query_ids, sides[0], ids, sides[1], k)
                yield pa.record_batch(
                    [pa.array(np.repeat(query_ids, [len(ids) for _, ids, _ in found])),
                     pa.array(np.concatenate([ids for _, ids, _ in found])),
                     pa.array(np.concatenate([scores for *_, scores in found]).astype(np.int64))],
                    ["query_id", "vec_id", "score"],
                )

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(vectors: DataFrame, scale: int = 64, vector_col: str = "embedding") -> DataFrame:
    """vec_id and vector, each component x turned into floor(scale * x)."""
    steps = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(finite, steps).alias("vector"))
