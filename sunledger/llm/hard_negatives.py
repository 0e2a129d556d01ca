"""Mine hard negatives by inner product with Fagin's threshold algorithm.

Each group of vectors keeps one list per dimension, sorted by that component.
An anchor reads every list from the end that its own sign favours.  Rows that
turn up are scored in full by random access.  No row still unseen can score
more than the values just read would give together; once that threshold is
strictly below the last score each open window needs, the search is complete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.storage import stored

GROUP_VECTORS = 8192
GROUP_ANCHORS = 4096
FIRST_DEPTH = 16


@dataclass
class TopWindow:
    """The ``k`` best rows with scores from ``low`` to ``high``, equal scores ordered by the smaller id."""

    k: int
    low: float = -np.inf
    high: float = np.inf
    scores: np.ndarray = field(default_factory=lambda: np.empty(0))
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores <= self.high) & (scores >= self.need)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            best = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[best], ids[best]

    @property
    def need(self) -> float:
        """The least score that can still enter."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.k else self.low


class SortedLists:
    """Vectors with one list of rows per dimension, in ascending order of that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T

    def search(self, anchor: np.ndarray, windows: list[TopWindow], allowed: Callable[[np.ndarray], np.ndarray]) -> None:
        """Fill the windows with the rows that ``allowed`` accepts, by their product with the anchor.

        Dimensions in which the anchor is zero add nothing and are not read.
        """
        size = len(self.ids)
        lists = np.flatnonzero(anchor)
        signed = [self.order[i][::-1] if anchor[i] > 0 else self.order[i] for i in lists]
        unseen = np.ones(size, bool)
        at, depth = 0, FIRST_DEPTH
        threshold = sum(self.vectors[rows[0], i] * anchor[i] for i, rows in zip(lists, signed)) if size else -np.inf
        while at < size and any(threshold >= window.need for window in windows):
            depth = min(depth, size) if len(lists) else size
            turned_up = np.zeros(size, bool)
            for rows in signed:
                turned_up[rows[at:depth]] = True
            found = np.flatnonzero(turned_up & unseen) if len(lists) else np.arange(size)
            unseen[found] = False
            found = found[allowed(found)]
            scores = self.vectors[found] @ anchor
            for window in windows:
                window.add(scores, self.ids[found])
            threshold = sum(self.vectors[rows[depth - 1], i] * anchor[i] for i, rows in zip(lists, signed))
            at, depth = depth, depth * 2


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of an Arrow list column as a matrix; shorter ones are padded with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    values = np.zeros((len(lists), width))
    values[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return values


def _spread(rows: DataFrame, own: str, own_groups: int, other: str, other_groups: int) -> DataFrame:
    """Deal rows into groups by id and copy each to every group of the other side."""
    copies = F.explode(F.sequence(F.lit(0), F.lit(other_groups - 1)))
    return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_groups)).cast("int")).withColumn(other, copies)


def _searched(vectors: DataFrame, anchors: DataFrame, groups: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """Apply ``search(lists, labels, anchor row)`` to every anchor and every group of vectors; it yields result rows."""
    names = [part.split()[0] for part in schema.split(", ")]

    def meet(these: pa.Table, others: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(these) and len(others):
            width = max(max(table["vector"].combine_chunks().value_lengths().to_numpy()) for table in (these, others))
            labels = these["label"].to_numpy()
            lists = SortedLists(these["vec_id"].to_numpy(), _matrix(these["vector"], width))
            matrix = _matrix(others["vector"], width)
            for i, anchor in enumerate(others.drop_columns("vector").to_pylist()):
                rows += search(lists, labels, anchor, matrix[i])
        return pa.table([pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(names), names)

    keys = ("vector_group", "anchor_group")
    left = _spread(vectors, keys[0], groups[0], keys[1], groups[1]).groupBy(*keys)
    right = _spread(anchors, keys[1], groups[1], keys[0], groups[0]).groupBy(*keys)
    return left.cogroup(right).applyInArrow(meet, schema)


def _first(rows: DataFrame, keys: list[str], score: str, vec_id: str, k: int) -> DataFrame:
    """Keep the k highest scores of each key, equal ones by the smaller id, with their rank."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), vec_id))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, margin_percent: int = 80,
    group_vectors: int = GROUP_VECTORS, group_anchors: int = GROUP_ANCHORS,
) -> DataFrame:
    """The hardest negatives of each anchor for each of its positives.

    ``vectors`` has vec_id, label (whole numbers) and vector (array of whole
    numbers as double, products below 2**53); ``is_anchor`` is a condition on
    vec_id.  An anchor's positives are the ``positives`` rows of its label
    with the highest inner product.  Negatives have another label and score
    at most as much as the positive and at least ``margin_percent`` of it;
    the ``negatives`` highest are returned: anchor_id, positive_id, rank (from
    1), negative_id, positive_score, negative_score.  Equal scores are
    ordered by the smaller vec_id.

    Rows with a NULL id, label or vector, or with a NULL or non-finite
    component take no part.  Of rows that share an id, the one with the
    smallest label, then vector, counts.  A shorter vector counts as padded
    with zeros.  Anchors without a fitting row give none, as does an empty
    table.  Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sound = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    sound = sound.where("vec_id is not null and label is not null").where(finite)
    one = F.min(F.struct("label", "vector")).alias("row")
    rows = stored(sound.groupBy("vec_id").agg(one).select("vec_id", "row.label", "row.vector"), "vectors")
    anchors = rows.where(is_anchor)
    counts = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    groups = tuple(max(1, -(-count // size)) for count, size in zip(counts, (group_vectors, group_anchors)))

    def nearest_positives(lists, labels, anchor, vector):
        window = TopWindow(positives)
        same = (labels == anchor["label"]) & (lists.ids != anchor["vec_id"])
        lists.search(vector, [window], lambda found: same[found])
        return [(anchor["vec_id"], int(i), int(score)) for i, score in zip(window.ids, window.scores)]

    found = _searched(rows, anchors, groups, nearest_positives, "vec_id long, positive_id long, positive_score long")
    found = _first(found, ["vec_id"], "positive_score", "positive_id", positives)
    pairs = found.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = stored(anchors.join(pairs, "vec_id"), "anchors")

    def hardest_negatives(lists, labels, anchor, vector):
        other = labels != anchor["label"]
        pairs = [(pair["positive_id"], pair["positive_score"]) for pair in anchor["positives"] if pair["positive_score"] >= 0]
        windows = [TopWindow(negatives, -(-margin_percent * score // 100), score) for _, score in pairs]
        lists.search(vector, windows, lambda found: other[found])
        return [
            (anchor["vec_id"], *pair, int(i), int(score))
            for pair, window in zip(pairs, windows) for i, score in zip(window.ids, window.scores)
        ]

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _first(_searched(rows, paired, groups, hardest_negatives, schema), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
