"""Ordered per-key sequences that stay parallel when one key is very large.

Questions like "what was this sensor's previous state?" or "the mean of the
last five readings" need rows in order per sensor.  A window partitioned by
sensor alone sends a whole sensor to one task, so a plant that produces a
large share of all rows would become a single straggler.  Both helpers here
partition by ``keys`` plus a time chunk instead, and carry what crosses a
chunk boundary through a small per-chunk summary (one row per non-empty
chunk), which is the only part ordered per key alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk: str,
    values: dict[str, Column],
) -> DataFrame:
    """Add, per row, the latest non-NULL value of each expression among the
    rows that precede it within ``keys`` in ``order``.

    ``chunk`` names an existing column that is non-decreasing along ``order``
    (usually a time chunk index); it only decides how the work is split.
    The result has the input columns plus one column per entry of ``values``.
    """
    order = _cols(order)
    part = [*keys, chunk]
    tmp = {name: f"__v_{i}" for i, name in enumerate(values)}
    place = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    w = Window.partitionBy(*part).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    x = df.withColumns({tmp[n]: e for n, e in values.items()})
    # One row per non-empty chunk with its last non-NULL values, then carried
    # forward across the chunks of each key.
    ends = x.groupBy(*part).agg(
        *[F.max_by(t, F.when(F.col(t).isNotNull(), place)).alias(f"{t}_u") for t in tmp.values()]
    )
    wc = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        *keys,
        chunk,
        *[F.last(f"{t}_u", ignorenulls=True).over(wc).alias(f"{t}_c") for t in tmp.values()],
    )
    x = x.withColumns({f"{t}_b": F.last(t, ignorenulls=True).over(before) for t in tmp.values()})
    out = x.join(carried, [*keys, chunk], "left")
    out = out.withColumns(
        {n: F.coalesce(F.col(f"{t}_b"), F.col(f"{t}_c")) for n, t in tmp.items()}
    )
    drop = [f"{t}{s}" for t in tmp.values() for s in ("", "_b", "_c")]
    return out.drop(*drop)


def with_halo(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk: str,
    n: int,
    flag: str = "_halo",
) -> DataFrame:
    """Give every (keys, chunk) group copies of the ``n`` rows preceding it.

    The copies come from earlier chunks of the same key, are re-labelled
    with the group's chunk and carry ``flag = true``; original rows carry
    ``flag = false``.  A window over ``keys + [chunk]`` with a frame reaching
    at most ``n`` rows back then sees the same rows as one over ``keys``.
    Drop the flagged rows after the window.
    """
    order = _cols(order)
    others = [c for c in df.columns if c not in (*keys, chunk)]
    w_desc = Window.partitionBy(*keys, chunk).orderBy(*[o.desc() for o in order])
    tails = df.withColumn("__rn", F.row_number().over(w_desc)).filter(F.col("__rn") <= n)
    packed = tails.groupBy(*keys, chunk).agg(
        F.collect_list(
            F.struct(
                F.col(chunk).alias("__c"),
                (-F.col("__rn")).alias("__p"),
                F.struct(*others).alias("__row"),
            )
        ).alias("__tail")
    )
    wc = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(-n, -1)
    prev = packed.select(*keys, chunk, F.flatten(F.collect_list("__tail").over(wc)).alias("__prev"))
    halo = prev.select(
        *keys, chunk, F.explode(F.slice(F.sort_array("__prev", asc=False), 1, n)).alias("__h")
    ).select(*keys, chunk, "__h.__row.*")
    return df.withColumn(flag, F.lit(False)).unionByName(halo.withColumn(flag, F.lit(True)))

