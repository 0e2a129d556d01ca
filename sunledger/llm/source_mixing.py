"""Mix documents of many sources to target weights with a low-discrepancy schedule.

Every source's documents form a shuffled stream of words, cut into blocks of
equal length.  A schedule of slots decides which source gives the next block:
the golden-ratio sequence spreads points evenly over the cumulative target
shares, so every stretch of the schedule holds each source in proportion.
The n-th slot of a source takes the n-th block of its stream, which starts
again from the front when it is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
CELLS = 1024
# Documents of one source whose running word count is worked out together.
STRETCH_DOCS = 2000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words each source is to give: (source, source_no, docs, source_size, target).

    ``sizes`` has one row per document with source and size.  Sources in code
    point order, NULL last, take the weights in turn and share the sum of all
    sizes.  A target stops at ``max_repeats`` times its source's size and the
    excess goes to the others by weight; so every other target is one common
    rate times its weight.  The windows run over one row per source.
    """
    sources = stored(sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size")), "sources")
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("source_no", F.lit(len(weights))) + 1).cast("int"))
    limit = (F.col("source_size") * max_repeats).cast("double")
    numbered = sources.withColumn("source_no", number - 1).withColumn("weight", weight).withColumn("limit", limit)
    everything = Window.partitionBy()
    by_rate = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("limit").over(by_rate.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_rate.rowsBetween(0, Window.unboundedFollowing))
    rated = numbered.withColumn("rate", (F.sum("source_size").over(everything) - before) / rest)
    rated = rated.withColumn("place", F.row_number().over(by_rate))
    open_from = F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct("place", "rate"))
    common = F.min(open_from).over(everything)["rate"]
    target = F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))
    return rated.select("source", "source_no", "docs", "source_size", target.alias("target"))


def schedule(targets: DataFrame, block_words: int = 128) -> DataFrame:
    """Slots in mixing order: (slot, source_no, pass, block, words).

    Slot i belongs to the source in whose share of all slots the i-th
    golden-ratio point falls.  A source needs a slot for every block of every
    pass, also for the short last ones.  Where the points give it fewer, the
    rest follows at the end, so every source meets its target; where they give
    more, the later ones stay unused.  ``words`` is what the slot takes from
    the front of its block.
    """
    spark = targets.sparkSession
    blocks = F.ceil(F.col("source_size") / block_words)
    passes, rest = F.floor(F.col("wanted") / F.col("source_size")), F.pmod("wanted", "source_size")
    needs = targets.where("target > 0").withColumn("wanted", F.round("target").cast("long"))
    needs = needs.select("source_no", "source_size", "wanted", (passes * blocks + F.ceil(rest / block_words)).alias("needed"))
    n_slots = needs.agg(F.sum("needed")).first()[0] or 0
    until = F.sum("needed").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    shares = needs.withColumn("high", until / F.lit(float(n_slots or 1)))
    shares = shares.withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("source_no")))
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))
    shares = shares.select("*", F.explode(cells).alias("cell"))
    slots = spark.range(n_slots).select(F.col("id").alias("slot"), F.pmod((F.col("id") + 0.5) * GOLDEN_RATIO, F.lit(1.0)).alias("point"))
    slots = slots.withColumn("cell", F.floor(F.col("point") * CELLS))
    given = slots.join(shares, "cell").where("low <= point and point < high")
    # Rank the slots of a source in two steps, so that a large source is not ranked in one task.
    stretch = max(1, math.isqrt(n_slots))
    given = given.select("slot", "source_no", "source_size", "wanted", F.floor(F.col("slot") / stretch).alias("stretch"))
    counts = given.groupBy("source_no", "stretch").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("source_no").orderBy("stretch")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("source_no", "stretch").orderBy("slot")) - 1
    ranked = given.withColumn("within", within).join(counts.select("source_no", "stretch", earlier.alias("earlier")), ["source_no", "stretch"])
    ranked = ranked.select("slot", "source_no", "source_size", "wanted", (F.col("earlier") + F.col("within")).alias("rank"))
    short = needs.join(counts.groupBy("source_no").agg(F.sum("n").alias("n")), "source_no", "left").fillna(0, ["n"]).where("n < needed")
    ahead = F.sum(F.col("needed") - F.col("n")).over(Window.orderBy("source_no")) - F.col("needed")
    short = short.withColumn("ahead", ahead).select("*", F.explode(F.sequence("n", F.col("needed") - 1)).alias("rank"))
    ranked = ranked.union(short.select(n_slots + F.col("ahead") + F.col("rank"), "source_no", "source_size", "wanted", "rank"))
    placed = ranked.withColumn("pass", F.floor(F.col("rank") / blocks)).withColumn("block", F.pmod("rank", blocks))
    begin = F.col("block") * block_words
    open_words = F.col("wanted") - F.col("pass") * F.col("source_size") - begin
    words = F.least(F.lit(block_words).cast("long"), F.col("source_size") - begin, open_words)
    return placed.select("slot", "source_no", "pass", "block", words.alias("words")).where("words > 0")


def _pieces(sizes: DataFrame, targets: DataFrame, block_words: int) -> DataFrame:
    """Each document's place in its source's shuffled stream, cut at block borders."""
    shuffled = F.xxhash64("doc_id", F.lit("mix"))
    spread = F.shiftrightunsigned("place", 11) / float(1 << 53)
    docs = sizes.where("size > 0").withColumn("place", shuffled)
    docs = docs.join(targets.drop("target"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    stretch = F.floor(spread * F.ceil(F.col("docs") / STRETCH_DOCS))
    docs = docs.withColumn("stretch", stretch)
    sums = docs.groupBy("source_no", "stretch").agg(F.sum("size").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("source_no").orderBy("stretch")) - F.col("n")
    sums = sums.select("source_no", "stretch", earlier.alias("earlier"))
    order = Window.partitionBy("source_no", "stretch").orderBy("place", "doc_id", "size")
    running = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    docs = docs.withColumn("running", running).join(sums, ["source_no", "stretch"])
    docs = docs.withColumn("end", F.col("earlier") + F.col("running")).withColumn("start", F.col("end") - F.col("size"))
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))
    return docs.select("doc_id", "size", "source_no", "start", "end", F.explode(blocks).alias("block"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, block_words: int = 128,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Returns one row per row of ``docs``: doc_id, size (words of the text, NULL
    has none), source_size, target (its source's) and taken.  A document is
    taken at most ``max_repeats`` times.  The order of documents and slots
    depends on ids alone, so reruns agree; repeated rows count as documents
    of their own, a NULL source is a source, an empty table gives no rows,
    and other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "targets")
    named = targets.withColumnRenamed("source", "name")
    slots = schedule(targets, block_words).select("source_no", "block", "words")
    begin = F.col("block") * block_words
    overlap = F.least("end", begin + F.col("words")) - F.greatest("start", begin)
    taken = _pieces(sizes, named, block_words).join(slots, ["source_no", "block"], "left")
    taken = taken.groupBy("source_no", "start", "doc_id", "size").agg(
        F.sum(F.when(F.col("words") > 0, F.greatest(overlap, F.lit(0))).otherwise(0)).alias("taken")
    )
    full = taken.join(targets, "source_no").select("doc_id", "size", "source_size", "target", "taken")
    empty = sizes.where("size = 0").join(named, F.col("source").eqNullSafe(F.col("name")))
    return full.union(empty.select("doc_id", "size", "source_size", "target", F.lit(0).cast("long")))
