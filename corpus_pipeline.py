"""Prepare a document collection for training a language model, stage by stage.

Each stage takes the documents that the one before it kept.  ``run`` writes a
stage's documents to the shared checkpoint folder and reads them back, so a
lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import exact_dedup, piece_encoding, simhash, source_mixing, toxicity
from sunledger.llm.storage import ship_package, stored


def _key(doc_id: Column, text_hash: Column) -> Column:
    """What tells rows apart even where ids are missing or repeated; rows without an id sort last."""
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), text_hash.alias("text_hash"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts and sources with the row's key for an id."""
    return docs.select(_key(docs["doc_id"], F.xxhash64(docs["text"])).alias("doc_id"), "text", "source")


def _joined(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with ``rows`` by the rows' ``key``; only the columns of ``docs`` are returned."""
    on_key = _key(docs["doc_id"], F.xxhash64(docs["text"])) == rows["key"]
    return docs.join(rows, on_key, how).select(*(docs[c] for c in docs.columns))


def _one_of_each(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """Rows that ``judged`` (doc_id: the row's key, kept) keeps, and one of those that share a key."""
    marks = judged.groupBy(F.col("doc_id").alias("key")).agg(F.every("kept").alias("kept"), F.count("*").alias("n"))
    marks = stored(marks.where("not kept or n > 1"), "marks")
    repeated = _joined(docs, marks.where("kept"), "left_semi").dropDuplicates(["doc_id", "text"])
    return _joined(docs, marks, "left_anti").union(repeated)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity.score_toxicity(docs, labels, learn=F.crc32(F.col("doc_id").cast("string")) % 3 != 1)
    rejected = scored.where("predicted = 1").select(_key(F.col("doc_id"), F.col("text_hash")).alias("key"))
    return _joined(docs, stored(rejected, "rejected"), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that differs in white space only."""
    return _one_of_each(docs, exact_dedup.exact_duplicates(_keyed(docs)).where("group_size > 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    groups = simhash.near_duplicate_groups(_keyed(docs), shingle_words=3, max_bits=3)
    return _one_of_each(docs, groups.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them.

    The mix stops inside one document of each source at most.  That document
    stays if the mix takes half of it or more, or if it is all that its source
    gives; so every source with words stays in the mix.  Documents without
    words take no share and stay once.  Copies keep their document's id.
    """
    mixed = source_mixing.mix_sources(_keyed(docs)).groupBy(F.col("doc_id").alias("key"))
    mixed = mixed.agg(F.avg("taken").alias("taken"), F.sum("taken").alias("given"), F.max("size").alias("size"), F.max("target").alias("target"))
    only_one = (F.col("size") == 0) | ((F.col("taken") > 0) & (F.col("given") >= F.round("target")))
    whole = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    mixed = mixed.withColumn("times", F.greatest(whole, only_one.cast("int")))
    copies = F.explode(F.sequence(F.lit(1), F.col("times")))
    # Keys of nearly all documents: a broadcast would pass them through the driver.
    taken = mixed.where("times > 0").select("key", copies.alias("copy")).hint("merge")
    return _joined(docs, taken, "inner")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and the piece ids of every text, begin and end included."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.encode_documents(docs, model_file).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    ship_package(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
