"""Runnable jobs: each applies one operator to a whole table of ``tables_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import (
    exact_dedup,
    html_extraction,
    language_model,
    packing,
    piece_encoding,
    simhash,
    source_mixing,
    substring_dedup,
    token_alignment,
    toxicity,
    url_filter,
    vector_search,
)
from sunledger.llm.storage import ship_package, stored

HOST_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Number from 0 to ``folds`` - 1 that a document's id fixes."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of three-word shingles differ in at most 3 bits."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of each other but for white space, and which copy stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take of every document so that the sources weigh 1, 2 and 3 in turn."""
    return source_mixing.mix_sources(_table(spark, tables_dir, "documents"), weights=(1, 2, 3), max_repeats=3)


def run_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a language model learned from nine tenths of them."""
    return language_model.score_texts(_table(spark, tables_dir, "documents"), held_out=_fold(10) == 0)


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every 20th vector, among all."""
    vectors = vector_search.quantised(_table(spark, tables_dir, "embeddings"), scale=64)
    return vector_search.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def run_piece_encoding(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every document with a SentencePiece model; returns digests of both."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.digests(piece_encoding.encode_documents(_table(spark, tables_dir, "documents"), model_file))


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the longest fitting URL rule, else by the links between hosts."""
    return url_filter.judge_pages(_table(spark, tables_dir, "pages"), HOST_RULES)


def run_html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_extraction.extract_pages(_table(spark, tables_dir, "pages"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that an earlier document or line already holds, with their place in the text."""
    return substring_dedup.repeated_passages(_table(spark, tables_dir, "documents"))


def run_packing(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; returns each piece's place and a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file, capacity=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Which tokens of a byte-level BPE and of a SentencePiece model cover the same bytes of each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    # Aligned documents are long rows; smaller batches keep Python workers small.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align_documents(_table(spark, tables_dir, "documents"), *files)
    return token_alignment.describe_alignment(stored(aligned, "aligned"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of the ids."""
    held_out = _fold(3) == 1
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
