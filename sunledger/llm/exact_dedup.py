"""Exact duplicate documents by composable polynomial fingerprints.

Texts are compared without white space.  A fingerprint is the value of the
text's bytes as a polynomial modulo two primes.  It is built from the hashes
of fixed-size chunks: the hash of a concatenation is the left hash shifted by
the right length plus the right hash, so chunks of a huge document can be
hashed apart and in any order of combination.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.storage import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
MODULI = (2147483647, 2147483629)
BASES = (1000003, 998244353)
CHUNK_BYTES = 1 << 16
# Rows and bytes of one group that are compared in one run of rows.
COMPARE_ROWS = 64
COMPARE_BYTES = 8 << 20


@lru_cache(maxsize=None)
def _powers(base: int, modulus: int) -> np.ndarray:
    powers = [1]
    for _ in range(CHUNK_BYTES - 1):
        powers.append(powers[-1] * base % modulus)
    return np.array(powers[::-1], np.uint64)


def chunk_hash(chunk: bytes) -> tuple[int, int, int]:
    """(length, hash, hash) of at most CHUNK_BYTES bytes."""
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64)
    hashes = (int(values @ _powers(b, m)[CHUNK_BYTES - len(chunk):]) % m for b, m in zip(BASES, MODULI))
    return (len(chunk), *hashes)


def combine(left: tuple[int, int, int], right: tuple[int, int, int]) -> tuple[int, int, int]:
    """Hash of two adjoining pieces from the hashes of each."""
    shifted = ((a * pow(b, right[0], m) + c) % m for a, c, b, m in zip(left[1:], right[1:], BASES, MODULI))
    return (left[0] + right[0], *shifted)


def fingerprint(data: bytes) -> tuple[int, int, int]:
    """(length, hash, hash) of a text of any length."""
    whole = (0, 0, 0)
    for start in range(0, len(data), CHUNK_BYTES):
        whole = combine(whole, chunk_hash(data[start:start + CHUNK_BYTES]))
    return whole


def same_text(a: bytes, b: bytes) -> bool:
    """Compare chunk by chunk and stop at the first difference."""
    return len(a) == len(b) and all(
        a[i:i + CHUNK_BYTES] == b[i:i + CHUNK_BYTES] for i in range(0, len(a), CHUNK_BYTES)
    )


def _described(rows: DataFrame) -> DataFrame:
    """Length, fingerprint and SHA-256 of each row's text without white space."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, prints, digests = [], [], []
            for value in batch.column("text"):
                data = (value.as_py() or b"").translate(None, WHITE_SPACE)
                length, high, low = fingerprint(data)
                lengths.append(length)
                prints.append(high << 32 | low)
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("row_hash"), batch.column("n_chars"),
                 pa.array(lengths, pa.int64()), pa.array(prints, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "row_hash", "n_chars", "n_bytes", "fingerprint", "text_sha256"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        describe,
        f"doc_id {kind}, row_hash long, n_chars long, n_bytes long, fingerprint long, text_sha256 string",
    )


def _different(texts: DataFrame) -> DataFrame:
    """Rows whose text differs from the first text of their run.

    ``texts`` arrive sorted by run, the text to compare with first, so a task
    holds two texts at a time.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, first = None, b""
        for batch in batches:
            differ = []
            keys = zip(*(batch.column(k).to_pylist() for k in ("fingerprint", "n_bytes", "part")))
            for key, value in zip(keys, batch.column("text")):
                data = (value.as_py() or b"").translate(None, WHITE_SPACE)
                if key != run:
                    run, first = key, data
                differ.append(not same_text(first, data))
            yield batch.select(["doc_id", "row_hash"]).filter(pa.array(differ, pa.bool_()))

    return texts.mapInArrow(compare, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, row_hash long")


def _groups(prints: DataFrame, *keys: str) -> DataFrame:
    """Size of each group and the id that stays: the longest original text, then the smallest id.

    Stored, so that a join with it deals out both sides anew and Spark can
    split the rows of a large group.
    """
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    return stored(prints.groupBy(*keys).agg(F.count("*").alias("group_size"), best["doc_id"].alias("keep_id")), "groups")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without ASCII white space; NULL
    counts as empty, and all empty texts are equal.  Of equal texts the one
    with the most characters stays, then the one with the smallest id; NULL
    ids come last.  Rows repeated under one id are copies that share the
    flag.  Other columns are ignored.

    Texts with equal fingerprints are compared with the one that would stay.
    A large group is cut into runs, each with its own copy of that text, so
    no task gathers the group.  Should fingerprints of different texts ever
    collide, those that differ are told apart by their SHA-256.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("row_hash"),
        F.char_length(text).cast("long").alias("n_chars"), text.cast("binary").alias("text"),
    )
    prints = stored(_described(rows), "fingerprints")
    size = F.col("group_size")
    runs = F.ceil(F.greatest(size / COMPARE_ROWS, size * F.col("n_bytes") / COMPARE_BYTES)).cast("int")
    shared = _groups(prints, "fingerprint", "n_bytes").where("group_size > 1").withColumn("runs", runs)
    members = prints.join(shared, ["fingerprint", "n_bytes"])
    leads = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    own_run = F.array(F.pmod(F.xxhash64("doc_id", "row_hash"), F.col("runs")).cast("int"))
    every_run = F.sequence(F.lit(0), F.col("runs") - 1)
    placed = members.select(
        "doc_id", "row_hash", "fingerprint", "n_bytes", leads.alias("leads"),
        F.explode(F.when(leads, every_run).otherwise(own_run)).alias("part"),
    ).distinct()
    texts = rows.select("doc_id", "row_hash", "text").alias("t").join(
        placed.alias("p"),
        F.col("t.row_hash").eqNullSafe(F.col("p.row_hash")) & F.col("t.doc_id").eqNullSafe(F.col("p.doc_id")),
    ).select("t.*", "p.fingerprint", "p.n_bytes", "p.part", "p.leads")
    run = ["fingerprint", "n_bytes", "part"]
    sorted_texts = texts.repartition(*run).sortWithinPartitions(*run, F.desc("leads"))
    different = stored(_different(sorted_texts).distinct().withColumn("differs", F.lit(True)), "collisions")
    same_row = F.col("a.row_hash").eqNullSafe(F.col("d.row_hash")) & F.col("a.doc_id").eqNullSafe(F.col("d.doc_id"))
    told_apart = prints.alias("a").join(different.alias("d"), same_row, "left").select(
        "a.*", F.when(F.col("d.differs"), F.col("a.text_sha256")).otherwise("").alias("variant")
    )
    keys = ["fingerprint", "n_bytes", "variant"]
    return told_apart.join(_groups(told_apart, *keys), keys).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
