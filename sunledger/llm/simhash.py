"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.components import connected_components
from sunledger.llm.storage import stored

HASH_SEED = 42
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text`` as a signed 64-bit integer.

    A bit is set where more than half of the shingles' hashes have it set.
    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[start:start + (1 << 16)], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row; a NULL text counts as empty."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    columns = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(convert, f"doc_id {kind}, fingerprint long")


def _segment(fingerprint_col: Column, number: int) -> Column:
    return F.shiftrightunsigned(fingerprint_col, number * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits.

    Of two such fingerprints one half differs in at most ``max_bits // 2``
    bits.  So each half is looked up in a table of halves with all its
    variants within that radius, and the matches are verified over all 64
    bits.  Partners are not capped: distinct 64-bit values have a bounded
    number of neighbours (43,744 at three bits), however many documents share
    them.

    Spark estimates the probes at the size of the values they come from, a
    small part of their own, and would broadcast them from the driver.  So the
    join asks for a sort-merge join.
    """
    radius = max_bits // SEGMENTS
    flips = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), size)]
    values = stored(prints.select("fingerprint").distinct(), "fingerprints")
    value = F.col("fingerprint")
    halves = F.explode(F.array(*(F.struct(F.lit(i).alias("part"), _segment(value, i).alias("half")) for i in range(SEGMENTS))))
    table = values.select(value.alias("b"), halves.alias("s")).select("b", "s.part", "s.half")
    masks = F.explode(F.array(*(F.lit(flip).cast("long") for flip in flips)))
    probes = table.select(F.col("b").alias("a"), "part", "half", masks.alias("flip"))
    probes = probes.select("a", "part", F.col("half").bitwiseXOR(F.col("flip")).alias("half"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table.hint("merge"), ["part", "half"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that a chain of fingerprints within
    ``max_bits`` bits of each other reaches, the document's own included.
    NULL and empty texts have fingerprint zero and link like any other;
    repeated rows stay repeated; other columns are ignored.  A NULL id never
    names a group unless all ids of the group are NULL.

    The joins below are sort-merge joins: both sides grow with the
    documents, but as compressed files they look small enough to broadcast,
    which would pass them all through the driver.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "documents")
    first_ids = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_fingerprints(prints, max_bits))
    linked = first_ids.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
    linked = linked.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(groups.hint("merge"), "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
