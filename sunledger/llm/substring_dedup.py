"""Remove passages that occurred before, anywhere in the corpus, by hashing their lines.

Texts are cut into units: lines, and sentences within lines, so that a
passage is also found in the middle of a paragraph.  The digests of the
normalised units are grouped over all texts, and the earliest occurrence of
each stays.  Neighbouring units that occurred before form a passage, which is
extended word by word into the sentences around it as far as they agree with
the place that stays.  A passage is removed if it is then long enough not to
be a common phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.storage import stored

UNITS = re.compile(r"(?:[^\n.!?]|[.!?]++(?!\s|\Z))*+(?:[.!?]+(?=\s)|[.!?]*\Z|\n)").finditer
WORDS = re.compile(r"\S+").finditer
CHUNK = 1 << 13
DIGEST_BYTES = 12
# Characters around a passage that are compared first; longer agreement is followed further.
CONTEXT = 400


def units(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """(start, end, lower-cased words) of each line or sentence that has words."""
    for unit in UNITS(text):
        if words := unit[0].lower().split():
            yield unit.start(), unit.end(), words


def _mark(word: str) -> int:
    """A short hash that tells most words apart; 0 stands for no word."""
    return crc32(word.encode()) % 255 + 1


def _units(rows: DataFrame) -> DataFrame:
    """The units of each text with their digests, and marks of the words right before and after them."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, word int, start int, end int, n_words int, left_word byte, right_word byte, high long, low int"
    names = ["doc_id", "word", "start", "end", "n_words", "left_word", "right_word", "high", "low"]
    kinds = [np.int32] * 4 + [np.int8] * 2

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            found: list[tuple[int, ...]] = []
            digests: list[bytes] = []

            def flushed() -> pa.RecordBatch:
                columns = np.array(found, np.int64).reshape(-1, 7)
                halves = np.frombuffer(b"".join(digests), "<i8, <i4")
                numbers = [pa.array(columns[:, i].astype(number)) for i, number in enumerate(kinds, 1)]
                out = pa.record_batch([ids.take(pa.array(columns[:, 0])), *numbers, pa.array(halves["f0"].copy()), pa.array(halves["f1"].copy())], names)
                found.clear()
                digests.clear()
                return out

            for row, text in enumerate(batch.column("text")):
                before = left = 0
                following = units(text.as_py())
                unit = next(following, None)
                while unit:
                    start, end, words = unit
                    unit = next(following, None)
                    found.append((row, before, start, end, len(words), left, _mark(unit[2][0]) if unit else 0))
                    before, left = before + len(words), _mark(words[-1])
                    digests.append(xxhash.xxh3_128_digest(" ".join(words).encode())[:DIGEST_BYTES])
                    if len(found) >= CHUNK:
                        yield flushed()
            if found:
                yield flushed()

    return rows.mapInArrow(convert, schema)


def _contexts(rows: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """``size`` characters before (back) or after each of the ``places`` (doc_id, at, back), without a word cut in two.

    ``whole`` tells that the text does not go on beyond them.
    """
    asked = places.distinct().groupBy("doc_id").agg(F.collect_list("at").alias("at"), F.collect_list("back").alias("back"))
    asked = rows.join(asked, "doc_id").select("doc_id", "text", "at", "back")
    names, kinds = ["doc_id", "at", "back", "context", "whole"], [pa.int32(), pa.bool_(), pa.string(), pa.bool_()]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                at, back = batch.column("at")[row].as_py(), batch.column("back")[row].as_py()
                for first in range(0, len(at), CHUNK):
                    found = []
                    for place, is_back in zip(at[first:first + CHUNK], back[first:first + CHUNK]):
                        context = text[max(0, place - size):place] if is_back else text[place:place + size]
                        whole = place <= size if is_back else place + size >= len(text)
                        if not whole:
                            words = [word.span() for word in WORDS(context)]
                            if is_back:
                                context = context[words[0][1]:] if words else ""
                            else:
                                context = context[:words[-1][0]] if words else ""
                        found.append((place, is_back, context, whole))
                    ids = batch.column("doc_id").take(pa.array([row] * len(found)))
                    yield pa.record_batch([ids, *map(pa.array, zip(*found), kinds)], names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return asked.mapInArrow(convert, f"doc_id {kind}, at int, back boolean, context string, whole boolean").dropDuplicates(names[:3])


def agreement(own: str, kept: str, back: bool) -> tuple[int, int, int, bool, bool]:
    """How far two contexts agree from the passage on: words, characters of each, and whether each is used up."""
    pairs = [list(WORDS(own)), list(WORDS(kept))]
    if back:
        pairs = [words[::-1] for words in pairs]
    n = 0
    for a, b in zip(*pairs):
        if a[0].lower() != b[0].lower():
            break
        n += 1
    lengths = [0, 0]
    if n:
        lengths = [len(text) - words[n - 1].start() if back else words[n - 1].end() for text, words in zip((own, kept), pairs)]
    return n, *lengths, n == len(pairs[0]), n == len(pairs[1])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in ("back", "at", "word", "kept_at", "own", "own_whole", "kept", "kept_whole")}
        found = []
        for back, at, word, kept_at, own, own_whole, kept, kept_whole in zip(*columns.values()):
            n, own_length, kept_length, own_used, kept_used = agreement(own, kept, back)
            goes_on = (own_used or kept_used) and not (own_used and own_whole) and not (kept_used and kept_whole)
            sign = -1 if back else 1
            found.append((at + sign * own_length, word + sign * n, kept_at + sign * kept_length, goes_on))
        at, word, kept_at, goes_on = zip(*found) if found else ((),) * 4
        numbers = [pa.array(column, pa.int32()) for column in (at, word, kept_at)]
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("passage"), batch.column("back"), *numbers[:2], batch.column("kept_id"), numbers[2], pa.array(goes_on, pa.bool_())],
            ["doc_id", "passage", "back", "at", "word", "kept_id", "kept_at", "goes_on"],
        )


def _extended(rows: DataFrame, ends: DataFrame) -> DataFrame:
    """``ends`` of passages (doc_id, passage, back, at, word, kept_id, kept_at) moved outwards while the words agree."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, passage int, back boolean, at int, word int, kept_id {kind}, kept_at int, goes_on boolean"
    size, done = CONTEXT, []
    while True:
        places = ends.select("doc_id", "at", "back").union(ends.select("kept_id", "kept_at", "back"))
        contexts = stored(_contexts(rows, places, size), "contexts")
        own = contexts.withColumnsRenamed({"context": "own", "whole": "own_whole"})
        kept = contexts.withColumnsRenamed({"doc_id": "kept_id", "at": "kept_at", "context": "kept", "whole": "kept_whole"})
        both = ends.join(own, ["doc_id", "at", "back"]).join(kept, ["kept_id", "kept_at", "back"])
        moved = stored(both.mapInArrow(_compare, schema), "extended")
        done.append(moved.where("not goes_on").drop("goes_on"))
        ends = moved.where("goes_on").drop("goes_on")
        if ends.isEmpty():
            return reduce(DataFrame.union, done)
        size *= 8


def repeated_passages(docs: DataFrame, min_words: int = 25, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages to remove: doc_id, start, end (code points), n_words, kept_doc_id, kept_start.

    A unit is a repeat if one with the same words, case aside, stands earlier:
    in a document with a smaller id or before it in its own.  Runs of
    neighbouring repeats are extended by the words around them that also stand
    around the earliest occurrence.  Those of at least ``min_words`` words are
    returned, with the place where their beginning stays.  A passage is missed
    if it holds no whole line or sentence, or only such as stand still earlier
    among other words.  Texts without repeats, NULL and empty ones give no
    rows, and neither do rows with a NULL id; rows repeated under one id are
    one document.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
    found = stored(_units(rows), "units")
    digest = ["high", "low"]
    earliest = F.min(F.struct("doc_id", "word", "start", "end", "left_word", "right_word")).alias("first")
    # Stored, so that the join deals out both sides anew and Spark can split the rows of a common unit.
    shared = stored(found.groupBy(*digest).agg(F.count("*").alias("n"), earliest).where("n > 1"), "shared")
    repeats = found.join(shared, digest).where("doc_id != first.doc_id or word != first.word").drop("n", *digest).distinct()
    # Neighbours follow each other without a word between them.
    order = Window.partitionBy("doc_id").orderBy("word")
    passages = repeats.withColumn("passage", (F.col("word") + F.col("n_words") - F.sum("n_words").over(order)).cast("int"))
    # Only where the next words look alike can a passage go on; texts are read again for those ends alone.
    grows = {side: (F.col(side) != 0) & (F.col(side) == F.col(f"first.{side}")) for side in ("left_word", "right_word")}
    passages = passages.groupBy("doc_id", "passage").agg(
        F.struct(
            F.lit(True).alias("back"), F.min("start").alias("at"), F.min("word").alias("word"),
            F.min_by("first.doc_id", "word").alias("kept_id"), F.min_by("first.start", "word").alias("kept_at"),
            F.min_by(grows["left_word"], "word").alias("grows"),
        ).alias("begin"),
        F.struct(
            F.lit(False).alias("back"), F.max("end").alias("at"), F.max(F.col("word") + F.col("n_words")).alias("word"),
            F.max_by("first.doc_id", "word").alias("kept_id"), F.max_by("first.end", "word").alias("kept_at"),
            F.max_by(grows["right_word"], "word").alias("grows"),
        ).alias("finish"),
    )
    ends = stored(passages.select("doc_id", "passage", F.inline(F.array("begin", "finish"))), "ends")
    kept = F.max(F.when(F.col("back"), F.struct("kept_id", "kept_at"))).alias("kept")
    growing, still = ends.where("grows").drop("grows"), ends.where("not grows").drop("grows")
    extended = _extended(rows, growing).unionByName(still).groupBy("doc_id", "passage").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.min("word").alias("low"), F.max("word").alias("high"), kept
    )
    # Passages that meet or overlap once extended are one.
    order = Window.partitionBy("doc_id").orderBy("low", "passage")
    reach = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = extended.withColumn("apart", F.coalesce(F.col("low") > reach, F.lit(True)).cast("int"))
    merged = merged.withColumn("group", F.sum("apart").over(order)).groupBy("doc_id", "group").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("high") - F.min("low")).cast("long").alias("n_words"),
        F.min_by("kept", F.struct("low", "passage")).alias("kept"),
    )
    return merged.where(F.col("n_words") >= min_words).select(
        "doc_id", "start", "end", "n_words", F.col("kept.kept_id").alias("kept_doc_id"), F.col("kept.kept_at").alias("kept_start")
    )


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the ``passages`` (doc_id, start, end) cut out of their texts."""
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    cuts = cuts.select(F.col("doc_id").alias("cut_id"), "cuts")
    whole = F.col(text_col)
    kept = F.aggregate(
        "cuts", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, cut: F.struct(
            F.concat(done["text"], F.substring(whole, done["at"] + 1, cut["start"] - done["at"])).alias("text"), cut["end"].alias("at")
        ),
        lambda done: F.concat(done["text"], F.substring(whole, done["at"] + 1, F.char_length(whole))),
    )
    text = F.when(F.col("cuts").isNotNull(), kept).otherwise(whole)
    joined = docs.join(cuts, F.col(id_col) == F.col("cut_id"), "left").withColumn(text_col, text)
    return joined.select(*docs.columns)
