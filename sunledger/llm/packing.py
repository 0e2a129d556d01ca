"""Pack tokenised documents into training sequences without padding.

Full sequences are cut off long documents first.  What remains of each
document is shorter than a sequence, so its lengths form a small histogram
whatever the size of the corpus.  A cutting-stock plan over that histogram
says which lengths fill sequences exactly; documents take their places by
their rank among those of their length.  The few that fit nowhere are laid
end to end and cut where a sequence is full.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.cutting_stock import plan_patterns
from sunledger.llm.storage import stored
from sunledger.llm.subwords import byte_tokenizer

BATCH_ROWS = 256


def tokenised(docs: DataFrame, tokenizer_file: str, capacity: int, separator: int, id_col: str, text_col: str) -> DataFrame:
    """Token ids of each text and a separator, with the document's rank in its partition.

    ``tail`` is what remains after full sequences.  ``rank`` counts the
    earlier documents of the same tail in the partition ``part``,
    ``full_rank`` their full sequences.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(specification)
        part = TaskContext.get().partitionId()
        seen, full_seen = np.zeros(capacity, np.int64), np.zeros(capacity, np.int64)
        for whole in batches:
            for start in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                rows = []
                for text in batch.column(1):
                    ids = tokenizer.encode(text.as_py() or "")
                    ids.append(separator)
                    full, tail = divmod(len(ids), capacity)
                    rows.append((ids.tobytes(), len(ids), part, tail, int(seen[tail]), int(full_seen[tail])))
                    seen[tail] += 1
                    full_seen[tail] += full
                kinds = (pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.record_batch([batch.column(0), *columns], ["doc_id", "ids", "doc_tokens", "part", "tail", "rank", "full_rank"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {kind}, ids binary, doc_tokens long, part int, tail int, rank long, full_rank long")


@dataclass
class Layout:
    """Where the documents of each length and rank go.

    For each length, ``runs`` holds ranks from which on documents take
    consecutive sequences, each run's first sequence and its place there.
    Ranks from ``placed`` on belong to the stream, from position ``streams``.
    ``borders`` are the stream positions at which its last sequences begin.
    """

    capacity: int
    runs: dict[int, list[tuple[int, int, int]]]
    placed: dict[int, int]
    streams: dict[int, int]
    first_of_stream: int
    borders: list[int]
    first_full: dict[int, int]

    def pieces(self, length: int, rank: int) -> Iterator[tuple[int, int, int]]:
        """(length, sequence, offset) of each piece of a document shorter than a sequence."""
        if rank < self.placed.get(length, 0):
            runs = self.runs[length]
            start, sequence, offset = runs[bisect_right(runs, (rank, np.inf)) - 1]
            yield length, sequence + rank - start, offset
            return
        at = self.streams[length] + (rank - self.placed.get(length, 0)) * length
        while length:
            if at < self.borders[0]:
                number, offset = divmod(at, self.capacity)
                room = self.capacity - offset
            else:
                i = bisect_right(self.borders, at) - 1
                number, offset, room = self.borders[0] // self.capacity + i, at - self.borders[i], self.borders[i + 1] - at
            taken = min(room, length)
            yield taken, self.first_of_stream + number, offset
            at, length = at + taken, length - taken


def plan_layout(documents: dict[int, int], full: dict[int, int], capacity: int) -> Layout:
    """Lay out ``documents[tail]`` documents of each remaining length after their ``full[tail]`` full sequences."""
    counts = np.zeros(capacity, np.int64)
    for tail, count in documents.items():
        counts[tail] = count if tail else 0
    runs: dict[int, list[tuple[int, int, int]]] = {}
    placed: dict[int, int] = {}
    sequence = 0
    for pattern in plan_patterns(counts, capacity):
        offset = 0
        for length, copies in pattern.copies.items():
            for _ in range(copies):
                start = placed.get(length, 0)
                runs.setdefault(length, []).append((start, sequence, offset))
                placed[length] = start + pattern.times
                offset += length
        sequence += pattern.times
    streams, position = {}, 0
    for length in np.flatnonzero(counts).tolist():
        streams[length] = position
        position += (int(counts[length]) - placed.get(length, 0)) * length
    # The last, partly filled sequence is split into powers of two, which need no padding.
    borders = [position // capacity * capacity]
    while borders[-1] < position:
        borders.append(borders[-1] + (1 << (position - borders[-1]).bit_length() - 1))
    first_of_stream = sequence
    sequence += borders[0] // capacity + len(borders) - 1
    first_full = {}
    for tail, count in full.items():
        first_full[tail] = sequence
        sequence += count
    return Layout(capacity, runs, placed, streams, first_of_stream, borders, first_full)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 1024, separator: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document in a training sequence of ``capacity`` tokens, a power of two.

    Returns doc_id, start (the document's tokens before the piece), length,
    ids (unsigned 32-bit little-endian token ids), doc_tokens (with the
    separator that ends each document), sequence_id and offset in the
    sequence.  Sequences have no gaps and ``capacity`` tokens, except for a
    few last ones whose lengths are smaller powers of two.

    A NULL or empty text is a document of its separator alone.  Rows are
    packed one by one, so repeated rows or ids give repeated pieces.  Other
    columns are ignored.  An empty table gives no pieces.
    """
    encoded = stored(tokenised(docs, tokenizer_file, capacity, separator, id_col, text_col), "token-ids")
    sizes = encoded.groupBy("part", "tail").agg(F.count("*").alias("documents"), F.sum(F.expr(f"doc_tokens div {capacity}")).alias("full"))
    sizes = stored(sizes, "length-counts")
    # One row per length below the capacity.
    totals = sizes.groupBy("tail").agg(F.sum("documents").alias("documents"), F.sum("full").alias("full")).collect()
    layout = plan_layout({r["tail"]: r["documents"] for r in totals}, {r["tail"]: r["full"] for r in totals}, capacity)
    earlier = Window.partitionBy("tail").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        "part", "tail",
        F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("full_before"),
    )
    ranked = encoded.join(before, ["part", "tail"]).select(
        "doc_id", "ids", "tail", (F.col("rank") + F.col("before")).alias("rank"), (F.col("full_rank") + F.col("full_before")).alias("full_rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                rows, owners = [], []
                for row, (ids, tail, rank, full_rank) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(1, 5)))):
                    tokens, start = len(ids) // 4, 0
                    full = ((capacity, layout.first_full[tail] + full_rank + i, 0) for i in range(tokens // capacity))
                    for length, sequence, offset in (*full, *(layout.pieces(tail, rank) if tail else ())):
                        rows.append((start, length, ids[4 * start:4 * (start + length)], tokens, sequence, offset))
                        owners.append(row)
                        start += length
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(owners)), *columns],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
