"""Align the tokens of two tokenizers where both end at the same byte.

A byte range of a document becomes a fragment: its tokens, cut into segments
wherever both tokenizers end a token.  The first segment is open to the left
and the last to the right, because their groups may go on in the neighbouring
ranges.  Two neighbours are joined by merging the segments that meet, which
is associative, so the fragments of a very long document are made in separate
tasks and joined as a tree.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sunledger.llm.storage import stored
from sunledger.llm.subwords import ByteTokenizer, byte_tokenizer

RANGE_BYTES = 1 << 16
FAN_IN = 16
BATCH_ROWS = 256
FIELDS = ["a_ids", "b_ids", "a_sizes", "b_sizes"]
# A space after a visible ASCII character: both tokenizers start a token there, whatever surrounds it.
_WORD_START = re.compile(rb"(?<=[!-~]) ")


class Fragment(NamedTuple):
    """Token ids of both tokenizers and how many of them each segment holds; at least one segment."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray


def joined(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring byte ranges."""
    sizes = (np.concatenate([a[:-1], [a[-1] + b[0]], b[1:]]) for a, b in ((left.a_sizes, right.a_sizes), (left.b_sizes, right.b_sizes)))
    return Fragment(np.concatenate([left.a_ids, right.a_ids]), np.concatenate([left.b_ids, right.b_ids]), *sizes)


class Aligner:
    """A byte-level BPE tokenizer (a) and a SentencePiece model (b) that puts a space before each text."""

    def __init__(self, a: ByteTokenizer, b: SentencePieceProcessor):
        self.a, self.b = a, b
        self.b_raw = [
            bytes([int(piece[3:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(b.id_to_piece, range(b.get_piece_size())))
        ]
        if any(" " in piece.decode(errors="replace").lstrip(" ") for piece in self.b_raw):
            raise ValueError("pieces must start with their spaces")
        self.a_lengths, self.b_lengths = (np.array(list(map(len, raw))) for raw in (a.raw, self.b_raw))

    def fragment(self, span: str, start: int = 0, low: int = 0, high: int | None = None) -> Fragment | None:
        """The tokens of a text that end after byte ``low`` and up to byte ``high``.

        ``span`` starts with a space, at byte ``start``.  None if the tokens of
        either tokenizer do not spell the span.
        """
        data = span.encode()
        a, b = self.a.encode_plain(span), self.b.encode(span[1:])
        if b"".join(map(self.a.raw.__getitem__, a)) != data or b"".join(map(self.b_raw.__getitem__, b)) != data:
            return None
        a, b = np.array(a, np.int32), np.array(b, np.int32)
        a_ends, b_ends = start + np.cumsum(self.a_lengths[a]), start + np.cumsum(self.b_lengths[b])
        if high is not None:
            kept_a, kept_b = ((ends > low) & (ends <= high) for ends in (a_ends, b_ends))
            a, b, a_ends, b_ends = a[kept_a], b[kept_b], a_ends[kept_a], b_ends[kept_b]
        at = np.searchsorted(b_ends, a_ends)
        shared = np.flatnonzero(np.append(b_ends, -1)[at] == a_ends)
        return Fragment(a, b, np.diff(shared + 1, prepend=0, append=len(a)), np.diff(at[shared] + 1, prepend=0, append=len(b)))


@lru_cache(maxsize=1)
def _aligner(specification: str, model: bytes) -> Aligner:
    return Aligner(byte_tokenizer(specification), SentencePieceProcessor(model_proto=model))


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int, int]]:
    """Ranges of ``size`` bytes of a space and a text: the words that reach into each, where they start, and its bounds.

    A border inside a word longer than ``size`` is left out, so that such a
    word is not tokenised again and again.
    """
    data = b" " + text.encode()
    starts = np.array([0, *(found.start() for found in _WORD_START.finditer(data)), len(data)])
    borders = np.arange(size, len(data), size)
    word = np.searchsorted(starts, borders, "right") - 1
    borders = [0, *borders[starts[word + 1] - starts[word] <= size].tolist(), len(data)]
    for low, high in zip(borders, borders[1:]):
        first = int(starts[np.searchsorted(starts, low, "right") - 1])
        last = int(starts[np.searchsorted(starts, high, "left")])
        yield data[first:last].decode(), first, low, high


def _packed(fragments: list[Fragment]) -> list[pa.Array]:
    """One binary column for each field of the fragments: 32-bit little-endian numbers."""
    return [pa.array([part.astype("<i4").tobytes() for part in parts], pa.binary()) for parts in zip(*fragments)]


def _numbers(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows of a packed column, and how many each row has."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    numbers = np.frombuffer(data, "<i4", (ends[-1] - ends[0]) // 4, ends[0]) if ends[-1] > ends[0] else np.empty(0, np.int32)
    return numbers, np.diff(ends) // 4


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<i4")


NOTHING = Fragment(*(np.empty(0, np.int32) for _ in FIELDS))


def _closed(fragment: Fragment | None) -> Fragment:
    """The groups of a whole text, at whose end both tokenizers end."""
    return NOTHING if fragment is None else fragment._replace(a_sizes=fragment.a_sizes[:-1], b_sizes=fragment.b_sizes[:-1])


def align_documents(
    docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """One row per row of ``docs`` with its tokens under both tokenizers, in groups that cover the same bytes.

    Returns doc_id, a_ids and b_ids (token ids in order), a_sizes and b_sizes
    (how many of them each group holds), each column as 32-bit little-endian
    numbers in binary, which Spark moves faster than arrays.  a is the byte-level BPE file
    applied to a space and the text, b the SentencePiece model applied to the
    text.  NULL and empty texts, and texts that either tokenizer does not
    spell exactly, have no tokens.  Special tokens written in a text are
    plain text.  Repeated rows or ids are kept apart; other columns are
    ignored; an empty table gives no rows.

    Texts of more than ``range_bytes`` are split over tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = file.read()
    with open(model_file, "rb") as file:
        model = file.read()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{name} binary" for name in FIELDS)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(specification, model)
        for whole in batches:
            for first in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                found = [_closed(aligner.fragment(" " + text)) if text else NOTHING for text in batch.column(1).to_pylist()]
                yield pa.record_batch([batch.column(0), *_packed(found)], ["doc_id", *FIELDS])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "row", "part", "span", "start", "low", "high"]
        kinds = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                ranges = [(part, *found) for part, found in enumerate(byte_ranges(text.as_py(), range_bytes))]
                owner = (batch.column(i).take(pa.array([row] * len(ranges))) for i in (0, 2))
                yield pa.record_batch([*owner, *(pa.array(values, k) for values, k in zip(zip(*ranges), kinds))], names)

    def align_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(specification, model)
        for batch in batches:
            for i, row in enumerate(zip(*(batch.column(name).to_pylist() for name in ("span", "start", "low", "high")))):
                found = aligner.fragment(*row)
                part = batch.slice(i, 1)
                columns = [part.column("doc_id"), part.column("row"), part.column("part"), pa.array([found is not None])]
                yield pa.record_batch([*columns, *_packed([found or NOTHING])], ["doc_id", "row", "part", "spelled", *FIELDS])

    def join_ranges(group: pa.Table) -> pa.Table:
        group = group.sort_by("part").combine_chunks()
        spelled = all(group["spelled"].to_pylist())
        fragments = [Fragment(*map(_unpacked, row)) for row in zip(*(group[name].to_pylist() for name in FIELDS))] if spelled else [NOTHING]
        parent = pa.array([group["part"][0].as_py() // FAN_IN], pa.int32())
        columns = [*(group[name].chunk(0).slice(0, 1) for name in ("doc_id", "row")), parent, pa.array([spelled])]
        return pa.table([*columns, *_packed([reduce(joined, fragments)])], ["doc_id", "row", "part", "spelled", *FIELDS])

    is_long = F.octet_length("text") >= range_bytes
    short = texts.where(~is_long).mapInArrow(align, f"doc_id {kind}, {fields}")
    ranges = texts.where(is_long).withColumn("row", F.monotonically_increasing_id())
    ranges = ranges.mapInArrow(split, f"doc_id {kind}, row long, part int, span string, start long, low long, high long")
    ranges = stored(ranges, "byte-ranges")
    schema = f"doc_id {kind}, row long, part int, spelled boolean, {fields}"
    fragments = ranges.repartition("row", "part").mapInArrow(align_range, schema)
    most = ranges.agg(F.max("part")).first()[0] or 0
    while most:
        parent = F.floor(F.col("part") / FAN_IN)
        fragments = stored(fragments.groupBy("row", parent).applyInArrow(join_ranges, schema), "fragments")
        most //= FAN_IN
    # The open segment after the last group is empty at the end of a text.
    whole = ("substring({0}, 1, greatest(length({0}) - 4, 0)) as {0}".format(name) for name in FIELDS[2:])
    return short.union(fragments.selectExpr("doc_id", *FIELDS[:2], *whole))


def _link_codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The two tokens that end each group, as one number, and the number of groups of each row."""
    (a_ids, _), (b_ids, _), (a_sizes, groups), (b_sizes, _) = (_numbers(batch.column(name)) for name in FIELDS)
    return a_ids[np.cumsum(a_sizes) - 1].astype(np.int64) << 32 | b_ids[np.cumsum(b_sizes) - 1], groups


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens ends a group: code (a's id times 2**32 plus b's id) and links.

    The bytes of one token of a pair end those of the other, so the number of
    pairs is bounded by the lengths of the vocabularies' tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), BATCH_ROWS):
                codes, links = np.unique(_link_codes(whole.slice(first, BATCH_ROWS))[0], return_counts=True)
                yield pa.record_batch([pa.array(codes), pa.array(links)], ["code", "links"])

    counts = aligned.select(*FIELDS).mapInArrow(count, "code long, links long")
    return counts.groupBy("code").agg(F.sum("links").alias("links"))


@lru_cache(maxsize=2)
def _written_ids(size: int) -> np.ndarray:
    """Ids below ``size`` in decimal: for each of a one with a comma and one with a bar, for each of b with a comma and a semicolon."""
    return np.array([f"{i}{end}" for ends in (",|", ",;") for i in range(size) for end in ends], object)


def _group_texts(batch: pa.RecordBatch) -> list[str]:
    """Each row's groups in decimal ids, like ``a1,a2|b1;a3|b2,b3``."""
    (a_ids, a_tokens), (b_ids, b_tokens), (a_sizes, _), (b_sizes, _) = (_numbers(batch.column(name)) for name in FIELDS)
    size = 1 << int(max(a_ids.max(initial=0), b_ids.max(initial=0))).bit_length()
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_ids, b_ids = a_ids * 2, (b_ids + size) * 2
    a_ids[a_ends - 1] += 1
    b_ids[b_ends - 1] += 1
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    order[np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_ids
    order[np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes)] = b_ids
    words = _written_ids(size)[order].tolist()
    ends = np.cumsum(a_tokens + b_tokens).tolist()
    return ["".join(words[start:end])[:-1] for start, end in zip([0, *ends], ends)]


def describe_alignment(aligned: DataFrame) -> DataFrame:
    """Numbers of tokens, groups and links of each document, and how usual its links are in all of them.

    Returns doc_id, n_a, n_b, n_groups, n_links (pairs of tokens that end at
    the same byte: one for each group), n_best (links that are the most
    frequent ones of their b token, ties included), count_sum (how often each
    link occurs in all documents, summed) and groups_sha256 (of the groups in
    decimal ids, '' without tokens).  ``aligned`` is read twice; store it
    first.
    """
    counts = count_links(aligned).toPandas().sort_values("code")  # bounded by the vocabularies, see count_links
    codes, links = counts["code"].to_numpy(np.int64), counts["links"].to_numpy(np.int64)
    b_ids = codes & 0xFFFFFFFF
    most = np.zeros(int(b_ids.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b_ids, links)
    best = links == most[b_ids]
    shared = aligned.sparkSession.sparkContext.broadcast((codes, links, best))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, links, best = shared.value
        for whole in batches:
            for first in range(0, len(whole), BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                found, groups = _link_codes(batch)
                at = np.searchsorted(codes, found)
                ends = np.cumsum(groups)
                sums = (np.append(0, np.cumsum(values[at]))[[ends - groups, ends]] for values in (best, links))
                n_best, count_sum = (upper - lower for lower, upper in sums)
                sizes = [_numbers(batch.column(name))[1] for name in ("a_ids", "b_ids")]
                digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in _group_texts(batch)]
                numbers = (pa.array(values.astype(np.int64)) for values in (*sizes, groups, groups, n_best, count_sum))
                yield pa.record_batch([batch.column("doc_id"), *numbers, pa.array(digests, pa.string())], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kind = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(describe, f"doc_id {kind}, {', '.join(f'{name} long' for name in names[1:-1])}, groups_sha256 string")
