"""Encode and decode text exactly as a SentencePiece BPE model does, by backtracking.

Byte-pair merging keeps a sequence of pieces exactly when every two adjoining
pieces come out again if their joined text is merged on its own.  So the
encoding is found from left to right: take the longest piece that starts at a
position (Aho-Corasick finds them all), check it against the piece before,
and step back where no piece fits.  Each prefix has one valid encoding, hence
a position that failed once is never tried again.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
CACHED_WORDS = 1 << 18


class PieceModel:
    """Vocabulary of a BPE model with byte fallback and no text normalisation."""

    def __init__(self, pieces: tuple[str, ...], scores: tuple[float, ...], byte_ids: tuple[int, ...], bos: int, eos: int):
        self.bos, self.eos, self.byte_ids = bos, eos, byte_ids
        skipped = {0, bos, eos, *byte_ids}
        self.pieces = pieces
        self.ids = {piece: i for i, piece in enumerate(pieces) if piece and i not in skipped}
        self.scores = {piece: scores[i] for piece, i in self.ids.items()}
        self.known = {char for piece in self.ids for char in piece}
        if not self.known <= self.ids.keys() or any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces must start with their spaces and consist of characters that are pieces")
        self.finder = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.finder.add_word(piece, i)
        self.finder.make_automaton()
        self.lengths = [len(piece) for piece in pieces]
        # The longest piece that a piece starts with, -1 if none: the next choice when it does not fit.
        self.shorter = [
            next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), -1) for piece in pieces
        ]
        line_end = "" if "\n" in self.known else "\n"
        self.words = re.compile(f"{SPACE}+[^{SPACE}{line_end}]*|[^{SPACE}{line_end}]+|\n").findall
        self.raw = [piece.replace(SPACE, " ").encode() if i not in skipped else b"" for i, piece in enumerate(pieces)]
        for value, i in enumerate(byte_ids):
            self.raw[i] = bytes([value])
        self.fits: dict[int, bool] = {}
        self.word_ids = lru_cache(CACHED_WORDS)(self._word_ids)

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text: best score first, then leftmost."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, key: int) -> bool:
        """Whether a piece can follow another (-1: none) without a merge across their border."""
        before, after = divmod(key, len(self.pieces))
        expected = [self.pieces[after]] if before < 0 else [self.pieces[before], self.pieces[after]]
        found = self.fits[key] = self.merged("".join(expected)) == expected
        return found

    def _run_ids(self, text: str) -> list[int]:
        """Encode a text of known characters."""
        n, size, lengths, shorter, fits = len(text), len(self.pieces), self.lengths, self.shorter, self.fits
        longest = self.finder.iter_long(text)
        failed = bytearray(n + 1)
        found: list[int] = []
        at, before = 0, -1
        _, piece = next(longest)
        while True:
            first = piece
            while piece >= 0:
                if not failed[at + lengths[piece]]:
                    key = before * size + piece
                    fit = fits.get(key)
                    if fit if fit is not None else self._fit(key):
                        break
                piece = shorter[piece]
            if piece >= 0:
                found.append(piece)
                at, before = at + lengths[piece], piece
                if at == n:
                    return found
                if piece != first or longest is None:
                    longest = self.finder.iter_long(text, at)
                _, piece = next(longest)
            else:
                failed[at] = 1
                last = found.pop()
                at, before, piece, longest = at - lengths[last], found[-1] if found else -1, shorter[last], None

    def _word_ids(self, word: str) -> bytes:
        """Ids of a word, as unsigned 32-bit integers; unknown characters become their bytes."""
        if self.known.issuperset(word):
            return array("I", self._run_ids(word)).tobytes()
        ids: list[int] = []
        for known, chars in groupby(word, self.known.__contains__):
            run = "".join(chars)
            ids += self._run_ids(run) if known else [self.byte_ids[value] for value in run.encode()]
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids between the begin and end ids.  No piece crosses from a word into the next one's space."""
        words = self.words(SPACE + text.replace(" ", SPACE)) if text else []
        encoded = [self.word_ids(word) if len(word) < 100 else self._word_ids(word) for word in words]
        return b"".join([array("I", [self.bos]).tobytes(), *encoded, array("I", [self.eos]).tobytes()])

    def decode(self, ids: bytes) -> str:
        """Text of ids; each byte that is not valid UTF-8 becomes a replacement character."""
        data = b"".join(map(self.raw.__getitem__, memoryview(ids).cast("I")))
        text = data.removeprefix(b" ").decode("utf-8", "surrogateescape")
        return text if text.isascii() else re.sub("[\udc80-\udcff]", "�", text)


@lru_cache(maxsize=2)
def _model(*vocabulary) -> PieceModel:
    return PieceModel(*vocabulary)


def read_vocabulary(model_file: str) -> tuple:
    """What PieceModel needs of a model file; small enough to send to every task."""
    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    return (
        tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)),
        tuple(filter(model.is_byte, ids)), model.bos_id(), model.eos_id(),
    )


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, ids (array of int) and decoded (the text of those ids).

    NULL counts as empty and encodes to the begin and end ids.  Other columns
    are ignored.
    """
    vocabulary = read_vocabulary(model_file)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(*vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                ids = [model.encode(text.as_py() or "") for text in part.column(1)]
                offsets = [0]
                for one in ids:
                    offsets.append(offsets[-1] + len(one) // 4)
                values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                texts = pa.array(map(model.decode, ids), pa.string())
                yield pa.record_batch([part.column(0), lists, texts], ["doc_id", "ids", "decoded"])

    columns = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return columns.mapInArrow(convert, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids (little-endian, 32 bits each) and of the decoded text."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [one.values.to_numpy().astype("<u4").tobytes() for one in batch.column("ids")]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(one) // 4 for one in ids], pa.int64()),
                 pa.array([hashlib.sha256(one).hexdigest() for one in ids], pa.string()), batch.column("decoded_sha256")],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    hashed = encoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
    return hashed.mapInArrow(convert, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
