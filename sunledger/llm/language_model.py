"""Log-probability of texts under a hidden Markov model trained on the corpus.

Every word belongs to a symbol: frequent words to one of their own, all
others to one that their ending chooses.  The model's states emit symbols,
and a symbol emits its words by their counts in the corpus:

    P(text) = P(symbols of the text) * product of P(word | its symbol)

Baum-Welch trains the states.  Each task adds up the expected counts of its
share of the corpus and Spark sums them by symbol, so the driver only sees
tables whose size the number of symbols bounds.  Words are never gathered:
they are counted and looked up by joins.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.storage import stored

END = b"\n"  # no word holds white space
SHARED = 4096  # symbols for frequent words, and as many for word endings
SYMBOLS = 2 * SHARED
FREQUENT = 1 / 20000  # share of all tokens from which a word has its own symbol
SMOOTHING = 0.1
BLOCK_TOKENS = 4_000_000
STRETCH = 256  # tokens that one lane of the training trellis takes
LANES = 2048


def _tokenised(docs: DataFrame) -> DataFrame:
    """Blocks of texts as word numbers (kind 0) with the vocabulary of each block (kind 1)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"kind int, block long, doc_id {kind}, held_out boolean, tokens binary, word binary, number int, n long"

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        learned: list[np.ndarray] = []
        total = 0

        def row_batch(size: int, **columns) -> pa.RecordBatch:
            fields = {f.name: f.type for f in target}
            return pa.record_batch([pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in fields.items()], target)

        def vocabulary() -> Iterator[pa.RecordBatch]:
            counts = np.bincount(np.concatenate([*learned, np.empty(0, np.int32)]), minlength=len(numbers))
            words = list(numbers)
            for start in range(0, len(words), 50_000):
                part = words[start:start + 50_000]
                yield row_batch(len(part), kind=[1] * len(part), block=[block] * len(part), word=part,
                                number=np.arange(start, start + len(part), dtype=np.int32), n=counts[start:start + len(part)])

        target = None
        for batch in batches:
            target = target or pa.schema([
                ("kind", pa.int32()), ("block", pa.int64()), ("doc_id", batch.schema.field("doc_id").type), ("held_out", pa.bool_()),
                ("tokens", pa.binary()), ("word", pa.binary()), ("number", pa.int32()), ("n", pa.int64())])
            for doc_id, held_out, text in zip(*batch.columns):
                words = text.as_py().lower().split()
                words.append(END)
                tokens = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                if not held_out.as_py():
                    learned.append(tokens)
                total += len(tokens)
                yield row_batch(1, kind=[0], block=[block], doc_id=[doc_id.as_py()], held_out=[held_out.as_py()], tokens=[tokens.tobytes()])
                if total >= BLOCK_TOKENS:
                    yield from vocabulary()
                    numbers.clear()
                    learned.clear()
                    block, total = block + 1, 0
        if total:
            yield from vocabulary()

    return docs.mapInArrow(convert, schema)


def _with_symbols(texts: DataFrame, words: DataFrame, n_all: int, n_distinct: int, inside: np.ndarray) -> DataFrame:
    """Each text's token counts, base score and symbols, from its block's counted words."""

    def look_up(block_texts: pa.Table, block_words: pa.Table) -> pa.Table:
        order = np.argsort(block_words["number"].to_numpy())
        counts = block_words["c"].to_numpy()[order]
        symbols = block_words["symbol"].to_numpy()[order].astype(np.uint16)
        base = np.log10((counts + SMOOTHING) / (n_all + SMOOTHING * (n_distinct + 1)))
        within = np.log10((counts + SMOOTHING) / inside[symbols])
        rows = [np.frombuffer(tokens.as_py(), np.int32) for tokens in block_texts["tokens"]]
        return pa.table({
            "doc_id": block_texts["doc_id"], "held_out": block_texts["held_out"],
            "n_tokens": pa.array([len(r) for r in rows], pa.int64()),
            "n_known": pa.array([int(np.count_nonzero(counts[r])) for r in rows], pa.int64()),
            "base_score": pa.array([float(base[r].sum()) for r in rows], pa.float64()),
            "within": pa.array([float(within[r].sum()) for r in rows], pa.float64()),
            "symbols": pa.array([symbols[r].tobytes() for r in rows], pa.binary()),
        })

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(words.groupBy("part")).applyInArrow(
        look_up, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, within double, symbols binary"
    )


class Chain:
    """Parameters of the hidden Markov chain over symbols."""

    def __init__(self, start: np.ndarray, middle: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.middle, self.moves, self.emits = start, middle, moves, emits  # emits: symbol x state

    @classmethod
    def first(cls, prior: np.ndarray, states: int, seed: int) -> Chain:
        """States that emit the corpus's symbols with some noise, and tend to stay."""
        noise = np.exp(np.random.default_rng(seed).normal(0, 0.5, (len(prior), states)))
        emits = prior[:, None] * noise
        moves = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        even = np.full(states, 1 / states)
        return cls(even, even, moves, emits / emits.sum(0))

    def log_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each symbol sequence, by the scaled forward recursion."""
        order = np.argsort([-len(text) for text in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        stream = np.concatenate([texts[i] for i in order]) if len(order) else np.empty(0, np.uint16)
        begins = np.cumsum(lengths) - lengths
        found = np.zeros(len(texts))
        active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
        ahead = np.broadcast_to(self.start, (len(texts), len(self.start)))
        for t, n in enumerate(active):
            joint = ahead[:n] * self.emits[stream[begins[:n] + t]]
            scale = joint.sum(1)
            found[:n] += np.log(scale)
            ahead = (joint / scale[:, None]) @ self.moves
        result = np.empty(len(texts))
        result[order] = found
        return result

    def expected_counts(self, stream: np.ndarray, after_end: np.ndarray, counts: np.ndarray) -> None:
        """Add the expected counts of a (time x lane) trellis to ``counts``.

        Rows of ``counts``: one per symbol, one per state moved from, one for
        text starts.  ``after_end`` marks the first token of each text; a lane
        that begins inside a text starts from the average use of the states.
        """
        steps, lanes = stream.shape
        states = len(self.start)
        start, moves, emits = (x.astype(np.float32) for x in (self.start, self.moves, self.emits))
        forward = np.empty((steps, lanes, states), np.float32)
        scales = np.empty((steps, lanes, 1), np.float32)
        ahead = np.broadcast_to(self.middle.astype(np.float32), (lanes, states))
        for t in range(steps):
            joint = np.where(after_end[t][:, None], start, ahead) * emits[stream[t]]
            scales[t] = joint.sum(1, keepdims=True)
            forward[t] = joint / scales[t]
            ahead = forward[t] @ moves
        behind = np.ones((lanes, states), np.float32)
        moved = np.zeros((states, states))
        for t in range(steps - 1, -1, -1):
            used = forward[t] * behind
            if t:
                arrived = emits[stream[t]] * behind / scales[t]
                first = after_end[t][:, None]
                moved += forward[t - 1].T @ np.where(first, 0, arrived)
                behind = np.where(first, 1, arrived @ moves.T)
            forward[t] = used
        weights = forward.reshape(-1, states)
        flat = stream.ravel()
        for k in range(states):
            counts[:SYMBOLS, k] += np.bincount(flat, weights[:, k], SYMBOLS)
        counts[SYMBOLS:SYMBOLS + states] += moved * self.moves
        counts[-1] += weights[after_end.ravel()].sum(0)

    def improved(self, counts: np.ndarray, prior: np.ndarray) -> Chain:
        """Parameters from summed expected counts; the corpus's own symbol shares smooth the states."""
        states = len(self.start)
        emits = counts[:SYMBOLS] + 100 * prior[:, None]
        moves = counts[SYMBOLS:SYMBOLS + states] + 1
        start, middle = counts[-1] + 1, counts[:SYMBOLS].sum(0) + 1
        return Chain(start / start.sum(), middle / middle.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def _expected_counts(encoded: DataFrame, chain: Chain) -> np.ndarray:
    """One Baum-Welch pass over all learned texts; only sums by symbol reach the driver."""
    states = len(chain.start)
    columns = [f"s{k}" for k in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SYMBOLS + states + 1, states))

        def add(stream: np.ndarray, begins: np.ndarray, steps: int) -> None:
            chain.expected_counts(stream.reshape(-1, steps).T, begins.reshape(-1, steps).T, counts)

        stream, begins = np.empty(0, np.uint16), np.empty(0, bool)
        for batch in batches:
            texts = [np.frombuffer(symbols.as_py(), np.uint16) for symbols in batch.column(0)]
            new = np.zeros(sum(map(len, texts)), bool)
            new[np.cumsum([0, *map(len, texts[:-1])])] = True
            stream, begins = np.concatenate([stream, *texts]), np.concatenate([begins, new])
            size = STRETCH * LANES
            while len(stream) >= size:
                add(stream[:size], begins[:size], STRETCH)
                stream, begins = stream[size:], begins[size:]
        whole = len(stream) // STRETCH * STRETCH
        if whole:
            add(stream[:whole], begins[:whole], STRETCH)
        if len(stream) > whole:
            add(stream[whole:], begins[whole:], len(stream) - whole)
        used = np.flatnonzero(counts.any(1))
        yield pa.record_batch([pa.array(used, pa.int64()), *(pa.array(counts[used, k]) for k in range(states))], ["row", *columns])

    parts = encoded.where("not held_out").select("symbols").mapInArrow(count, "row long, " + ", ".join(f"{c} double" for c in columns))
    summed = parts.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).collect()
    counts = np.zeros((SYMBOLS + states + 1, states))
    for row, *values in summed:
        counts[row] = values
    return counts


def score_texts(
    docs: DataFrame, held_out, states: int = 8, rounds: int = 8, seed: int = 7, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every row of ``docs``, learning from those where the column ``held_out`` is false.

    Tokens are the lower-cased (A-Z) words and one end per text.  Returns
    doc_id, held_out, n_tokens, n_known (tokens that occur in the learned
    texts), train_tokens, base_score (log10 under smoothed word frequencies
    alone) and score (log10 under the model).  NULL and empty texts consist of
    the end alone; a NULL ``held_out`` counts as held out; repeated rows each
    count; other columns are ignored.  Words outside the learned texts share
    the probability of one unseen word, per symbol as in the base score.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    tokenised = stored(_tokenised(rows), "tokens")
    words = tokenised.where("kind = 1").select("block", "word", "number", "n")
    counts = stored(words.where("n > 0").groupBy("word").agg(F.sum("n").alias("c")), "words")
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = F.coalesce(F.col("c"), F.lit(0)) >= max(1, math.ceil(n_all * FREQUENT))
    ending = F.expr("substring(word, -3, 3)")
    symbol = F.when(frequent, F.pmod(F.xxhash64("word"), F.lit(SHARED))).otherwise(SHARED + F.pmod(F.xxhash64(ending), F.lit(SHARED))).cast("int")
    inside = np.full(SYMBOLS, SMOOTHING)
    for number, tokens, kinds in counts.groupBy(symbol.alias("symbol")).agg(F.sum("c"), F.count("*")).collect():
        inside[number] += tokens + SMOOTHING * kinds
    counted = words.join(counts, "word", "left").select(F.col("block").alias("part"), "number", F.coalesce("c", F.lit(0)).alias("c"), symbol.alias("symbol"))
    texts = tokenised.where("kind = 0").select("block", "doc_id", "held_out", "tokens")
    encoded = stored(_with_symbols(texts, counted, n_all, n_distinct, inside), "symbols")
    prior = inside / inside.sum()
    chain = Chain.first(prior, states, seed)
    for _ in range(rounds):
        chain = chain.improved(_expected_counts(encoded, chain), prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = [np.frombuffer(one.as_py(), np.uint16) for one in batch.column("symbols")]
            scores = batch.column("within").to_numpy() + chain.log_likelihood(symbols) / math.log(10)
            kept = [batch.column(name) for name in names[:4]]
            yield pa.record_batch([*kept, pa.array([n_all] * len(batch), pa.int64()), batch.column("base_score"), pa.array(scores)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
