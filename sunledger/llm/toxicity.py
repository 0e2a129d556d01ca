"""Toxicity of texts, seen through disguised spellings.

A noisy channel turns letters into look-alikes, spaces them out or repeats
them.  Viterbi search over the letters a disguised word may stand for, under
a character language model of the corpus, restores what was meant.  The
restored words are then scored by what labelled texts tell about them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.storage import stored

# Codes of the character model: 0 ends a word, 1-26 are a-z, 27 is any other letter.
LETTERS = "abcdefghijklmnopqrstuvwxyz"
CODES = 28
CODE_OF_BYTE = np.zeros(256, np.int32)
CODE_OF_BYTE[[ord(c) for c in LETTERS]] = range(1, 27)
CODE_OF_BYTE[[ord(c) for c in LETTERS.upper()]] = range(1, 27)
CODE_OF_BYTE[128:] = 27

# Letters that a character may stand for; "" means it only separates letters.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "¡": "i",
    "*": LETTERS, "#": LETTERS, "%": LETTERS, ".": "", "-": "", "_": "", "'": "", "~": "", "^": "", "/": "", ",": "",
}
SWAP_COST = 0.5  # natural log units a look-alike costs
GUESS_COST = 3.0  # for a character that may be any letter
DOUBLE_COST = 3.0  # for a letter written twice that is meant once
NOISE_COST = 3.5  # for a symbol at the end that is no letter; an exclamation mark costs less
MASKS = "*#%"
MOST_MASKS = 12
# Letters apart from each other.  An asterisk stands for a letter or, before another letter, separates two.
SPACED = re.compile(
    rb"(?<![^\s])[A-Za-z0-9@$!|*+](?:[ ._-]{1,2}[A-Za-z0-9@$!|*+]|(?:\*{1,2}|[ ._-]\*|\*[ ._-])[A-Za-z0-9@$!|+]){3,}(?![^\s])"
)
EDGES = ".,;:!?\"'()[]{}<>*#%&$-_~^/…«»„“”’"
REPEATED = re.compile(r"([^\W\d_])\1").search
RUNS = re.compile(r"(.)\1+", re.DOTALL)
SYMBOLS_AT_END = re.compile(r"(?<![@$|+!€£*#%])[@$|+!€£*#%]+$").search
DISGUISED_START = re.compile(r"[(\"']*[@$!|][^\W\d_]").match
PREFIXES = (4, 5, 6)
WORDS_CACHED = 1 << 17
MOST_FEATURES = 20_000


def character_counts(texts: DataFrame) -> np.ndarray:
    """How often each run of three characters occurs in the whole column ``text`` (binary)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CODES**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                data = text.as_py()
                for start in range(0, len(data), 1 << 20):
                    codes = CODE_OF_BYTE[np.frombuffer(data[start:start + (1 << 20) + 2], np.uint8)]
                    codes = np.concatenate([[0, 0], codes, [0]]) if len(data) <= 1 << 20 else codes
                    counts += np.bincount((codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:], minlength=CODES**3)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(counts[used])], ["run", "n"])

    counts = np.zeros(CODES**3)
    for run, n in texts.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n")).collect():
        counts[run] = n
    return counts.reshape(CODES, CODES, CODES)


class Restorer:
    """Finds the likeliest plain spelling of disguised words."""

    def __init__(self, counts: np.ndarray):
        single = counts.sum((0, 1)) + 1
        pair = counts.sum(0) + 5 * single / single.sum()
        pair = pair / pair.sum(1, keepdims=True)
        triple = counts + 5 * pair
        cost = -np.log(triple / triple.sum(2, keepdims=True))
        self.cost = cost.tolist()
        # The likeliest ends of so many unknown letters after any two, and the first letter of each.
        ends, letters = [cost[:, :, 0]], [np.zeros((CODES, CODES), int)]
        for _ in range(MOST_MASKS):
            ahead = cost[:, :, 1:27] + ends[-1][None, :, 1:27]
            ends.append(ahead.min(2))
            letters.append(ahead.argmin(2) + 1)
        self.ends, self.letters = [e.tolist() for e in ends], [l.tolist() for l in letters]

    def restore(self, word: str, spaced: bool = False) -> str:
        """Viterbi search over the letters ``word`` may stand for.

        A run of one letter may stand for one or two.  Symbols at the end are
        letters or noise, whichever is likelier.  ``spaced`` text may hold
        several words, so a word may end after any letter.
        """
        symbols = SYMBOLS_AT_END(word)
        tail = symbols.start() if symbols else len(word)
        body = word.rstrip(MASKS) if tail else word
        masks = len(word) - len(body)
        noise = [0.0]  # of the last symbols, by their number
        for char in reversed(word[tail:]):
            noise.append(noise[-1] + (1.0 if char == "!" else NOISE_COST))
        whole, word = len(word), body
        readings: list[tuple[float, str]] = []
        best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        cost = self.cost
        at = 0
        while at < len(word):
            if at >= tail:
                readings += [(spent + (cost[a][b][0] if b else 0) + noise[whole - at], text) for (a, b), (spent, text) in best.items()]
            char = word[at]
            run = 1
            while at + run < len(word) and word[at + run] == char:
                run += 1
            at += run
            letters = char if char in LETTERS else LOOK_ALIKES.get(char, char if char.isalpha() else "")
            if not letters:
                continue
            price = 0.0 if letters == char else SWAP_COST if len(letters) < 3 else GUESS_COST
            times = range(1, min(run, 2) + 1)
            once = DOUBLE_COST if run == 2 else 0.0
            if len(letters) > 3:  # each masked letter may be another one
                times, steps = (1,), min(run, 4)
            else:
                steps = 1
            for _ in range(steps):
                ahead: dict[tuple[int, int], tuple[float, str]] = {}
                for (first, second), (spent, text) in best.items():
                    for letter in letters:
                        code = ord(letter) - 96 if letter in LETTERS else 27
                        a, b, total, grown = first, second, spent + price, text
                        for n in range(1, times[-1] + 1):
                            total += cost[a][b][code]
                            a, b, grown = b, code, grown + letter
                            price_of_n = total + once * (n == 1 and len(times) == 2)
                            if price_of_n < ahead.get((a, b), (math.inf,))[0]:
                                ahead[a, b] = price_of_n, grown
                if spaced:
                    for (a, b), (spent, text) in list(ahead.items()):
                        if b and (ended := spent + cost[a][b][0] + 1) < ahead.get((b, 0), (math.inf,))[0]:
                            ahead[b, 0] = ended, text + " "
                best = ahead
        for (a, b), (spent, text) in best.items():
            readings.append((spent + (cost[a][b][0] if b else 0) + noise[masks], text))
            if 0 < masks <= MOST_MASKS:
                total = spent + GUESS_COST * masks + self.ends[masks][a][b]
                if len(text) < 3:  # too little to guess from: the masked word is a word of its own
                    text += "*" * masks
                else:
                    for left in range(masks, 0, -1):
                        a, b = b, self.letters[left][a][b]
                        text += LETTERS[b - 1]
                readings.append((total, text))
        return min(readings)[1].strip()


def plain_word(word: str, restorer: Restorer) -> str:
    """A lower-cased word without punctuation around it, restored if it looks disguised."""
    bare = word.strip(EDGES)
    inner = word.strip(".,;:?\"'()[]{}")
    if bare.isalpha() and not DISGUISED_START(word):
        if not REPEATED(bare) and not SYMBOLS_AT_END(inner):
            return bare
        inner = inner.lstrip(EDGES)
    if not any(char.isalpha() for char in word) or len(RUNS.sub(r"\1", word)) > 40:
        return bare
    return restorer.restore(inner)


def features(word: str) -> list[str]:
    """A word and its beginnings, which stand for its inflected and compound forms."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)]


def words_of(text: bytes, restorer: Restorer) -> Iterator[str]:
    """Restored words that were written with spaces between their letters."""
    for run in SPACED.finditer(text):
        yield from restorer.restore(re.sub(r"[\s._-]+", "", run[0].decode().lower()), spaced=True).split()


def _bounded_sample(docs: DataFrame, labels: DataFrame, learn: Column, most: int) -> DataFrame:
    """(doc_id, text, toxic, fold) of at most ``most`` labelled texts that may be learned from."""
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(learn & F.col("toxic").isNotNull())
    chosen = chosen.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    fold = F.pmod(F.xxhash64("text"), F.lit(2)).alias("fold")
    return docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic", fold)


def _feature_counts(sample: DataFrame, restorer: Restorer) -> DataFrame:
    """In how many toxic and clean texts of each half (fold 0 and 1) a feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = lru_cache(WORDS_CACHED)(lambda word: features(plain_word(word.decode("utf-8", "replace"), restorer)))
        counts: dict[tuple[int, int], Counter] = {(toxic, fold): Counter() for toxic in (1, 0) for fold in (0, 1)}
        for batch in batches:
            for text, toxic, fold in zip(*(batch.column(name).to_pylist() for name in ("text", "toxic", "fold"))):
                found = {feature for word in set(text.lower().split()) for feature in plain(word)}
                found.update(feature for word in words_of(text, restorer) for feature in features(word))
                counts[int(toxic == 1), fold].update(found)
        names = [name for name in set().union(*counts.values()) if name]
        yield pa.record_batch([pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts.values())], columns)

    columns = ["feature", "toxic0", "toxic1", "clean0", "clean1"]
    counted = sample.mapInArrow(count, "feature string, toxic0 long, toxic1 long, clean0 long, clean1 long")
    return stored(counted.groupBy("feature").agg(*(F.sum(c).alias(c) for c in columns[1:])), "features")


def _word_odds(counts: DataFrame, sizes: dict[str, int], folds: tuple[int, ...]) -> dict[str, float]:
    """Log-odds of the features that are clearly commoner in the toxic texts of these folds, MOST_FEATURES at most."""
    toxic, clean = (sum(F.col(f"{kind}{fold}") for fold in folds) for kind in ("toxic", "clean"))
    n_toxic, n_clean = (sum(sizes[f"{kind}{fold}"] for fold in folds) for kind in ("toxic", "clean"))
    odds = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((clean + 2) / (n_clean + 4))
    strong = counts.select("feature", toxic.alias("toxic"), odds.alias("odds")).where("toxic >= 5 and odds > 1.5")
    return dict(strong.orderBy(F.desc(F.col("odds") * F.col("toxic")), "feature").select("feature", "odds").limit(MOST_FEATURES).collect())


def _evidence(texts: pa.Array, restorer: Restorer, odds: dict[str, float], cache: dict) -> np.ndarray:
    """Per text, of the different features in it: the strongest, the sum and the logarithm of the sum.

    A word counts for its strongest feature only.  ``cache`` keeps what is
    known of words from one call to the next.
    """

    def strongest(word: str) -> str:
        return max(features(word), key=lambda feature: odds.get(feature, 0.0))

    if not cache:
        cache["plain"] = lru_cache(WORDS_CACHED)(lambda word: strongest(plain_word(word.decode("utf-8", "replace"), restorer)))
    found = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        data = text.as_py()
        telling = {*map(cache["plain"], set(data.lower().split())), *map(strongest, words_of(data, restorer))}
        weights = [odds[feature] for feature in telling if feature in odds]
        found[i] = max(weights, default=0.0), sum(weights), math.log1p(sum(weights))
    return found


def _fit(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly regularised."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - toxic) + 0.1 * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.7, most_labelled: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, score (0 to 1) and predicted (1 from ``threshold`` on).

    text_hash is the XXH64 of the text, which tells rows that share an id apart.

    ``labels`` has doc_id and toxic (0 or 1); those for which ``learn`` holds
    are used, ``most_labelled`` of them at most.  How much words tell is
    counted in each half of them and the score is fitted to the other half, so
    that it holds for new texts.  The character model covers all texts.  NULL and empty texts score
    like texts without any telling word; without labels every score is 0.
    Repeated rows stay repeated and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), text.alias("text"))
    restorer = Restorer(character_counts(rows.select("text")))
    sample = stored(_bounded_sample(rows, labels, learn, most_labelled).repartition(8, "doc_id"), "labelled")
    counts = _feature_counts(sample, restorer)
    kinds = {f"{kind}{fold}": (F.col("toxic") == 1) == (kind == "toxic") for kind in ("toxic", "clean") for fold in (0, 1)}
    sizes = sample.agg(*(F.count_if(is_kind & (F.col("fold") == int(name[-1]))).alias(name) for name, is_kind in kinds.items())).first().asDict()
    halves = [_word_odds(counts, sizes, (fold,)) for fold in (0, 1)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches: tuple[dict, dict] = ({}, {})
        for batch in batches:
            for fold in (0, 1):
                part = batch.filter(pa.array([other == fold for other in batch.column("fold").to_pylist()], pa.bool_()))
                found = _evidence(part.column("text"), restorer, halves[1 - fold], caches[fold])
                yield pa.record_batch([part.column("toxic"), *map(pa.array, found.T.copy())], ["toxic", "top", "total", "log_total"])

    measured = sample.mapInArrow(measure, "toxic int, top double, total double, log_total double")
    fitted = np.array(measured.collect(), float).reshape(-1, 4)
    weights = _fit(fitted[:, 1:], fitted[:, 0]) if fitted[:, 0].any() else np.array([-50.0, 0.0, 0.0, 0.0])
    odds = _word_odds(counts, sizes, (0, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict = {}
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = weights[0] + _evidence(part.column("text"), restorer, odds, cache) @ weights[1:]
                chance = 1 / (1 + np.exp(-np.clip(found, -50, 50)))
                predicted = (chance >= threshold).astype(np.int32)
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(chance), pa.array(predicted)],
                    ["doc_id", "text_hash", "score", "predicted"],
                )

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash long, score double, predicted int")
