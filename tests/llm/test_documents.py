"""Operators on documents, compared with plain single-machine versions on small made-up texts."""

import hashlib
import itertools
import math
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sunledger.llm import exact_dedup, language_model, simhash, source_mixing, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, source string, n long, low long, part string"  # extra names that operators also use
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def made_up_docs(spark, texts, sources=None):
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    return spark.createDataFrame([(i, t, s, 1, 2, "x") for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def random_text(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def odd_texts():
    long = random_text(1, 30_000)
    return ["", None, " \t\n", "one", "one  two", "ONE TWO", "onetwo", long, long + " ", long[:-6], random_text(2, 60), "é à 漢字", "é"]


def test_exact_duplicates_match_plain_grouping(spark, odd_texts):
    found = {r[0]: r[1:] for r in rows(exact_dedup.exact_duplicates(made_up_docs(spark, odd_texts)))}
    groups = {}
    for i, text in enumerate(odd_texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    assert len(found) == len(odd_texts)
    for plain, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(odd_texts[i] or ""), i))
        for i in ids:
            assert found[i] == (keep, len(ids), i == keep, hashlib.sha256(plain.encode()).hexdigest())


def test_large_group_of_copies_is_compared_in_runs(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    found = exact_dedup.exact_duplicates(docs)
    assert found.agg(F.min("group_size"), F.max("keep_id"), F.count_if("kept")).first() == (500, 0, 1)


def test_chunk_hashes_combine_in_any_grouping():
    data = random_text(3, 40_000).encode()
    cuts = [0, 1, 70, 5000, 65_000, 130_000, len(data)]
    pieces = [exact_dedup.fingerprint(data[a:b]) for a, b in zip(cuts, cuts[1:])]
    left = pieces[0]
    for piece in pieces[1:]:
        left = exact_dedup.combine(left, piece)
    right = pieces[-1]
    for piece in reversed(pieces[:-1]):
        right = exact_dedup.combine(piece, right)
    assert left == right == exact_dedup.fingerprint(data)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    base = random_text(4, 400).split()
    texts = list(odd_texts)
    for i in range(40):  # a chain of small edits
        base[i * 9] = f"edit{i}"
        texts.append(" ".join(base))
    prints = [plain_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = [new if c == old else c for c in component]
    found = sorted(rows(simhash.near_duplicate_groups(made_up_docs(spark, texts))))
    assert found == [(i, f"{p:016x}", component[i]) for i, p in enumerate(prints)]
    assert len(set(component)) < len(set(prints))


def test_near_duplicates_broadcast_no_fingerprints(spark, capsys):
    docs = made_up_docs(spark, [random_text(i, 30) for i in range(50)])
    simhash.close_fingerprints(simhash.fingerprints(docs)).explain()
    simhash.near_duplicate_groups(docs).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_mix_meets_targets_and_repeats(spark):
    sources = ["a"] * 50 + ["b"] * 5 + ["c"] * 20 + [None] * 10 + ["d"]
    texts = [random_text(i, 40 + i * 7) for i in range(len(sources) - 1)] + [None]
    docs = made_up_docs(spark, texts, sources)
    found = rows(source_mixing.mix_sources(docs, block_words=16))
    assert sorted(found) == sorted(rows(source_mixing.mix_sources(docs.repartition(5), block_words=16)))
    size = {s: sum(len((t or "").split()) for t, o in zip(texts, sources) if o == s) for s in ("a", "b", "c", "d", None)}
    weight = dict(zip(("a", "b", "c", "d", None), (1, 2, 3, 1, 2)))
    target, capped = {}, set()
    while True:  # share the excess anew until no source is above its limit
        rest = sum(size.values()) - sum(3 * size[s] for s in capped)
        open_weight = sum(weight[s] for s in size if s not in capped)
        target = {s: 3 * size[s] if s in capped else rest * weight[s] / open_weight for s in size}
        above = {s for s in size if target[s] > 3 * size[s]}
        if not above:
            break
        capped |= above
    taken = dict.fromkeys(size, 0)
    for doc_id, words, source_size, wanted, got in found:
        source = sources[doc_id]
        assert (words, source_size) == (len((texts[doc_id] or "").split()), size[source])
        assert math.isclose(wanted, target[source]) and 0 <= got <= 3 * words
        taken[source] += got
    assert all(abs(taken[s] - target[s]) <= 64 for s in size), (taken, target)


def test_mix_gives_small_sources_their_whole_target(spark):
    sizes = [200_000, *(20, 300, 900) * 30]
    docs = made_up_docs(spark, ["w " * size for size in sizes], [f"s{i:03}" for i in range(len(sizes))])
    found = rows(source_mixing.mix_sources(docs).select("doc_id", "target", "taken"))
    assert len(found) == len(sizes) and {target / sizes[i] for i, target, _ in found if i} == {3}
    short = {i: (target, taken) for i, target, taken in found if taken != round(target)}
    assert not short
    slots = rows(source_mixing.schedule(source_mixing.source_targets(docs.select("source", F.regexp_count("text", F.lit("w")).alias("size")))).select("slot"))
    assert len(set(slots)) == len(slots)


def test_repeated_passages_keep_the_first(spark):
    shared = "This passage stands in several texts, word for word. It has more than twenty-five words in all, so that it counts. Here is a third sentence."
    texts = ["Own words first. " + shared, "Other start and " + shared.lower() + " Own end.", "Clean text. Yes.", "Clean text. Yes.", None, "", shared + "\n" + shared]
    docs = made_up_docs(spark, texts)
    found = substring_dedup.repeated_passages(docs, min_words=15)
    assert {r[0] for r in rows(found)} == {1, 6}
    for doc_id, start, end, n_words, kept_id, kept_start in rows(found):
        cut = texts[doc_id][start:end].lower().split()
        assert kept_id == 0 and len(cut) == n_words
        assert texts[0].lower()[kept_start:].split()[:5] == cut[:5]
    left = dict(substring_dedup.remove_passages(docs, found).select("doc_id", "text").collect())
    assert left[0] == texts[0] and left[6] == "" and left[4] is None and "third" not in left[1] and left[1].endswith("Own end.")


@pytest.mark.parametrize("around", [12, 300])
def test_repeated_passages_reach_into_sentences(spark, around):
    before, after = random_text(5, around), random_text(6, around)
    shared = f"{before} ends here. Only this sentence is whole. Then {after}"
    texts = [f"First text {shared} as it was.", f"Another one, {shared.upper()} but not so.", "Only this sentence is whole. Nothing else."]
    docs = made_up_docs(spark, texts)
    (found,) = rows(substring_dedup.repeated_passages(docs))
    start = texts[1].index(shared.upper())
    assert found == (1, start, start + len(shared), len(shared.split()), 0, texts[0].index(shared))


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(0)
    chain = language_model.Chain.first(np.full(language_model.SYMBOLS, 1 / language_model.SYMBOLS), 3, 0)
    chain.start = np.array([0.5, 0.3, 0.2])
    texts = [rng.integers(0, 9, n).astype(np.uint16) for n in (1, 5, 3)]
    for text, found in zip(texts, chain.log_likelihood(texts)):
        paths = itertools.product(range(3), repeat=len(text))
        total = sum(
            chain.start[p[0]] * math.prod(chain.moves[a, b] for a, b in zip(p, p[1:])) * math.prod(chain.emits[s, k] for s, k in zip(text, p))
            for p in paths
        )
        assert math.isclose(found, math.log(total), rel_tol=1e-9)


def test_language_model_beats_word_frequencies_on_unseen_texts(spark):
    halves = WORDS[:10], WORDS[10:]  # two made-up languages
    texts = [" ".join(np.random.default_rng(i).choice(halves[i % 2], 60)) for i in range(400)] + ["", None, "unseen words", "Alpha x"]
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    found = rows(language_model.score_texts(made_up_docs(spark, texts), held_out, states=4, rounds=6).orderBy("doc_id"))
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    unseen = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = {}
    for words, out in zip(tokens, unseen):
        for word in words if not out else ():
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, (doc_id, out, n, known, learned, base, score) in enumerate(found):
        expected = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[i])
        assert (doc_id, out, n, known, learned) == (i, unseen[i], len(tokens[i]), sum(w in counts for w in tokens[i]), total)
        assert math.isclose(base, expected, rel_tol=1e-9) and score <= 0
    assert sum(r[6] for r in found if r[1]) > 0.9 * sum(r[5] for r in found if r[1])


def test_toxicity_sees_through_disguises(spark):
    # Made-up insults in made-up texts; every third toxic text disguises them.
    insults = ["nitwit", "dumbbell"]
    disguised = ["n1tw1t", "n i t w i t", "dumbb3ll", "niiiitwit"]
    texts, toxic = [], []
    for i in range(300):
        words = random_text(i, 40).split()
        if bad := i % 4 == 0:
            words[7] = disguised[i // 12 % 4] if i % 3 == 0 else insults[i // 4 % 2]
        texts.append(" ".join(words))
        toxic.append(int(bad))
    docs = made_up_docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([*enumerate(toxic), (3, None)], "doc_id long, toxic int")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity.score_toxicity(docs, labels, learn=~held_out).select("doc_id", "score", "predicted")
    found = {r[0]: r[1:] for r in rows(scored)}
    assert len(found) == 302 and all(0 <= score <= 1 and (score >= 0.7) == bool(p) for score, p in found.values())
    assert found[300] == found[301] and found[300][1] == 0
    assert sum(found[i][1] == toxic[i] for i in range(300)) >= 295


def test_disguises_at_word_ends_and_in_doubled_letters():
    # Made-up insults and disguises, among ordinary words.
    text = " ".join(["the boss is a nitwit and an idiot", "la casa de la hello coffee committee address"] * 300).encode()
    codes = np.concatenate([[0, 0], toxicity.CODE_OF_BYTE[np.frombuffer(text, np.uint8)], [0]])
    counts = np.zeros((toxicity.CODES,) * 3)
    np.add.at(counts, (codes[:-2], codes[1:-1], codes[2:]), 1)
    restorer = toxicity.Restorer(counts)
    meant = {
        "bo$$": "boss", "nitw**": "nitwit", "n***": "n***", "iiddiioott": "idiot", "i" * 60 + "diot": "idiot", "idiot!!": "idiot",
        "de%%%": "de", "casa$": "casa", "hello": "hello", "coffee,": "coffee", "committee": "committee", "address": "address",
    }
    assert {word: toxicity.plain_word(word, restorer) for word in meant} == meant


def test_empty_tables_give_no_rows(spark):
    docs = made_up_docs(spark, ["x"]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (
        exact_dedup.exact_duplicates(docs), simhash.near_duplicate_groups(docs), source_mixing.mix_sources(docs),
        substring_dedup.repeated_passages(docs), language_model.score_texts(docs, F.lit(False), rounds=1),
        toxicity.score_toxicity(docs, labels, learn=F.lit(True)),
    ):
        assert result.count() == 0


def test_null_ids_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, None)], "doc_id long, text string").withColumn("source", F.lit(None).cast("string"))
    labels = spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, toxic int")
    assert sorted(rows(exact_dedup.exact_duplicates(docs).select("keep_id", "group_size")), key=str) == [(1, 3), (1, 3), (1, 3), (None, 1)]
    assert simhash.near_duplicate_groups(docs).where("component_id = 1").count() == 3
    assert source_mixing.mix_sources(docs).agg(F.sum("taken")).first()[0] == 12
    assert language_model.score_texts(docs, F.lit(False), rounds=1).count() == 4
    assert toxicity.score_toxicity(docs, labels, learn=F.lit(True)).count() == 4
