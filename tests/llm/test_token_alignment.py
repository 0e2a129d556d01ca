"""Aligning two tokenizers, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sunledger.llm import token_alignment
from sunledger.llm.subwords import byte_tokenizer

WORDS = ["the", " inverter", " 12.5", "\n", "  ", "é漢字", "😀", "<|endoftext|>", "ing", "'s", " <s>", "\t", " of", "x" * 9]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@cache
def libraries(tokenizer_file, model_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    with open(tokenizer_file, encoding="utf-8") as file:
        return tokenizer, byte_tokenizer(file.read()).raw, SentencePieceProcessor(model_file=model_file)


def plain_groups(text, files):
    """Groups of one text by walking over the tokens of the original libraries."""
    a, raw, b = libraries(*files)
    data = (" " + (text or "")).encode()
    sides, ends = [], []
    for ids, spell in (
        (a.encode(" " + (text or ""), add_special_tokens=False).ids, raw.__getitem__),
        (b.encode(text or ""), lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()),
    ):
        if b"".join(map(spell, ids)) != data:
            return []
        sides.append(ids)
        ends.append(np.cumsum([len(spell(i)) for i in ids]).tolist())
    groups, start = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = [ends[0].index(end) + 1, ends[1].index(end) + 1]
        groups.append((sides[0][start[0]:stop[0]], sides[1][start[1]:stop[1]]))
        start = stop
    return groups


def grouped(row):
    parts = []
    for ids, sizes in (([*memoryview(row[f"{side}_{part}"]).cast("i")] for part in ("ids", "sizes")) for side in "ab"):
        ends = np.cumsum([0, *sizes])
        assert ends[-1] == len(ids)
        parts.append([ids[start:end] for start, end in zip(ends, ends[1:])])
    return list(zip(*parts))


def texts():
    rng = random.Random(4)
    made = {i: "".join(rng.choices(WORDS, k=rng.randint(1, 30))) for i in range(300)}
    return made | {400: None, 401: "", 402: "a ▁ b", 403: " ", 404: "x", 405: "▁", 406: "".join(rng.choices(WORDS, k=1500)), 407: "y" * 2000 + " end"}


@pytest.mark.parametrize("range_bytes", [20, 500, 1 << 16])
def test_groups_match_a_walk_over_both_libraries(spark, files, range_bytes):
    docs = texts()
    table = spark.createDataFrame([(i, text, 1) for i, text in docs.items()], "doc_id long, text string, row int")
    found = token_alignment.align_documents(table, *files, range_bytes=range_bytes).collect()
    assert sorted(row["doc_id"] for row in found) == sorted(docs)
    for row in found:
        assert grouped(row) == plain_groups(docs[row["doc_id"]], files), docs[row["doc_id"]]


def test_fragments_join_in_any_order():
    rng = np.random.default_rng(1)

    def fragment():
        sizes = rng.integers(0, 4, (2, rng.integers(1, 5)))
        return token_alignment.Fragment(*(rng.integers(0, 99, n) for n in sizes.sum(1)), *sizes)

    for _ in range(200):
        one, two, three = fragment(), fragment(), fragment()
        left = token_alignment.joined(token_alignment.joined(one, two), three)
        right = token_alignment.joined(one, token_alignment.joined(two, three))
        assert all(map(np.array_equal, left, right))


def test_link_counts_and_digests(spark, files):
    docs = texts()
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    groups = {i: plain_groups(text, files) for i, text in docs.items()}
    counts = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    aligned = token_alignment.align_documents(table, *files).persist()
    for doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, digest in token_alignment.describe_alignment(aligned).collect():
        links = [(a[-1], b[-1]) for a, b in groups[doc_id]]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups[doc_id])
        assert (n_a, n_b) == tuple(sum(len(side[i]) for side in groups[doc_id]) for i in (0, 1))
        assert n_groups == n_links == len(links)
        assert (n_best, count_sum) == (sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links))
        assert digest == (hashlib.sha256(written.encode()).hexdigest() if written else "")


def test_repeated_rows_and_no_rows(spark, files):
    table = spark.createDataFrame([(1, "sun " * 30)] * 2 + [(None, None)], "doc_id long, text string").withColumn("part", F.lit("x"))
    found = token_alignment.align_documents(table, *files, range_bytes=50)
    rows = token_alignment.describe_alignment(found).orderBy("doc_id").collect()
    assert [(row["doc_id"], row["n_groups"]) for row in rows] == [(None, 0), (1, rows[1]["n_groups"]), (1, rows[1]["n_groups"])] and rows[1]["n_groups"] >= 30
    assert token_alignment.describe_alignment(token_alignment.align_documents(table.limit(0), *files)).count() == 0
