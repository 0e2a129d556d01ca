"""Packing documents into sequences, on small made-up rows."""

import os
import random
import struct
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from sunledger.llm import cutting_stock, packing


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def every_pattern(size):
    return (np.array(copies) for copies in product(*(range(size // (i + 1) + 1) for i in range(size))) if 0 < np.array(copies) @ np.arange(1, size + 1) <= size)


def test_no_pattern_of_all_can_improve_the_relaxed_solution():
    counts = np.array([3.0, 5, 0, 9, 4, 0, 7, 2])
    costs, stream = cutting_stock.fill_costs(8), np.arange(1, 9) / 2
    columns, uses, prices = cutting_stock.relaxed_solution(counts, costs, stream)
    covered, cost = np.zeros(8), 0.0
    for i, (column, use) in enumerate(zip(columns, uses)):
        covered += use * (np.eye(8)[i] if column is None else column)
        cost += use * (stream[i] if column is None else costs[int(column @ np.arange(1, 9))])
    assert np.allclose(covered, counts, atol=0.01)
    # Prices no pattern exceeds bound the cost of every solution from below.
    assert all(prices @ copies <= costs[int(copies @ np.arange(1, 9))] + 1e-6 for copies in every_pattern(8))
    assert (prices <= stream + 1e-6).all() and prices @ counts == pytest.approx(cost, abs=0.1)


@pytest.mark.parametrize("kind", ["mixed", "large", "one length", "tiny", "none"])
def test_patterns_fill_sequences_with_documents_there_are(kind):
    rng = np.random.default_rng(3)
    lengths = {
        "mixed": rng.integers(1, 1024, 20000), "large": rng.integers(513, 1024, 5000), "one length": np.full(3000, 300),
        "tiny": np.full(5000, 1), "none": np.empty(0, int),
    }[kind]
    counts, used = np.bincount(lengths, minlength=1024), Counter()
    for pattern in cutting_stock.plan_patterns(counts, 1024):
        fill = sum(length * copies for length, copies in pattern.copies.items())
        assert pattern.times > 0 and fill <= 1024 and fill & (fill - 1) == 0
        used.update({length: copies * pattern.times for length, copies in pattern.copies.items()})
    assert all(used[length] <= counts[length] for length in used)
    if kind == "mixed":
        assert sum(used.values()) > 0.9 * len(lengths)


def check_packing(rows, docs, tokenizer, capacity):
    pieces, sequences = {}, {}
    for doc_id, start, length, ids, doc_tokens, sequence, offset in rows:
        assert len(ids) == 4 * length > 0
        pieces.setdefault(doc_id, []).append((start, ids, doc_tokens))
        sequences.setdefault(sequence, []).append((offset, length))
    assert set(pieces) == set(docs)
    for doc_id, text in docs.items():
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = sorted(pieces[doc_id])
        assert [start for start, *_ in parts] == list(np.cumsum([0, *(len(ids) // 4 for _, ids, _ in parts[:-1])]))
        assert list(struct.unpack(f"<{len(expected)}I", b"".join(ids for _, ids, _ in parts))) == expected
        assert {tokens for *_, tokens in parts} == {len(expected)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity and end & (end - 1) == 0
    return sum(len(parts) > 1 for parts in pieces.values())


def test_every_token_has_one_place_and_nothing_is_padded(spark, tokenizer_file):
    rng = random.Random(2)
    words = ["sun", " panel", "\n\n", "  ", "é漢", "<|endoftext|>", " 12", "'s"]
    docs = {i: "".join(rng.choices(words, k=rng.choice([1, 5, 40, 90, 400]))) for i in range(1500)}
    docs |= {2000: None, 2001: "", 2002: " a" * 127, 2003: " a" * 5000, **{i: "" for i in range(3000, 3400)}}
    table = spark.createDataFrame([(i, text, 1) for i, text in docs.items()], "doc_id long, text string, part int").repartition(5)
    found = packing.pack_documents(table, tokenizer_file, capacity=128).collect()
    cut = check_packing(found, docs, Tokenizer.from_file(tokenizer_file), 128)
    long = sum(len(Tokenizer.from_file(tokenizer_file).encode(text or "").ids) >= 128 for text in list(docs.values())[:20])
    assert long and cut < 0.6 * len(docs)


def test_repeated_rows_few_rows_and_no_rows(spark, tokenizer_file):
    table = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, None)], "doc_id long, text string")
    found = packing.pack_documents(table, tokenizer_file).collect()
    assert sum(row["length"] for row in found) == 7
    assert Counter(row["doc_id"] for row in found if row["start"] == 0) == {1: 2, None: 1}
    assert packing.pack_documents(table.limit(0), tokenizer_file).count() == 0
