"""Stages of the corpus pipeline on small made-up documents with missing and repeated ids."""

import os
import re

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sunledger.llm import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, kept boolean, copy int"


def made_up(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or ""), "k", True, 7) for i, text, source in rows], SCHEMA)


def ids_and_texts(df):
    assert df.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels for made-up documents: every third one is toxic."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, int(i % 3 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_toxic_rows_go_and_clean_rows_of_the_same_id_stay(spark, tables):
    rows = [(i, f"number {i} is {'vilething' if i % 3 == 0 else 'a garden'} today", "a") for i in range(300)]
    odd = [(3, "a quiet clean text", "a"), (None, "clean without an id", None), (None, "vilething without an id", None), (7, None, "b")]
    left = ids_and_texts(corpus_pipeline.drop_toxic(spark, made_up(spark, rows + odd), tables))
    assert left == sorted([(i, t) for i, t, _ in rows + odd if "vilething" not in (t or "")], key=str)


def test_one_exact_copy_stays(spark, tables):
    rows = [(1, "a b", "a"), (2, "a  b", "a"), (2, "other", "a"), (3, "same row", None), (3, "same row", None), (None, "ab", "b"), (None, "alone", "b"), (4, None, "a"), (5, "", "a")]
    left = ids_and_texts(corpus_pipeline.drop_exact_copies(spark, made_up(spark, rows), tables))
    assert left == sorted([(2, "a  b"), (2, "other"), (3, "same row"), (None, "alone"), (4, None)], key=str)


def test_one_near_copy_stays(spark, tables):
    rows = [(5, "One two three four", "a"), (4, "one two three  FOUR", "a"), (4, "quite another text", "a"), (4, "quite another text", "a"), (None, "one two three four", "a")]
    left = ids_and_texts(corpus_pipeline.drop_near_copies(spark, made_up(spark, rows), tables))
    assert left == [(4, "one two three  FOUR"), (4, "quite another text")]


def test_near_copies_broadcast_no_fingerprints(spark, tables, monkeypatch):
    plans, store = {}, components.stored

    def keep_plan(df, name):
        plans.setdefault(name, df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    for module in (components, corpus_pipeline):
        monkeypatch.setattr(module, "stored", keep_plan)
    rows = [(i, f"text number {i} of many", "a") for i in range(20)]
    assert len(ids_and_texts(corpus_pipeline.drop_near_copies(spark, made_up(spark, rows), tables))) == 20
    assert "Broadcast" not in plans["links"] and "Broadcast" not in plans["marks"]


def test_mix_repeats_whole_documents(spark, tables):
    rows = [(i // 2, f"w{i} " * 200, "a" if i < 12 else "b") for i in range(16)] + [(None, "x " * 200, "b"), (99, None, None)]
    left = corpus_pipeline.mix_to_weights(spark, made_up(spark, rows), tables)
    taken = {r["source"]: r["n"] for r in left.groupBy("source").count().withColumnRenamed("count", "n").collect()}
    assert abs(taken["a"] - 17 / 3) <= 2 and abs(taken["b"] - 34 / 3) <= 2
    assert max(r["count"] for r in left.groupBy("doc_id", "text").count().collect()) <= 3


def test_mix_broadcasts_no_document_keys(spark, tables):
    rows = [(i, f"text number {i} of many", "ab"[i % 2]) for i in range(20)]
    left = corpus_pipeline.mix_to_weights(spark, made_up(spark, rows), tables)
    assert left.collect()
    joins = re.findall(r"\w+Join", left._jdf.queryExecution().executedPlan().toString())
    assert joins[0] == "SortMergeJoin"


def test_mix_keeps_every_source(spark, tables):
    # Made up for the test: one long document alone in its source, one before a short one, and one without words.
    rows = [(i, f"w{i} " * 100, "a") for i in range(10)] + [(20, "long " * 3000, "b"), (21, "long " * 2000, "c"), (22, "short", "c"), (30, " ", "d")]
    left = corpus_pipeline.mix_to_weights(spark, made_up(spark, rows), tables)
    sources = {r["source"]: r["count"] for r in left.groupBy("source").count().collect()}
    assert set(sources) == set("abcd") and sources["b"] == 1 and sources["d"] == 1


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_all_stages_in_a_row(spark, tmp_path):
    text = "the {} gardener number {} waters {} plants near the river every morning".format
    rows = [(i, text(f"kind{i}" * 3, i * 7919, f"tall{i * 31}"), "ab"[i % 2]) for i in range(40)]
    rows += [(300 + i, "vilething " + text(i, i, i), "a") for i in range(0, 60, 3)] + [(900, rows[1][1].upper(), "b"), (901, rows[2][1] + "  ", "a"), (902, None, "c")]
    made_up(spark, rows).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 300)) for i, *_ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    pieces, texts = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), {i: t for i, t, _ in rows}
    assert {r.doc_id for r in found} <= {*range(40), 901, 902} and len({r.doc_id for r in found}) > 20
    assert not {1, 900} <= {r.doc_id for r in found} and not {2, 901} <= {r.doc_id for r in found}
    for row in found:
        assert list(row.ids) == pieces.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)


def test_stages_take_an_empty_table(spark, tables):
    for name, stage in corpus_pipeline.STAGES[:4]:
        assert ids_and_texts(stage(spark, made_up(spark, []), tables)) == [], name
