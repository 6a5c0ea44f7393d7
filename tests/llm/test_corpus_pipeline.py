"""Stages of the corpus pipeline on rows whose doc_id is null or repeated; all texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, decontamination_stage, near_duplicate_stage, repeated_passage_stage
from ridecohort.llm.decontamination import benchmark_hits

SCHEMA = "doc_id long, text string, n_chars long"


def text(name: str, words: int = 40) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


def left(docs) -> list[tuple[int | None, str]]:
    return sorted(((r.doc_id, r.text.strip()) for r in docs.collect()), key=str)


@pytest.mark.parametrize("stage", [near_duplicate_stage, repeated_passage_stage])
def test_a_row_delivered_twice_stays_once(spark, stage):
    rows = [(1, text("a")), (1, text("a")), (1, text("b")), (None, text("a")), (None, text("c")), (None, text("c"))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)
    assert left(stage(spark, docs, "")) == sorted([(1, text("a")), (1, text("b")), (None, text("c"))], key=str)


def test_each_row_is_held_against_the_benchmark_by_its_own_text(spark, scratch):
    spark.createDataFrame([(1, text("item"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, text("a")), (1, text("item")), (None, text("item")), (None, text("b"))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)
    assert left(decontamination_stage(spark, docs, scratch)) == sorted([(1, text("a")), (None, text("b"))], key=str)


def test_rows_without_an_id_keep_the_hits_of_every_block(spark, monkeypatch):
    monkeypatch.setattr("ridecohort.llm.decontamination.BLOCK_ITEMS", 1)
    items = spark.createDataFrame([(i, text(f"item{i}x")) for i in range(3)], "item_id long, text string")
    docs = spark.createDataFrame([(None, text(f"item{i}x")) for i in range(3)], "doc_id long, text string")
    assert sorted(r["items"] for r in benchmark_hits(docs, items).collect()) == [["0"], ["1"], ["2"]]


def test_the_whole_run_keeps_clean_documents_and_all_their_columns(spark, scratch):
    good, bad = "the river turns past quiet farms and ", "$$ ## zz 00 "
    texts = [good + text(f"doc{i}x", 60) + "." for i in range(30)] + [bad * (20 + i) for i in range(30)]
    rows = [(i, t, len(t or ""), "mine", "own", 1.5) for i, t in enumerate([*texts, texts[0], text("item"), None, "", good + text("long", 60_000)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, removed string, own_id string, score double")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", text("item"))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = docs
    for name, stage in STAGES[:-1]:
        stage(spark, left, scratch).write.parquet(f"{scratch}/{name}")
        left = spark.read.parquet(f"{scratch}/{name}")
        assert set(left.columns) == {*docs.columns, "row_key"}
    kept = left.collect()
    assert {r.doc_id for r in kept} >= set(range(1, 30)) and not {r.doc_id for r in kept} & {*range(30, 60), 61}
    assert {(r.removed, r.own_id, r.score) for r in kept} == {("mine", "own", 1.5)}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in kept}


def test_an_empty_table_passes_all_stages(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).agg(F.count("*")).first()[0] == 0
