"""The corpus stages on the sample tables and on odd rows: decisions hold, columns stay."""

from __future__ import annotations

import pytest

import corpus_pipeline
from adcredit.llm.text import read_table

WORDS = "the words of a plain made up text that goes on for a while and says little of note today "


def test_stages_keep_columns_and_only_drop_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = first = read_table(spark, folder, "documents")
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == first.columns and ids <= before, name
        if name == "quality classifier":
            gone = before - ids
            good = [i for i in before if labels.get(i) == 1]
            assert sum(i in gone for i in good) <= 0.03 * len(good) and gone
        before = ids
    tokens = corpus_pipeline.encode_documents(spark, docs, folder)
    assert tokens.count() == len(before) and tokens.where("n_tokens = 0").count() == 0


@pytest.mark.parametrize("table", ["odd", None])
def test_odd_tables(spark, data_dir, tmp_path, table):
    folder = f"{data_dir}/{table}" if table else str(tmp_path)
    if not table:
        spark.createDataFrame([], "doc_id long, text string, lang string, score int").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert (out.count() > 500) == bool(table)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, WORDS, 1), (1, WORDS, 2), (1, WORDS, 2), (2, "another text altogether", 3), (None, WORDS, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp long")
    assert sorted(map(tuple, corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect())) == [(1, WORDS, 2), (2, "another text altogether", 3)]


def test_rows_that_share_an_id_or_have_none_are_judged_by_their_own_text(spark):
    """Texts and ids are made up: a copy without an id beside a unique text, and ids with several texts."""
    other, third = "quite another text of its own", "some third text that nobody copied"
    rows = [(1, WORDS, 1), (None, WORDS, 2), (None, "a unique text without an id", 3), (None, None, 4),
            (2, WORDS, 5), (2, other, 6), (3, other, 7), (2, third, 8), (2, third, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert {r.fp for r in kept} - {8, 9} == {1, 3, 4, 6} and len(kept) == 5


def test_columns_with_clashing_names(spark, tmp_path):
    """Documents with the very columns that the stages add while they work."""
    passage = "question " + " ".join(f"made{i}" for i in range(20))
    rows = [(1, WORDS, 5, 6, 7), (2, WORDS, 5, 6, 7), (2, WORDS, 5, 6, 7), (3, passage, 5, 6, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found_id int, found_hash int, found_root int")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").orderBy("doc_id").collect()] == [rows[0], rows[3]]
    assert [r.doc_id for r in corpus_pipeline.remove_benchmark_texts(spark, docs, str(tmp_path)).collect()] == [1, 2, 2]
