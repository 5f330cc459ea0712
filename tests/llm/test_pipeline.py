"""Stages of the corpus pipeline on rows with repeated and missing ids."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, place string"


def words(start, count=60):
    """An invented text of ``count`` words that no other start shares."""
    return " ".join(f"w{start}x{i}" for i in range(count))


def test_one_row_of_each_group_of_near_duplicates_stays(spark, tmp_path):
    texts = [(1, words(1)), (1, words(1)),                        # a repeated row
             (2, words(2)), (2, words(1) + " more"),              # one id, two texts: the second is a near copy
             (None, words(3)), (None, words(3)), (9, words(3)),   # copies without an id
             (4, None), (4, ""), (None, None),                    # nothing to compare
             (5, words(5)), (6, words(5) + " end"), (7, words(7))]
    rows = [(i, t, "en", "x", len(t or ""), "here") for i, t in texts]
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs").drop("place")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, words(1)), (2, words(2)), (None, words(3)), (4, None), (4, ""), (None, None),
                            (5, words(5)), (7, words(7))], key=str)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs.drop("place"), str(tmp_path)).count() == 0
    assert corpus_pipeline.drop_shared_lines(spark, docs.drop("place"), str(tmp_path)).count() == 0
