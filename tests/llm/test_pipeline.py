"""The whole pipeline on odd documents."""

from pyspark.sql import functions as F

import corpus_pipeline

#: Further columns with the names of what the stages add.
CLASHING = ["spans", "row", "kept", "personal", "repeats", "given", "a.b"]


def test_stages(spark, docs, small_root):
    kept = docs.withColumnRenamed("size", "lang").select("*", *(F.lit(f"own {c}").alias(c) for c in CLASHING))
    rows = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, small_root)
        assert kept.columns == before.columns
    found = {r.doc_id: r.text for r in kept.collect()}
    assert all(r[c] == f"own {c}" for r in kept.collect() for c in CLASHING)
    assert found.keys() <= rows and 130 in found and 140 not in found and 0 not in found
    assert {r.doc_id for r in corpus_pipeline.pack(spark, kept, small_root).collect()} == found.keys()


def test_repeated_rows_and_missing_ids(spark, small_root):
    """Made-up rows: repeated ones are kept once, and a text of its own needs no id."""
    own = " ".join(f"other{i}" for i in range(60))
    rows = [(7, "one text that comes again and again")] * 4 + [(None, "one text that comes again and again"), (None, own), (None, own)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), small_root)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[0], rows[-1]} and kept.count() == 2
    cut = corpus_pipeline.cut_repeats(spark, kept, small_root)
    assert {(r.doc_id, r.text) for r in cut.collect()} == {rows[0], rows[-1]}
    assert {r.doc_id for r in corpus_pipeline.pack(spark, cut, small_root).collect()} == {7, None}
