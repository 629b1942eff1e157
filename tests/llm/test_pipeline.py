"""Stages of the corpus pipeline on rows whose ids are missing or repeated."""

from __future__ import annotations

import corpus_pipeline
from panelflow.llm.texts import stored
from tests.llm.test_models_pages_chats import labelled


def test_rows_with_missing_or_repeated_ids(spark, tmp_path):
    """Made-up texts with an invented address; one row stands there three times, one has no id."""
    docs, labels = labelled(spark)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    good = "alpha beta gamma delta omega sigma kappa lambda " * 3
    rows = [(1001, good + "a.b@c.org")] * 3 + [(None, "kappa sigma alpha omega beta " * 5)]
    docs = docs.unionAll(spark.createDataFrame(rows, "doc_id long, text string"))
    # Names that a stage might use itself.
    docs = docs.selectExpr("*", "'a' spans", "'b' row_key", "'c' kept", "'d' id")
    kept = stored(corpus_pipeline.keep_good_texts(spark, docs, str(tmp_path)))
    odd = kept.where("doc_id = 1001 or doc_id is null and text is not null")
    masked = corpus_pipeline.mask_personal_data(spark, odd, str(tmp_path)).collect()
    assert sorted(str(r["doc_id"]) for r in masked) == ["1001"] * 3 + ["None"]
    assert not any("a.b@c.org" in r["text"] for r in masked)
    assert {(r["spans"], r["row_key"], r["kept"], r["id"]) for r in masked} == {("a", "b", "c", "d")}
    left = corpus_pipeline.drop_near_duplicates(spark, odd, str(tmp_path)).collect()
    assert sorted(str(r["doc_id"]) for r in left) == ["1001", "None"]


def test_whole_run(spark, tmp_path):
    """Made-up documents: the run drops poor, repeated and benchmark texts and encodes the rest."""
    docs, labels = labelled(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    item = docs.where("doc_id = 1").first()["text"]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.run(spark, str(tmp_path)).collect()
    poor = {r["doc_id"] for r in labels.where("quality = 0").collect()}
    assert 400 < len(left) <= 452 and all(len(r["ids"]) == r["n_tokens"] for r in left)
    assert sum(r["decoded"].isupper() for r in left) <= 0.02 * len(poor) and item not in {r["decoded"] for r in left}
