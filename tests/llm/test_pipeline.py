"""The corpus pipeline on small made-up tables."""

import corpus_pipeline
from lapsekit.llm.common import stored


def test_stages_keep_clean_documents(spark, tmp_path):
    # Made up: harmless words stand for insults.
    text = lambda k, bad=False: " ".join("grumblefoo" if bad and j % 7 == 0 else f"t{(k * 997 + j * j * 13) % 5000}" for j in range(80))
    item = "How many moons circle the planet of glass? Exactly eleven silver moons circle it."
    docs = {k: text(k, k % 5 == 0) for k in range(300)}
    docs |= {1001: docs[1], 1002: docs[2] + " end", 1003: text(1003) + " " + item, 1004: None, 1005: ""}
    rows = [(k, t, "en", "web", len(t or "")) for k, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {k for k in range(300) if k % 5} | {1004, 1005}
    assert kept[1005] == 0 and kept[1] > 80


def test_stages_take_empty_tables(spark, tmp_path):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    for name, schema in (("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = spark.createDataFrame([], columns)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
    assert docs.count() == 0


def test_rows_that_share_an_id_are_judged_by_their_texts(spark, tmp_path):
    a, b = (" ".join(f"{w}{k * k % 97}" for k in range(60)) for w in "ab")
    rows = [(1, a), (5, a), (5, b), (None, a), (None, b + " more"), (7, ""), (7, ""), (None, None)]
    docs = spark.createDataFrame([(k, t, "en", "web", 1) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).select("doc_id", "text").collect()
    assert {tuple(r) for r in kept} == {(1, a), (5, b), (7, ""), (None, None)} and len(kept) == 4
