import numpy as np
import pytest

import corpus_pipeline
from martkit.llm.common import stored

QUESTION = "A train leaves Berlin at 9 with 120 people. It takes 3 hours to reach Hamburg, where 45 people leave the train. How many people are left on the train then?"


def _prose(seed, n=120):
    """Made-up sentences of random letters."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abcdefghiklmnoprstuvw"), rng.integers(2, 9))) for _ in range(n)]
    return " ".join(w.capitalize() + "." if k % 10 == 9 else w for k, w in enumerate(words))


def test_every_stage_on_odd_documents(spark, tmp_path):
    menu = "Home | News | Sport | Weather | Contact"
    texts = {
        1: _prose(1),
        2: _prose(1),
        3: f"{_prose(3)}\n{menu}",
        4: f"{_prose(4)} {QUESTION}",
        5: f"{_prose(5)} write to ann@mail.example.org soon",
        6: "too short",
        7: None,
        None: _prose(8),
        9: "\n".join([menu] * 40),
    }
    rows = [(i, t, "en", None, len(t or ""), "x", 1) for i, t in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, str(tmp_path)), name)
        kept.append({r.doc_id for r in docs.collect()})
        assert docs.columns[: len(before.columns)] == before.columns
    assert kept[0] == {1, 2, 3, 4, 5, None}
    assert kept[1] == {1, 3, 4, 5, None}
    assert kept[2] == kept[3] == kept[4] == {1, 3, 5, None}
    final = {r.doc_id: r for r in docs.collect()}
    assert final[3].text == _prose(3) and final[3].n_chars == len(_prose(3))
    assert final[5].text.endswith("write to <EMAIL> soon")
    assert all(r.restored and r.kept == "x" for r in final.values())


@pytest.mark.parametrize("stage, dropped", [(corpus_pipeline.drop_near_copies, 13), (corpus_pipeline.drop_benchmark, 12)])
def test_the_same_rows_are_dropped_when_files_are_split_anew(spark, tmp_path, stage, dropped):
    texts = [_prose(n) for n in range(12)] + [f"{_prose(12)} {QUESTION}", _prose(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7, "doc_id")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = stage(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        kept = {r.doc_id for r in left.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert set(range(14)) - kept == {dropped}


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
