"""The corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_number string, score double"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")
def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    rng = random.Random(9)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=5)) for _ in range(n))

    item, copied = words(40), words(80)
    texts = {k: words(60) for k in range(1, 31)}
    texts |= {40: copied, 41: copied, 42: copied + " end", 50: item + " " + words(20), 60: None, 61: "", 62: "Write to jo@mail.example.com"}
    # Made-up insults mark the labelled toxic documents.
    texts |= {k: f"{words(20)} you utter blorgface {words(20)}" for k in range(100, 130)}
    rows = [(k, t, "en", "s", len(t or ""), "r", 0.5) for k, t in texts.items()]
    labels = [(k, 1, int(k >= 100)) for k in texts if k <= 30 or 100 <= k < 125]
    tables = {
        "documents": spark.createDataFrame(rows + rows[:2], DOCUMENTS),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q1", item)], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = tables["documents"]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == tables["documents"].schema.names, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert len(kept) == docs.count() and set(kept) == {*range(1, 31), 40, 60, 61, 62}
    assert kept[62].text == "Write to <EMAIL>" and kept[62].n_chars == 16 and kept[62].row_number == "r"
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(kept)
    for name, table in tables.items():
        table.limit(0).write.parquet(str(tmp_path / "empty" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
