"""The corpus pipeline decides row by row, on small documents made up here."""

import hashlib
import os
import random

import pytest

from vitrina.session import work_path

pipeline = pytest.importorskip("corpus_pipeline", reason="the pipeline is optional", exc_type=ModuleNotFoundError)


def some_text(rng, words=60):
    return " ".join("".join(rng.choices(("ra", "to", "li", "mon", "ke", "su"), k=rng.randint(1, 3))) for _ in range(words))


def folder_of(spark, documents):
    """A folder with these documents, one benchmark item and labels that call "zorgal" toxic."""
    rng = random.Random(6)
    known = [(1000 + i, some_text(rng) + (" zorgal brikto zorgal" if i % 3 == 0 else "")) for i in range(300)]
    item = some_text(random.Random(9), 15)
    folder = work_path(spark, "corpus")
    rows = [(i, t, "xx", "made-up", len(t or "")) for i, t in documents(item) + known]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, int("zorgal" in t)) for i, t in known], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    rng = random.Random(1)
    a, b, c, d = (some_text(rng) for _ in range(4))

    def documents(item):
        return [(1, a), (1, a), (2, a + " end"), (3, b), (3, a), (4, c), (4, c + " zorgal brikto zorgal brikto zorgal"), (5, d), (5, f"{item} x"),
                (None, "zorgal brikto zorgal brikto zorgal"), (None, None), (6, "")]

    folder = folder_of(spark, documents)
    docs = pipeline.table(spark, folder, "documents")
    for _, stage in pipeline.STAGES[:3]:
        docs = pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = sorted(((r.doc_id, r.text) for r in docs.filter("doc_id < 1000 OR doc_id IS NULL").collect()), key=str)
    assert kept == sorted([(1, a), (3, b), (4, c), (5, d), (None, None), (6, "")], key=str)
    assert docs.filter("doc_id >= 1000").count() == 200
    assert "TOKENIZER_DIR" in os.environ and pipeline.run(spark, folder).count() == 206


def test_token_ids_decode_to_the_texts(spark):
    texts = ["made up, für  den\nTest 日本", "", None, "a" * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.decoded_sha256 for r in pipeline.encode(spark, docs, "").collect()}
    assert found == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
