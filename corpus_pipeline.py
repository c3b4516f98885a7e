"""Prepares a document corpus for training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as
Parquet and read again as the next one's ``docs``.  All but the last keep the
columns doc_id, text, lang, source and n_chars; rows without a problem pass unchanged.

Each row is judged by its own text: rows that share a doc_id but not a text, and
rows without a doc_id, are decided one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import byte_pairs, contamination, personal_data, set_join, toxicity
from vitrina.llm.jobs import table
from vitrina.llm.storage import written

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that are more likely toxic than not."""
    model = toxicity.train(docs, table(spark, folder, "labels"), F.lit(False))
    scored = toxicity.score_texts(model, _by_row(docs).withColumn("held_out", F.lit(False)))
    return _without(docs, scored.filter(F.col("score") >= TOXIC_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies; texts without words all stay.

    Where several rows of a group share that doc_id, one of them stays.
    """
    groups = written(set_join.near_duplicates(docs).filter("group_hash IS NOT NULL"), "near-duplicate-groups")
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    firsts = groups.filter(is_first)
    repeated = firsts.groupBy("group_hash").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_hash").alias("text_hash"), F.count("*").alias("n")).filter("n > 1")
    dropped = groups.filter(~is_first).unionByName(firsts.join(repeated.select("group_hash"), "group_hash", "left_semi"))
    return _matching(docs, dropped, "left_anti").unionByName(
        _matching(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that repeat a passage of the benchmark."""
    found = contamination.find_passages(_by_row(docs), table(spark, folder, "benchmark"))
    return _without(docs, found.filter(F.size("hits") > 0))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in texts by its kind, and updates n_chars where the text changed."""
    found = personal_data.find_personal_data(docs)
    text = personal_data.redacted(F.col("text"), F.col("spans")).alias("text")
    found = found.select(*[text if name == "text" else F.col(name) for name in docs.columns], (F.size("spans") > 0).alias("changed"))
    return found.withColumn("n_chars", F.when(F.col("changed"), F.length("text").cast("long")).otherwise(
        F.col("n_chars"))).drop("changed")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and a digest of the bytes that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", set_join.text_hash())


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts under a key of doc_id and text in place of the doc_id."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys ``dropped`` holds."""
    return docs.join(dropped.select(F.col("doc_id").alias("dropped_key")), _row_key() == F.col("dropped_key"), "left_anti")


def _matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are (left_semi) or are not (left_anti) among ``rows``."""
    rows = rows.select(F.col("doc_id").alias("row_id"), F.col("text_hash").alias("row_hash"))
    return docs.join(rows, F.col("doc_id").eqNullSafe(F.col("row_id")) & (set_join.text_hash() == F.col("row_hash")), how)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("byte pairs", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
