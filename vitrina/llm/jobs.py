"""Corpus reports: one function of (spark, folder) each, over the folder's whole tables."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import (byte_pairs, contamination, language_id, language_model, licences, nearest, set_join,
                         signature_forest, token_alignment, token_files, toxicity, whitening)
from vitrina.llm import personal_data as personal_data_spans
from vitrina.llm.storage import each_batch
from vitrina.session import work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold: the crc32 of its key written as text, modulo ``folds``; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from six of seven folds."""
    return language_model.score_texts(table(spark, folder, "documents"), fold("doc_id", 7) == 2)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and group of near copies."""
    return set_join.near_duplicates(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    found = contamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return contamination.digest(found)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    held_out = fold("doc_id", 5) == 0
    scored = toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), held_out)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four of five folds."""
    return language_id.identify_languages(table(spark, folder, "documents"), fold("doc_id", 5) == 0)


def _checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
    sums = pa.array([zlib.crc32(ids) for ids in batch.column("ids").to_pylist()], pa.int64())
    return pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digest(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes every document's token ids to a Huffman-coded file, reads it back and sums up each document's ids."""
    path = work_path(spark, "token-file")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_file(table(spark, folder, "documents"), path, tokenizer, end_id=2)
    read = token_files.read_token_file(spark, path)
    return read.mapInArrow(each_batch(_checksums), "doc_id long, start long, n_tokens long, ids_crc32 long")


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again, with digests of ids and bytes."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(table(spark, folder, "documents"), ranks)
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_spans.digest(personal_data_spans.find_personal_data(table(spark, folder, "documents")))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.digest(licences.find_licences(table(spark, folder, "documents")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest.nearest_vectors(table(spark, folder, "embeddings"), F.col("id") % 100 == 0, k=10)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 strongest principal components, scaled to variance 1."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one that stands for the group."""
    return signature_forest.near_copies(table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = token_alignment.compare_tokenizers(table(spark, folder, "documents"), *files)
    return found.withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
