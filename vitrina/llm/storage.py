"""Intermediate tables in the shared folder, so that lineage is cut and lost executors cost little."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from vitrina.llm.words import text_slices
from vitrina.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the session's shared folder and returns the table read back."""
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def each_batch(function: Callable[[pa.RecordBatch], pa.RecordBatch],
               text: str | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lifts a function of one Arrow batch to ``mapInArrow``; with ``text``, batches are cut to a few MB of that column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text) if text else [batch] if batch.num_rows else []:
                yield function(part)
    return run
