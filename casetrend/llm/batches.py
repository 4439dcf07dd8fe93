"""Run a function over the texts of documents, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that are handled together; a longer text is taken alone.
CHUNK_BYTES = 1 << 20


def chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of the texts of about CHUNK_BYTES each, with the position of their first."""
    done = start = 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if done and done + size > CHUNK_BYTES:
            yield start, texts.slice(start, i - start)
            start, done = i, 0
        done += size
    if start < len(texts):
        yield start, texts.slice(start)


def map_texts(docs: DataFrame, function: Callable[[pa.Array], Sequence], columns: str) -> DataFrame:
    """One row per document: its doc_id and the columns that ``function`` makes of its text.

    ``function`` gets an array of texts, NULL replaced by an empty text, and
    returns one array per column. Other columns of ``docs`` are not read.
    """
    schema = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in chunks(pc.fill_null(batch.column(1), "")):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in function(texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), *made], schema.names)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def pick(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows of distinct doc_id, the same ones on every run and spread over all ids."""
    ids = rows.select("doc_id").where("doc_id IS NOT NULL").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
