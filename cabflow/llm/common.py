"""Shared helpers: mapping whole texts in Arrow batches and cutting lineage.

``map_texts`` is the one place where text reaches Python.  It hands a task's
texts over in chunks of bounded size, so memory follows the chunk and not the
partition, and returns one row per input row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.session import new_work_dir
from cabflow.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

ARROW_TYPES = {
    "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string(),
    "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def column(name: str):
    """A top-level column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_chunks(values: pa.Array, max_chars: int) -> Iterator[list[str]]:
    """The column's texts in order, in lists of about ``max_chars`` characters."""
    chunk, size = [], 0
    for value in values:
        text = value.as_py() or ""
        chunk.append(text)
        size += len(text) + 1
        if size >= max_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_texts(df: DataFrame, text_col: str, keep: list[str], outputs: list[tuple[str, str]],
              make: Callable[[], Callable[[list[str]], list[tuple]]],
              chunk_chars: int = 2_000_000) -> DataFrame:
    """One row per input row: the ``keep`` columns and what is computed from the text.

    ``make`` runs once per task and returns a function from a list of texts to
    one tuple of ``outputs`` values per text.  A NULL text counts as empty.
    """
    source = df.select(*[column(c) for c in keep], column(text_col).alias("__text"))
    schema = T.StructType(source.schema.fields[:-1])
    for name, kind in outputs:
        schema = schema.add(name, T.DataType.fromDDL(kind))
    types = [ARROW_TYPES[kind] for _, kind in outputs]
    names = [f.name for f in schema.fields]
    kept = len(keep)

    def run(batches):
        compute = make()
        for batch in batches:
            start = 0
            for texts in text_chunks(batch.column(kept), chunk_chars):
                rows = compute(texts)
                columns = [c.slice(start, len(texts)) for c in batch.columns[:kept]]
                columns += [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
                start += len(texts)
                yield pa.RecordBatch.from_arrays(columns, names)

    return source.mapInArrow(run, schema)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Later steps then start from stored files: a lost executor costs only its
    own tasks, and Spark plans joins from the table's real size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
