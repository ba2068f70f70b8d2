"""Shared helpers: whole-text work in Arrow batches, and input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from martkit.session import configure

# Rows handed to a text function at once.  Spark bounds the bytes of an Arrow
# batch; this bounds what a function holds for one call.
ROWS_PER_CALL = 256

WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of ``data_dir``."""
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_text_features(
    df: DataFrame,
    text_col: str,
    features: str,
    worker: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
) -> DataFrame:
    """Replace ``text_col`` by columns computed from it in Python.

    ``features`` names the new columns as DDL.  ``worker()`` runs once per task
    and returns a function from a list of texts to one sequence per new column.
    All other columns of ``df`` pass through; select only those you need.
    """
    others = [c for c in df.columns if c != text_col]
    new = T._parse_datatype_string(features)
    schema = T.StructType([df.schema[c] for c in others] + list(new.fields))
    arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = worker()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_CALL):
                part = batch.slice(at, ROWS_PER_CALL)
                made = compute(part.column(text_col).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in others]
                    + [pa.array(values, field.type) for values, field in zip(made, arrow, strict=True)],
                    names=others + arrow.names,
                )

    return df.mapInArrow(run, schema)
