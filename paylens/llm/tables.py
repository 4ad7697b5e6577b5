"""Reading the corpus tables, and storing intermediate results on shared storage."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import run_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


_recording: list[list[str]] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once into the shared work folder and read it back.

    The written table outlives any executor, and later plans start from it
    instead of recomputing what led to it.
    """
    path = run_dir(df.sparkSession, label)
    for folders in _recording[-1:]:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def temporaries() -> Iterator[list[str]]:
    """The folders that `stored` makes within the block, for `discard` once nothing reads them any more."""
    _recording.append([])
    try:
        yield _recording[-1]
    finally:
        _recording.pop()


def discard(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that `temporaries` recorded, and forget them."""
    while folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def numbered(df: DataFrame, label: str) -> DataFrame:
    """Rows (doc, row): all columns as one struct, and a stored key of the row's own, whatever ids repeat or are null."""
    return stored(df.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), label)


def id_remainder(doc_id: str | Column, modulus: int) -> Column:
    """crc32 of the id's decimal text modulo `modulus`: a split that any tool can repeat."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str)
                   else doc_id.cast("string").cast("binary")) % modulus


def let(value: Column, body) -> Column:
    """body(value), with value computed once however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
