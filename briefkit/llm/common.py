"""Shared pieces of the corpus operators.

Intermediate tables go below the shared checkpoint folder as Parquet: they cut
the lineage, survive a lost executor and are read back column by column.  The
folder's own retention rule removes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from briefkit.config import run_dir
from briefkit.sources.tables import table_path

#: Words are runs of characters other than the six ASCII white-space characters.
WORD_GAP = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of the shared storage and read back."""
    path = run_dir(df.sparkSession, f"corpus/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """Array of the words of a text; NULL and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """Words of a column of texts inside a task: one flat array, and the offset
    at which the words of each text begin (one more offset than texts)."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)])
    words = words.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    words = words.filter(real)
    # Arrow lower-cases a slice of an array wrongly; the filtered words are an array of their own.
    return before[ends], pc.ascii_lower(words) if lower else words


def small_batches(batches: Iterator[pa.RecordBatch], most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in slices of about ``most`` bytes of ``text``, which bounds
    the memory of what is derived from them.  A longer text is not cut."""
    for whole in batches:
        sizes = pc.fill_null(pc.binary_length(whole.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
        for begin, end in zip([0, *cuts], [*cuts, whole.num_rows]):
            if begin < end:
                yield whole.slice(begin, end - begin)
