"""Row keys and saved intermediate tables shared by the operators."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobprep.context import output_dir


def row_key(*cols: Column | str) -> Column:
    """A 128-bit key of the given columns' values, nulls included: equal rows share it, others do not.

    It identifies documents whose id may be null or repeated.
    """
    return F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit(1), *cols).alias("b"))


def fresh(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = f"{stem}_{uuid.uuid4().hex[:8]}"
    return name


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that it is computed once.

    The files outlive a lost executor, and later steps read only the columns that they need.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def collector_paused() -> Iterator[None]:
    """No cycle collection meanwhile: its scans of a worker's large look-up tables, which hold no cycles,
    would take a third of the encoding time."""
    on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if on:
            gc.enable()


def text_runs(texts, most: int) -> Iterator[list[str]]:
    """The strings of an Arrow column in order, null as empty, in lists of about ``most`` characters."""
    run, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        run.append(text)
        size += len(text)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def text_slices(texts: pa.Array, most: int) -> Iterator[tuple[int, pa.Array]]:
    """An Arrow string column in slices of about ``most`` bytes, or one longer text, with the row each starts at."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = int(sizes[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + most, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop
