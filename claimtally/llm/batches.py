"""Run vectorized UDFs on text in slices small enough to fit in the CPU cache and limit worker memory use."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from claimtally.llm.tables import sanitize_text
from claimtally.operators.sizing import repartition_if_small

_SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless it is already configured. Does not repartition ``docs``.

    Spark's default is 64 MB, and the executor and each of its Python workers hold several copies of a batch.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return docs


def prepare_for_udf(docs: DataFrame) -> DataFrame:
    """Cap the Arrow batch size and repartition small inputs so that a Python UDF uses all cores."""
    return repartition_if_small(limit_arrow_batch_size(docs))


def slice_ranges(texts: pa.Array) -> Iterable[tuple[int, int]]:
    """Return row ranges covering about 1 MB of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    start_indices = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _SLICE_BYTES, prepend=-1)
    )
    return pairwise([*start_indices.tolist(), len(texts)])


def iter_text_slices(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield the texts in slices of about 1 MB, preserving order."""
    for texts in arrays:
        for start, end in slice_ranges(texts):
            yield texts[start:end]


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_texts(
    text: Column | str,
    make_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Map whole texts with an Arrow UDF. ``make_fn`` runs once per task and returns the function to apply."""

    def map_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(make_fn(), iter_text_slices(arrays))
        release_memory()

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in every expression that uses its result.
    return arrow_udf(map_batches, return_type).asNondeterministic()(sanitize_text(text))
