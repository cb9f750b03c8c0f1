"""Split a task's Arrow batches by size, to bound memory use, or by group key."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column

from scoreatlas.kernels.arrays import from_binary, run_offsets, iter_bounded_slices
from scoreatlas.tasks import batch_udf

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 1 << 14


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch, bounded by row count and the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            from_binary(batch["text"])[1], max_bytes, MAX_SLICE_ROWS
        ):
            yield batch[row_slice]


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``func`` to size-bounded slices of a text column."""

    def wrapper(texts: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(
            from_binary(texts)[1], MAX_SLICE_BYTES, MAX_SLICE_ROWS
        )
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    return batch_udf(wrapper, return_type)


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield (key value, batches) per group without materializing it. Input must be sorted by the integer ``key``."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise(run_offsets(keys)):
                yield int(keys[start]), batch[start:stop]

    for value, group in groupby(iter_runs(), itemgetter(0)):
        yield value, map(itemgetter(1), group)
