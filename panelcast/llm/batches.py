"""Run NumPy kernels on Spark rows in bounded slices, independent of the Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import bounded_slices, run_start_mask, run_offsets

# A kernel's working memory is a small multiple of this size, or of a single text if that is larger.
SLICE_BYTES = 1 << 21


def text_bytes(text: Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


@dataclass(frozen=True)
class Texts:
    """Texts stored in a contiguous byte buffer: text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(np.frombuffer(data or b"", np.uint8), offsets).part(
            slice(0, len(column))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def part(self, row_slice: slice) -> "Texts":
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator["Texts"]:
        return map(self.part, bounded_slices(self.offsets, max_bytes))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield bounded batch slices, each paired with a view of its binary `text` column."""
    for batch in batches:
        texts = Texts.of(batch["text"])
        for row_slice in bounded_slices(texts.offsets, max_bytes):
            yield batch[row_slice], texts.part(row_slice)


def apply_text_kernel(
    text: Column,
    kernel: Callable[[Texts], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to text slices as an Arrow UDF. The kernel must return one value per text."""

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield from map(kernel, Texts.of(column).slices(max_bytes))

    return F.arrow_udf(apply, return_type)(text_bytes(text))


def apply_bucket_kernel(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    max_rows: int,
) -> DataFrame:
    """Repartition by the bigint column `bucket` and run a kernel over complete buckets.

    Most buckets are tiny, so each kernel call receives as many as fit in `max_rows`, with their
    offsets. The caller must bound the size of a single bucket.
    """

    def rebatch_by_bucket(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            buckets = batch["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            yield batch[:last_bucket_start]
            pending = [batch[last_bucket_start:]]
        yield from pending

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bucket(batches):
            offsets = run_offsets(run_start_mask(batch["bucket"].to_numpy()))
            for bucket_slice in bounded_slices(offsets, max_rows):
                bounds = offsets[bucket_slice.start : bucket_slice.stop + 1]
                yield from kernel(batch[bounds[0] : bounds[-1]], bounds - bounds[0])

    return (
        df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(apply, schema)
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def collect_lists_by_row(
    row_indices: np.ndarray, n_rows: int, values: pa.Array
) -> pa.ListArray:
    """Group values by row index into one list per row, preserving their order."""
    order = np.argsort(row_indices, kind="stable")
    offsets = np.searchsorted(row_indices[order], np.arange(n_rows + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values.take(order))
