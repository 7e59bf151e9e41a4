"""Process Spark's Arrow batches with NumPy in chunks of bounded size.

Task memory then depends on the chunk size and the longest text rather than the partition size.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tieout.llm.arrays import lengths_to_offsets, find_equal_runs

BYTES_PER_CHUNK = 2**19
# Fixed overhead added to each row's text size, which caps the number of rows per chunk.
_BYTES_PER_ROW = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"


def make_text_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs `kernel` in chunks. Its first argument must be the text.

    Texts are chunked by similar length, which benefits kernels that iterate over all texts in
    lockstep.
    """

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        sizes = _estimate_row_sizes(columns[0])
        order = np.argsort(sizes, kind="stable")
        results = [
            kernel(*(column.take(order[chunk]) for column in columns))
            for chunk in _chunk_slices(sizes[order])
        ]
        return pa.concat_arrays(results).take(np.argsort(order))

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so that filtering on the result does not run the kernel twice.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def map_text_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map `kernel` over chunks of `df`, which must have a `text` column."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from kernel(chunk)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_kernel, schema)


def share(model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return SparkSession.active().sparkContext.broadcast(CloudpickleWrapper())


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the size of their `text` column."""
    for batch in batches:
        for chunk in _chunk_slices(_estimate_row_sizes(batch["text"])):
            yield batch[chunk]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session already configures it.

    Spark keeps several off-heap copies of each batch, and text data fills batches to the limit.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def _estimate_row_sizes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )


def _chunk_slices(sizes: np.ndarray) -> list[slice]:
    offsets = find_equal_runs(lengths_to_offsets(sizes)[1:] // BYTES_PER_CHUNK)
    return [slice(start, end) for start, end in pairwise(offsets.tolist())]


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted on the numeric `by` columns so that no group spans multiple batches.

    Yields each batch with its group offsets. The caller must ensure that group sizes are bounded.
    """
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        offsets = find_equal_runs(*(combined[name].to_numpy() for name in by))
        if last_group_start := int(offsets[-2]):
            yield combined[:last_group_start], offsets[:-1]
        pending = [combined[last_group_start:]]
    for combined in pending:
        yield combined, np.array([0, len(combined)])


def flatten_bytes(
    texts: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts to bytes and offsets, appending `suffix` to each. Null is treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    if suffix:
        texts = pc.binary_join_element_wise(texts, suffix, b"")
    _, offset_buf, data = texts.buffers()
    offsets = np.frombuffer(
        offset_buf, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts to code points and offsets, appending a line feed to each."""
    data, _ = flatten_bytes(texts, b"\n")
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy() + 1
    return np.frombuffer(
        data.tobytes().decode().encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(lengths)


def map_characters(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map `func` over code points, calling it only once per distinct character."""
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup.take(codes)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from offsets and flat bytes. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
