"""Helpers for running NumPy code on DataFrame partitions in size-limited Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatledger.scratch import new_scratch_path
from seatledger.sources.folders import Folder

BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def map_partitions(
    df: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `transform` to each partition's batches. It must yield column lists matching `schema`.

    Each input batch is at most `BATCH_BYTES`, unless it consists of a single larger row.
    """
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in transform(
            chunk for batch in batches for chunk in _split_oversized_batch(batch)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `transform` to each batch independently. See `map_partitions`."""
    return map_partitions(df, lambda batches: map(transform, batches), schema)


def add_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `transform` like `map_batches`, appending one result per row as new columns.

    Only `input_cols` are serialized to Python, so the other columns can be of any type.
    """
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute(*columns: pa.Array) -> pa.Array:
        chunks = _split_oversized_batch(
            pa.record_batch(list(columns), names=input_cols)
        )
        results = [_to_record_batch(transform(chunk), arrow_schema) for chunk in chunks]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when a filter uses it.
    result_col = compute.asNondeterministic()(*input_cols).alias("_added")
    return df.select("*", result_col).select(*df.columns, "_added.*")


def map_groups(
    df: DataFrame, key: str, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `transform` like `map_batches`, to complete groups sorted by the integer `key`.

    The caller must limit the group size. A single batch can contain many small groups.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or pending and pending[-1][key][0].as_py() != keys[0]:
                yield transform(
                    pa.concat_batches([*pending, batch.slice(0, last_group_start)])
                )
                pending = []
            pending.append(batch.slice(last_group_start))
        if pending:
            yield transform(pa.concat_batches(pending))

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_groups, schema
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `values`, and their offsets."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting `data` at `offsets`, given in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(data: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `data` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), data)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment `lengths` to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _split_oversized_batch(batch: pa.RecordBatch) -> Batches:
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        yield from _split_oversized_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_oversized_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch
        # Arrow would otherwise retain the batch's temporary memory for the worker's lifetime.
        pa.default_memory_pool().release_unused()


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to executors when running from a source directory they do not have."""
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.create_file("seatledger-sources.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/seatledger-sources.zip")
        _shipped_contexts.add(spark.sparkContext)
