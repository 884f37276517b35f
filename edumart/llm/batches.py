"""Run this package's Python code on Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edumart.storage.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]

ROWS_PER_BATCH = 512

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package = WeakSet()
_ship_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this library first so that executors need not have it installed."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like `map_batches`, but for a function that yields individual rows."""
    parsed_schema = StructType.fromDDL(schema)
    return map_batches(
        df,
        lambda batches: _rows_to_batches(func(batches), parsed_schema),
        parsed_schema,
    )


def ship_package(spark: SparkSession) -> None:
    """Ship the library to executors once per SparkContext, unless it was supplied as a `--py-files` archive."""
    with _ship_lock:
        if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = create_scratch_folder(spark)
        folder.publish_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / f"{folder.name}.zip").uri())
        _contexts_with_package.add(spark.sparkContext)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield the rows of all batches as dicts, converting up to `ROWS_PER_BATCH` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch[start : start + ROWS_PER_BATCH].to_pylist()


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to at most `limit`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given `starts` and `sizes`."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans batches, yielding each batch with its group sizes."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_starts = np.flatnonzero(np.append(True, key_changed))
        carryover = [batch[group_starts[-1] :]]
        if len(group_starts) > 1:
            yield batch[: group_starts[-1]], np.diff(group_starts)
    for batch in carryover:
        yield batch, np.array([len(batch)])


def _rows_to_batches(
    rows: Iterable[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    arrow_schema = to_arrow_schema(schema)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)
