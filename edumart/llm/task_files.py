"""Task-level writes and byte-range reads for file formats that Spark does not support.

Spark lists the files and distributes the work. Tasks access them through Arrow's file systems: shared disks,
HDFS, S3 and Google Cloud Storage.
"""

import itertools
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.llm.batches import Batches, map_batches
from edumart.llm.steps import stored
from edumart.storage.files import Folder

Writer = Callable[[pa.NativeFile, Batches], Batches]

RANGE_BYTES = 8 * 1024 * 1024
TASK_BYTES = 128 * 1024 * 1024
BUFFER_BYTES = 1024 * 1024


def write_files(
    df: DataFrame, path: str, suffix: str, write: Writer, schema: str
) -> DataFrame:
    """Call `write` in each task to write its rows to a file in `path`, which must be a new or empty folder.

    Returns a manifest of the rows that the writers yield, with the given `schema` plus a `file` column. Each
    task attempt writes its own hidden temporary file, and only files in the manifest that Spark committed are
    then made visible, so retries and speculative execution neither lose nor duplicate rows.
    """
    folder = Folder(df.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    manifest_df = stored(
        map_batches(
            df,
            partial(_write_temp_file, folder.uri(), suffix, write),
            f"{schema}, file string",
        )
    )
    map_batches(
        manifest_df.select("file").distinct(), _commit_files, "file string"
    ).count()
    return manifest_df


def list_byte_ranges(spark: SparkSession, path: str, range_bytes: int) -> DataFrame:
    """Split the visible files at `path` into byte ranges: `file`, `file_bytes`, `start` and exclusive `end`."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter(F.col("length") > 0)
    )
    ranges_df = files_df.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))),
    )
    end = F.least(F.col("start") + range_bytes, "length")
    total_bytes, num_ranges = ranges_df.agg(
        F.sum(end - F.col("start")), F.count("*")
    ).first()
    num_tasks = max(
        1 + (total_bytes or 0) // TASK_BYTES,
        min(num_ranges, 2 * spark.sparkContext.defaultParallelism),
    )
    return (
        ranges_df.withColumn("end", end)
        .toDF("file", "file_bytes", "start", "end")
        .repartition(num_tasks)
    )


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _locate(uri)
    return file_system.open_input_file(path)


def _write_temp_file(
    folder: str, suffix: str, write: Writer, batches: Batches
) -> Iterator[pa.RecordBatch]:
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    uri = posixpath.join(
        folder, f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}{suffix}"
    )
    file_system, path = _locate(uri)
    with file_system.open_output_stream(
        _hidden(path), compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        for manifest_batch in write(stream, itertools.chain([first_batch], batches)):
            yield manifest_batch.append_column(
                "file", pa.repeat(uri, len(manifest_batch))
            )


def _commit_files(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_system, path in map(_locate, batch["file"].to_pylist()):
            if not file_system.get_file_info(path).is_file:
                file_system.move(_hidden(path), path)
        yield batch


def _hidden(path: str) -> str:
    folder, name = posixpath.split(path)
    return posixpath.join(folder, f"_{name}")


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI, which is not percent-encoded, to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
