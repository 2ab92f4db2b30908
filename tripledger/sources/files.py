"""Distributed listing, reading and writing of individually named files on the executors.

Spark's built-in writers generate their own file names. Reports, manifests and ledgers are consumed
by people and other programs that expect specific names.
"""

import contextlib
import itertools
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.operators.skew import repartition_by_key
from tripledger.sources.folders import (
    qualify_path,
    qualify_uri,
    make_folder,
    materialize,
)

# Writes one file to an output stream, given its `head` value and its ordered lines as bytes.
Encoder = Callable[[BinaryIO, Any, Iterator[bytes]], None]

# Matches the suffix of the second and later parts of a split file, e.g. `name.part2.xlsx`.
PART_PATTERN = r"\.part([0-9]+)(?=\.\w+\z)"

_RECEIPT = pa.schema([("path", pa.string()), ("error", pa.string())])
_RECEIPTS_PER_BATCH = 1_000
_BUFFER_BYTES = 1 << 16
# File names are limited to 255 bytes; leave room for a part number suffix.
_MAX_NAME_BYTES = 240
_LISTING = pa.schema(
    [
        ("path", pa.string()),
        ("modified", pa.timestamp("us", "UTC")),
        ("size", pa.int64()),
        ("is_file", pa.bool_()),
    ]
)
_SHARED_LEVELS = 4
_CONTENT_BYTES_PER_BATCH = 1 << 22
# Matches the temporary and metadata files and folders that Spark's readers ignore.
_HIDDEN_NAME = r"(\A|/)(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|\z)"


def part_path(path: Column | str, part_no: Column) -> Column:
    """Return the path of one part of a split file. The first part keeps the original path."""
    suffix = F.when(
        part_no > 1, F.concat(F.lit(".part"), part_no.cast("string"))
    ).otherwise("")
    return F.regexp_replace(path, F.lit(r"(?=\.\w+\z)"), suffix)


def safe_name(path: Column | str) -> Column:
    """Sanitize the last segment of an untrusted path for use as a file name.

    Only colons and control characters are percent-encoded. Empty names, `.` and `..` are prefixed
    with `%2F`, and the middle of an overlong name is replaced with a hash.
    """

    def escape_char(character: Column) -> Column:
        is_unsafe = character.rlike(r"[:\x00-\x1f]")
        return F.when(is_unsafe, F.concat(F.lit("%"), F.hex(character))).otherwise(
            character
        )

    basename = F.substring_index(path, "/", -1)
    name = F.array_join(F.transform(F.split(basename, ""), escape_char), "")
    shortened = F.concat_ws(
        "~", F.left(name, F.lit(40)), F.crc32(name), F.right(name, F.lit(15))
    )
    return (
        F.when(basename.isin("", ".", ".."), F.concat(F.lit("%2F"), basename))
        .when(F.octet_length(name) > _MAX_NAME_BYTES, shortened)
        .otherwise(name)
    )


def safe_path(path: Column | str) -> Column:
    """Sanitize every path segment with `safe_name` to prevent path traversal."""
    return F.array_join(
        F.transform(F.split(path, "/"), lambda segment: safe_name(segment)), "/"
    )


def task_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI that tasks use to access a folder through Arrow's file systems."""
    return qualify_uri(spark, folder).replace("s3a://", "s3://", 1)


@dataclass
class SourceFolder:
    """A folder at a `task_uri` whose files tasks read directly, to avoid shuffling the contents."""

    uri: str

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def read(self, location: str) -> bytes:
        """Read the file at `location`, a path relative to the folder."""
        file_system, root = self._opened
        with file_system.open_input_file(f"{root}/{location}") as file:
            return file.read()

    def copy(self, out: BinaryIO, location: str, lines: Iterator[bytes]) -> None:
        """Copy a file to `out`. This is an `Encoder` whose `head` is the source file's location."""
        write_plainly(out, self.read(location), lines)


def check_reachable(spark: SparkSession, folder: str) -> None:
    """Create an output folder and fail fast if tasks could not access it through Arrow.

    Arrow takes its credentials from the environment, not from the `spark.hadoop.*` settings.
    """
    make_folder(spark, folder)
    file_system, root = fs.FileSystem.from_uri(task_uri(spark, folder))
    if file_system.get_file_info(root).type != fs.FileType.Directory:
        raise OSError(
            f"Spark reaches {folder} but Arrow does not; give both the same credentials"
        )


def _file_info_to_dict(info: fs.FileInfo) -> dict:
    return {
        "path": info.path,
        "modified": info.mtime,
        "size": info.size,
        "is_file": info.is_file,
    }


def list_files(
    spark: SparkSession, folder: str, levels: int = _SHARED_LEVELS
) -> DataFrame:
    """Recursively list the relative `path`, `modified` time and `size` of each file in a folder.

    Unlike Spark's readers, this includes empty files and names starting with a dot or underscore.
    Folders in the top `levels` levels are repartitioned so that no single task lists a large tree.
    """
    root_uri = task_uri(spark, folder)

    def list_level(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        subtree_fs = fs.SubTreeFileSystem(root, file_system)
        for batch in batches:
            yield batch.filter(batch["is_file"]).cast(_LISTING)
            for path in batch["path"].filter(pc.invert(batch["is_file"])).to_pylist():
                entries = subtree_fs.get_file_info(
                    fs.FileSelector(path, recursive=recursive)
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_file_info_to_dict, entries)), _LISTING
                )

    listing = spark.createDataFrame(
        pa.table([[""], [None], [None], [False]], schema=_LISTING)
    )
    for level in range(1, levels + 1):
        partitioned = repartition_by_key(listing, ["path"]) if level > 1 else listing
        listing = partitioned.mapInArrow(
            partial(list_level, level == levels), listing.schema
        )
    return listing.filter("is_file").drop("is_file")


def list_visible_files(spark: SparkSession, folder: str, levels: int) -> DataFrame:
    """List the full `path` and relative `location` of each file that Spark's readers would load.

    Spark's readers collect the whole listing on the driver, and launch a task per folder and per
    few dozen files. This function uses `list_files` and materializes the result instead.
    """
    non_empty_files = list_files(spark, folder, levels).filter("size > 0")
    path = F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "path").alias("path")
    visible_files = non_empty_files.filter(~F.col("path").rlike(_HIDDEN_NAME))
    return materialize(visible_files.select(path, F.col("path").alias("location")))


def with_contents(files: DataFrame, folder: str, at: str = "path") -> DataFrame:
    """Add each file's bytes as `content`. Column `at` holds its path relative to `folder`."""
    root_uri = task_uri(files.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch[at].to_pylist(), start=1):
                with file_system.open_input_file(f"{root}/{path}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _CONTENT_BYTES_PER_BATCH or end == len(batch):
                    chunk = batch.take(list(range(end - len(contents), end)))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    loaded = repartition_by_key(files, [at]).mapInArrow(
        read_partition, f"{files.schema.toDDL()}, content binary"
    )
    # Spark estimates the result's size from the listing and would otherwise broadcast it in joins.
    return loaded.hint("merge")


@contextlib.contextmanager
def whole_file(file_system: fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    """Open a temporary file and rename it to `path` on success, so task retries are safe."""
    folder = posixpath.dirname(path)
    staging_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        staging_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        yield out
    file_system.move(staging_path, path)


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Any]]:
    """For each file in a partition, yield (path, head), then (path, bytes) per chunk of lines."""
    path = None
    for batch in batches:
        start = 0
        for end in [
            *pc.indices_nonzero(batch["path"].is_valid()).to_pylist(),
            len(batch),
        ]:
            if start < end:
                yield path, b"".join(
                    batch["line"][start:end].to_numpy(zero_copy_only=False)
                )
            if end < len(batch):
                path, start = batch["path"][end].as_py(), end + 1
                yield path, batch["head"][end].as_py()


def _write_sorted(
    records: DataFrame, folder: str, encoder: Encoder, keep_going: bool
) -> DataFrame:
    root_uri = task_uri(records.sparkSession, folder)

    def write_each_file(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        for path, chunks in itertools.groupby(
            _iter_file_chunks(batches), itemgetter(0)
        ):
            _, head = next(chunks)
            error = None
            try:
                with whole_file(file_system, f"{root}/{path}") as out:
                    encoder(out, head, map(itemgetter(1), chunks))
            except OSError as exc:
                if not keep_going:
                    raise
                error = str(exc)
            yield {"path": path, "error": error}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for write_results in itertools.batched(
            write_each_file(batches), _RECEIPTS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(write_results), _RECEIPT)

    sorted_records = records.select("path", "head", "line")
    return sorted_records.mapInArrow(write_partition, "path string, error string")


def write_plainly(out: BinaryIO, head: bytes, lines: Iterator[bytes]) -> None:
    """Write `head` followed by `lines`, unchanged. This is the default `Encoder`."""
    out.writelines(itertools.chain([head], lines))


def write_files(
    files: DataFrame,
    lines: DataFrame,
    key: Sequence[str],
    folder: str,
    encoder: Encoder = write_plainly,
    keep_going: bool = False,
) -> DataFrame:
    """Lazily stream each file's lines through `encoder`, returning a (path, error) row per file.

    `files` has the key columns, a `path` relative to `folder` and a `head`; `lines` has the key
    columns, a `position` and a `line` of text. Files with no lines are still written. With
    `keep_going`, I/O errors are reported in the `error` column instead of failing the job.
    """
    records = files.select(*key, "path", "head").unionByName(
        lines.select(*key, "position", F.col("line").cast("binary")),
        allowMissingColumns=True,
    )
    sorted_records = repartition_by_key(records, key).sortWithinPartitions(
        *key, F.asc_nulls_first("position")
    )
    return _write_sorted(sorted_records, folder, encoder, keep_going)


def sort_and_chunk_lines(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sort the `lines` for `write_files` in parallel and concatenate them into chunks.

    The single task that writes a file, however large, then only appends pre-sorted chunks.
    """
    columns = [*key, "position", "line"]

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_file = pa.table(batch).group_by(list(key), use_threads=False)
            chunks = by_file.aggregate([("position", "min"), ("line", "list")])
            chunk_columns = chunks["position_min"], pc.binary_join(
                chunks["line_list"], ""
            )
            yield from pa.table(
                [*chunks.select(key).columns, *chunk_columns], columns
            ).to_batches()

    partitioned = lines.select(*columns).repartitionByRange(*key, "position")
    return partitioned.sortWithinPartitions(*key, "position").mapInArrow(
        concat_lines, partitioned.schema
    )


def execute_writes(write_results: DataFrame) -> None:
    """Trigger lazy file writes by evaluating their result DataFrame."""
    write_results.write.format("noop").mode("append").save()


def save_contents(
    files: DataFrame, folder: str, source: SourceFolder | None = None
) -> None:
    """Write each row's `content` (binary or text) to its `path` relative to `folder`.

    If `source` is given, copy the file at each row's `location` in that folder instead.
    """
    head = F.col("location") if source else F.col("content").cast("binary")
    encoder = source.copy if source else write_plainly
    records = files.select("path", head.alias("head"), F.lit("").alias("line"))
    execute_writes(
        _write_sorted(
            repartition_by_key(records, ["path"]), folder, encoder, keep_going=False
        )
    )
