"""Write and read web page archives as dictionary-compressed WARC files.

Compressing records individually allows random access but cannot exploit redundancy across pages.
A dictionary trained on the records recovers that. Each file embeds it, so files are self-contained.
"""

import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.batches import Batches, sample_by_hash, map_batches
from tripledger.llm.warc_records import (
    encode_dictionary_frame,
    encode_record,
    read_records,
)
from tripledger.operators.skew import salted_join, repartition_by_key
from tripledger.sources.files import task_uri, whole_file
from tripledger.sources.folders import materialize

_FILES_SCHEMA = "file string, records long, record_bytes long, file_bytes long"
_RECORD_FIELDS = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "refers_to": "long",
    "payload": "binary",
}
# Train on payload prefixes only: later bytes are compressed against the record's earlier content.
_SAMPLE_PAYLOAD_BYTES = 1 << 14
# Dictionary training fails with fewer samples.
_MIN_SAMPLES = 16
_BATCH_BYTES = 1 << 22


def _find_revisits(pages: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Map each duplicate page to the id and URL of the lowest-id page with the same payload."""
    candidates = pages.filter(F.octet_length("payload") >= min_payload_bytes)
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    hashed = materialize(candidates.select("page_id", "url", content_hash))
    originals = hashed.groupBy("content").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    urls = hashed.select(
        F.col("page_id").alias("refers_to"), F.col("url").alias("refers_to_url")
    )
    duplicate_groups = (
        originals.filter("copies > 1")
        .join(urls, "refers_to")
        .dropDuplicates(["content"])
    )
    matched = salted_join(
        hashed, materialize(duplicate_groups), ["content"], "copies", ["page_id"]
    )
    revisits = matched.filter("page_id > refers_to").select(
        "page_id", "refers_to", "refers_to_url"
    )
    return materialize(revisits.distinct())


def _train_dictionary(
    pages: DataFrame, date: str, sample_records: int, dictionary_bytes: int
) -> bytes:
    payload_prefix = F.substring("payload", 1, _SAMPLE_PAYLOAD_BYTES)
    sampled_pages = sample_by_hash(
        pages.select("page_id", "url", payload_prefix), "page_id", sample_records
    )
    samples = [
        encode_record(*page, None, None, date) for page in sampled_pages.collect()
    ]
    samples += [
        encode_record(n, None, b"", None, None, date) for n in range(_MIN_SAMPLES)
    ]
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=512, d=8, steps=1
    ).as_bytes()


def _write_files(
    records: DataFrame,
    folder: str,
    dictionary: bytes,
    date: str,
    level: int,
    file_bytes: int,
) -> DataFrame:
    root_uri = task_uri(records.sparkSession, folder)

    def write_partition(batches: Batches) -> Iterator[dict]:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, compression_dict, write_checksum=True
        )
        rows = (row for batch in batches for row in zip(*batch.columns))
        encoded = (
            encode_record(*(value.as_py() for value in row), date) for row in rows
        )
        for first_record in encoded:
            name = f"{uuid.uuid4().hex}.warc.zst"
            count = 0
            uncompressed_bytes = 0
            with whole_file(file_system, f"{root}/{name}") as out:
                bytes_written = out.write(encode_dictionary_frame(dictionary))
                for record in itertools.chain([first_record], encoded):
                    bytes_written += out.write(compressor.compress(record))
                    count, uncompressed_bytes = count + 1, uncompressed_bytes + len(
                        record
                    )
                    if bytes_written >= file_bytes:
                        break
            sizes = {
                "record_bytes": [uncompressed_bytes],
                "file_bytes": [bytes_written],
            }
            yield {"file": [name], "records": [count]} | sizes

    return map_batches(records, write_partition, _FILES_SCHEMA)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    sample_records: int = 1_000,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id gets the
    response record and the others get revisit records. The dictionary is trained on
    `sample_records` records. The manifest is committed last, so failed tasks' files are never read.

    The payload is the full HTML in UTF-8, or empty if `html` is null. A null or empty URL becomes
    `urn:page:<id>`; other URLs are percent-encoded as needed. Duplicate rows are all written, rows
    with a null id are dropped, and empty input produces an archive with no files.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    ).dropna(subset="page_id")
    dictionary = _train_dictionary(pages, date, sample_records, dictionary_bytes)
    records = pages.join(_find_revisits(pages, min_revisit_bytes), "page_id", "left")
    manifest = _write_files(records, folder, dictionary, date, level, file_bytes)
    manifest.write.parquet(f"{folder}/files")
    return list_archive_files(pages.sparkSession, folder)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: each file's name, record count, and size before and after compression."""
    return spark.read.schema(_FILES_SCHEMA).parquet(f"{folder}/files")


def _batch_by_bytes(records: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        if (batch_bytes := batch_bytes + 256 + len(record[-1] or b"")) >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive written by `write_archive`, returning one row per record.

    Revisit records have the size and digest of the full payload, but a null `payload`. Files are
    streamed rather than loaded into memory. A corrupt or truncated file fails the job.
    """
    root_uri = task_uri(spark, folder)

    def read_partition(batches: Batches) -> Iterator[dict]:
        file_system, root = fs.FileSystem.from_uri(root_uri)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            remaining = entry["records"]
            with file_system.open_input_stream(f"{root}/{entry['file']}", None) as file:
                for records in _batch_by_bytes(read_records(file)):
                    remaining -= len(records)
                    yield dict(zip(_RECORD_FIELDS, zip(*records)))
            if remaining:
                raise ValueError(f"{entry['file']} lacks {remaining} of its records")

    manifest = repartition_by_key(list_archive_files(spark, folder), ["file"])
    return map_batches(
        manifest, read_partition, ", ".join(map(" ".join, _RECORD_FIELDS.items()))
    )
