"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Covering LSH (Pagh, SODA 2016) assigns each bit position a non-zero vector of radius + 1 bits. Each
such vector v defines a mask that selects the positions whose vector has an odd dot product with v.
The vectors of any `radius` positions span a proper subspace, so some v is orthogonal to all of
them. Two fingerprints that differ only at those positions collide under that mask, so there are no
false negatives.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.llm.batches import (
    Batches,
    map_batches,
    apply_text_udf,
    slice_by_rows,
    text_or_empty,
)
from tripledger.llm.components import find_local_components, find_connected_components
from tripledger.operators.skew import salted_join, repartition_by_key
from tripledger.sources.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Buckets with more distinct fingerprints than this are split using masks over their unused bits.
BUCKET_LIMIT = 2_048

_ALL_BITS = (1 << 64) - 1
_HASH_BATCH_SIZE = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only recognise ASCII letters and whitespace.
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for batch in slice_by_rows(len(hashes), _HASH_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[batch].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise majority of its word shingles' XXH64 hashes.

    Tokenisation splits on ASCII whitespace and lowercases A-Z. Every occurrence of a shingle is
    counted. A text with fewer than `shingle_words` words forms a single shingle; null or blank
    text has fingerprint zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in encoded], pa.int64()
        )

    return apply_text_udf(hash_batch, "long", text_or_empty(text))


def build_covering_masks(radius: int, within: int = _ALL_BITS) -> list[int]:
    """Build covering LSH masks, each selecting about half the bits of `within`.

    For any `radius` of those bits, at least one mask excludes them all.
    """
    vectors = range(1, 2 << radius)
    bits = [1 << position for position in range(64) if within >> position & 1]
    bit_vectors = list(zip(bits, itertools.cycle(vectors)))
    return [
        sum(bit for bit, vec in bit_vectors if (vec & v).bit_count() % 2)
        for v in vectors
    ]


def _to_long_array(masks: list[int]) -> Column:
    signed = np.array(masks, np.uint64).view(np.int64)
    return F.expr(f"array({', '.join(f'{mask}L' for mask in signed)})")


def _assign_buckets(nodes: DataFrame, radius: int, bucket_limit: int) -> DataFrame:
    """Return one row per fingerprint and LSH `bucket`.

    Oversized buckets are split with a second level of masks. At radius 3 this leaves at most 16
    bits free, so no bucket exceeds 65,536 fingerprints regardless of skew.
    """
    masks = build_covering_masks(radius)
    refined = [
        [mask | extra for extra in build_covering_masks(radius, _ALL_BITS ^ mask)]
        for mask in masks
    ]
    bucket = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    hash_tables = F.posexplode(_to_long_array(masks)).alias("table", "mask")
    hashed = nodes.select("node", "fingerprint", hash_tables).withColumn(
        "bucket", bucket
    )
    oversized = materialize(
        hashed.groupBy("bucket").count().filter(F.col("count") > bucket_limit)
    )
    refined_masks = F.array(*map(_to_long_array, refined))[F.col("table")]
    final_masks = F.when(F.isnull("count"), F.array("mask")).otherwise(refined_masks)
    return (
        hashed.join(oversized, "bucket", "left")
        .withColumn("mask", F.explode(final_masks))
        .select(bucket.alias("bucket"), "fingerprint", "node")
    )


def _find_spanning_edges(rows: np.ndarray, radius: int) -> dict:
    """Return spanning forest edges connecting each bucket's fingerprints within `radius` bits.

    `rows` must hold complete buckets in sorted order. Produces fewer edges than input rows.
    """
    buckets = rows[0]
    fingerprints = rows[1].view(np.uint64)
    nodes = rows[2]
    roots = np.arange(len(buckets))
    left = np.arange(len(buckets))
    for offset in itertools.count(1):
        left = left[: np.searchsorted(left, len(buckets) - offset)]
        left = left[buckets[left] == buckets[left + offset]]
        if not len(left):
            break
        hits = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset]) <= radius
        ]
        if len(hits := hits[roots[hits] != roots[hits + offset]]):
            roots = find_local_components(
                len(roots), roots[hits], roots[hits + offset]
            )[roots]
    is_child = nodes[roots] != nodes
    return {"a": nodes[roots[is_child]], "b": nodes[is_child]}


def _build_similarity_edges(
    nodes: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    def find_partition_edges(batches: Batches) -> Iterator[dict]:
        rows = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack([rows, np.stack(batch.columns)])
            last_bucket_start = np.searchsorted(rows[0], rows[0, -1])
            yield _find_spanning_edges(rows[:, :last_bucket_start], radius)
            rows = rows[:, last_bucket_start:]
        yield _find_spanning_edges(rows, radius)

    buckets = repartition_by_key(
        _assign_buckets(nodes, radius, bucket_limit), ["bucket"]
    )
    ordered = buckets.sortWithinPartitions("bucket", "node")
    return map_batches(ordered, find_partition_edges, "a long, b long").distinct()


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Label each (`doc_id`, `fingerprint`) row with the smallest id in its connected component.

    Edges connect fingerprints within Hamming distance `max_distance`. Fingerprints are deduplicated
    first, so any number of copies costs one row per hash table.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    nodes = materialize(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").cast("long").alias("node"), F.count("*").alias("copies"))
    )
    components = find_connected_components(
        _build_similarity_edges(nodes, max_distance, bucket_limit)
    )
    labelled = nodes.join(components, "node", "left").select(
        "fingerprint",
        "copies",
        F.coalesce("component_id", "node").alias("component_id"),
    )
    joined = salted_join(fingerprints, labelled, ["fingerprint"], "copies", ["doc_id"])
    return joined.select("doc_id", "fingerprint", "component_id")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicates.

    Texts are hashed in full, regardless of length. Null and empty texts have fingerprint zero and
    so form one group. Rows with a null id add no edges, and empty input produces an empty result.
    """
    hashed = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(hashed, max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with a null id belong to no group and are dropped. Rows that share an id are treated as one
    document, and at most one of them is kept.
    """
    groups = near_duplicates(documents, shingle_words, max_distance)
    root_ids = groups.filter("doc_id = component_id").select("doc_id")
    # Use a sort-merge join: the id set grows with the corpus, and deduplication reuses the sort.
    return documents.join(root_ids.hint("merge"), "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
