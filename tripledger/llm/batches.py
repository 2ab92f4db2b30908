"""Run vectorised code inside Spark tasks, on chunks small enough to fit in executor memory."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate size of a slice of texts, chosen so that its arrays stay in the CPU cache.
MAX_SLICE_BYTES = 1 << 18
# Per-row overhead added to the text size. Bounds the row count of a slice of empty texts.
_ROW_BYTES = 128
# Partial sums are shuffled in chunks of this many elements to spread the reduction across tasks.
_PIECE_LENGTH = 1 << 16
# Approximate maximum number of partial sums that one task merges per chunk.
FAN_IN = 256

Batches = Iterator[pa.RecordBatch]


def text_or_empty(text: Column | str = "text") -> Column:
    """Sanitise a text column: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def unit_hash(*cols: Column | str) -> Column:
    """Hash columns to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the `sample_size` rows with the lowest key hashes, sorting only about twice that."""
    is_candidate = unit_hash(key) * df.count() < 2 * sample_size + 64
    return df.where(is_candidate).orderBy(unit_hash(key)).limit(sample_size)


def slice_by_bytes(
    texts: pa.Array, slice_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Split an array of texts into slices of about `slice_bytes`, keeping each text intact."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    return runs((np.cumsum(sizes) - sizes) // slice_bytes)


def runs(*keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive rows with equal keys."""
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    boundaries = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(keys[0])]
    return (
        slice(start, end)
        for start, end in itertools.pairwise(boundaries)
        if start < end
    )


def slice_by_rows(length: int, step: int) -> Iterator[slice]:
    """Split `length` rows into consecutive slices of `step` rows."""
    return (slice(start, start + step) for start in range(0, length, step))


def places(counts: np.ndarray) -> np.ndarray:
    """Return within-group indices for the given group sizes: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` as an Arrow UDF to slices of a text column, which must not contain nulls."""

    @F.arrow_udf(return_type)
    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return compute_batch(text)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield dicts of output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if len(batch := pa.record_batch(columns, schema=arrow_schema)):
                yield batch

    return df.mapInArrow(compute_partition, schema)


def map_texts(
    documents: DataFrame, func: Callable[[np.ndarray, pa.Array], dict], schema: str
) -> DataFrame:
    """Apply `func` to the ids and texts of each slice of documents, skipping null ids."""

    def compute_slices(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                yield func(
                    batch["doc_id"][row_slice].to_numpy(), batch["text"][row_slice]
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return map_batches(texts.dropna(subset="doc_id"), compute_slices, schema)


def sum_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Run `accumulate` in place on a zeroed array per partition and return the sum of the arrays.

    Partial sums are merged by tree aggregation, so only one array is collected to the driver.
    """
    size = int(np.prod(shape))

    def compute_partial_sum(batches: Batches) -> Iterator[dict]:
        accumulate(partial_sum := np.zeros(shape), batches)
        for chunk in slice_by_rows(size, _PIECE_LENGTH):
            if (values := partial_sum.ravel()[chunk]).any():
                yield {"start": [chunk.start], "values": [values.tobytes()]}

    def sum_chunks(batches: Batches) -> Iterator[dict]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(values.as_py())
        yield {
            "start": list(sums),
            "values": [values.tobytes() for values in sums.values()],
        }

    schema = "start long, values binary"
    chunks = map_batches(df, compute_partial_sum, schema)
    num_partials = df.rdd.getNumPartitions()
    while (num_partials := -(-num_partials // FAN_IN)) > 1:
        branches = chunks.withColumn("branch", F.spark_partition_id() % num_partials)
        chunks = map_batches(
            branches.repartition("start", "branch"), sum_chunks, schema
        )
    total = np.zeros(size)
    for start, values in map_batches(
        chunks.repartition("start"), sum_chunks, schema
    ).collect():
        total[start : start + _PIECE_LENGTH] = np.frombuffer(values)
    return total.reshape(shape)
