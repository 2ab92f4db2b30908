"""Queries that run each corpus operator on a directory's full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import toxicity
from tripledger.llm.decontamination import find_leaks
from tripledger.llm.identifiers import KINDS
from tripledger.llm.language import fit_languages, identify_languages
from tripledger.llm.mixing import Mixture
from tripledger.llm.neighbours import find_nearest_neighbours
from tripledger.llm.quality import fit_quality, score_quality
from tripledger.llm.sanitisation import sanitise
from tripledger.llm.sharding import shard_documents
from tripledger.llm.simhash import near_duplicates
from tripledger.llm.warc import read_archive, write_archive
from tripledger.sources.folders import work_folder

QUALITY_THRESHOLD = 0.3
# Vectors whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_SAMPLE_INTERVAL = 50


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read `<tables>/<name>.parquet`."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents whose id hashes to the given holdout fold."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _select_training_labels(
    df: DataFrame, label_col: str, held_out: Column
) -> DataFrame:
    return df.filter(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _with_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII counts by kind, PII span digest and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return sanitise(read_corpus_table(spark, tables, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def raked_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampling probability and draw for a more balanced category mix."""
    return Mixture(read_corpus_table(spark, tables, "documents")).plan()


def tree_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding among all other embeddings."""
    vectors = read_corpus_table(spark, tables, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), k=5
    )


def archived_pages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive in `output`, then read back each record's metadata."""
    output = output or work_folder(spark, "warc")
    write_archive(read_corpus_table(spark, tables, "pages"), output)
    records = read_archive(spark, output)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size.

    `law` names the balancing metric. When balancing by bytes, adding a shard reassigns rows across
    all shards, so `grown_shard` is always null.
    """
    assignments = shard_documents(read_corpus_table(spark, tables, "documents"))
    metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", metric, "shard", "slot", grown_shard
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    documents = read_corpus_table(spark, tables, "documents")
    held_out = _in_fold(0, 5)
    labels = _select_training_labels(
        read_corpus_table(spark, tables, "labels"), "quality", held_out
    )
    scores = score_quality(documents, fit_quality(documents, labels))
    return _with_predictions(scores, held_out, QUALITY_THRESHOLD)


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, tables, "documents")
    held_out = _in_fold(2, 4)
    model = fit_languages(
        documents, _select_training_labels(documents, "lang", held_out)
    )
    predictions = identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def build_toxicity_model(spark: SparkSession, tables: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents in `tables`, holding out a third of the labels."""
    labels = _select_training_labels(
        read_corpus_table(spark, tables, "labels"), "toxic", _in_fold(1, 3)
    )
    return toxicity.fit_toxicity(read_corpus_table(spark, tables, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity with the model from `build_toxicity_model`."""
    documents = read_corpus_table(spark, tables, "documents")
    scores = toxicity.score_toxicity(documents, build_toxicity_model(spark, tables))
    return _with_predictions(scores, _in_fold(1, 3), toxicity.THRESHOLD)


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicates(read_corpus_table(spark, tables, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's benchmark contamination flag, leaked item count and best match."""
    documents = read_corpus_table(spark, tables, "documents")
    leaks = find_leaks(documents, read_corpus_table(spark, tables, "benchmark"))
    match_details = F.struct("lcs_share", "answer_share", "cosine", "kind", "item_id")
    leak_summary = leaks.groupBy("doc_id").agg(
        F.count("*").alias("items"), F.max(match_details).alias("clearest")
    )
    joined = documents.select("doc_id").join(leak_summary, "doc_id", "left")
    item_count = F.coalesce("items", F.lit(0))
    return joined.select(
        "doc_id",
        (item_count > 0).alias("contaminated"),
        item_count.alias("items"),
        "clearest.*",
    )
