"""Integration tests for the named queries and the pipeline on the sample tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import create_edge_case_documents
from tests.llm.test_neighbours import find_exact_neighbours
from tests.llm.test_sanitisation import REFERENCE_RULES, find_reference_spans
from tests.llm.test_simhash import plain_fingerprint, compute_reference_groups
from tests.llm.test_warc import build_expected_records
from tests.support.tables import to_multiset
from tripledger.llm import queries
from tripledger.sources.folders import materialize

QUERIES = [
    corpus_pipeline.run,
    queries.personal_data_spans,
    queries.raked_mixture,
    queries.tree_neighbours,
    queries.archived_pages,
    queries.balanced_shards,
    queries.quality_scores,
    queries.languages,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.benchmark_leaks,
]


@pytest.fixture(scope="module")
def result_of(spark, sample):
    """Look up a query's pandas result. Queries run concurrently, as each leaves cores idle."""

    def run_query(query):
        return query(spark, sample).toArrow().to_pandas(integer_object_nulls=True)

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def read(sample):
    return lambda name: pd.read_parquet(f"{sample}/{name}.parquet")


def rows_of(result):
    return to_multiset(result.itertuples(index=False))


def is_held_out(result, fold, num_folds):
    return [
        zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in result.doc_id
    ]


def test_personal_data_spans(result_of, read):
    result = result_of(queries.personal_data_spans).merge(
        read("documents"), how="right"
    )
    for row in result.itertuples():
        spans = sorted(find_reference_spans(row.text), key=lambda span: span[1])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(","))
        assert list(row[2:6]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
    assert 0 < (result.spans != "").mean() < 0.15


def test_raked_mixture(result_of, read):
    plan = result_of(queries.raked_mixture)
    assert len(plan) == len(read("documents"))
    for column in ("source", "lang", "topic"):
        smoothed = plan.groupby(column).tokens.sum() ** 0.7
        expected = (plan.tokens * plan.probability).groupby(plan[column]).sum()
        assert np.allclose(
            expected / expected.sum(), smoothed / smoothed.sum(), atol=1e-4
        )


def test_tree_neighbours(result_of, read):
    vectors = np.stack(read("embeddings").sort_values("vec_id").embedding).astype(float)
    expected = to_multiset(
        (q, v, s)
        for q, _, v, s in find_exact_neighbours(vectors, range(0, len(vectors), 50))
    )
    actual = rows_of(
        result_of(queries.tree_neighbours)[["query_id", "vec_id", "score"]]
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_archived_pages(result_of, read):
    expected = build_expected_records(read("pages").itertuples(index=False))
    assert rows_of(result_of(queries.archived_pages)) == to_multiset(expected)


def test_balanced_shards(result_of, read):
    result = result_of(queries.balanced_shards).merge(read("documents"), how="right")
    sizes = result.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16)) and sizes.max() < 1.005 * sizes.min()
    assert result.groupby("text").shard.nunique().max() == 1


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "threshold"),
    [
        (queries.quality_scores, "quality", 0, 5, 0.3),
        (queries.toxicity_scores, "toxic", 1, 3, 0.7),
    ],
)
def test_classifier_scores(result_of, read, query, label, fold, folds, threshold):
    scores = result_of(query)
    assert len(scores) == len(read("documents"))
    assert list(scores.held_out) == is_held_out(scores, fold, folds)
    assert list(scores.predicted) == list(scores.score >= threshold)
    held_out = scores[scores.held_out].merge(read("labels"))
    assert (held_out.predicted == held_out[label]).mean() >= 0.93


def test_languages(result_of, read):
    result = result_of(queries.languages).merge(read("documents"), how="right")
    assert list(result.held_out) == is_held_out(result, 2, 4)
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98


def test_simhash_groups(result_of, read):
    fingerprints = {
        row.doc_id: plain_fingerprint(row.text)
        for row in read("documents").itertuples()
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", group_id)
        for i, group_id in compute_reference_groups(fingerprints).items()
    ]
    assert rows_of(result_of(queries.simhash_groups)) == to_multiset(expected)


def test_benchmark_leaks(result_of, read):
    def normalise(texts):
        return texts.str.casefold().str.replace(r"\W+", " ", regex=True).str.strip()

    result = result_of(queries.benchmark_leaks).merge(read("documents"), how="right")
    items = list(normalise(read("benchmark").text))
    contains_item = normalise(result.text).map(
        lambda text: any(item in text for item in items)
    )
    assert contains_item.any() and result.contaminated[contains_item].all()
    assert (result.lcs_share[result.contaminated] >= 0.9).all()


def test_pipeline_samples_documents_that_pass_all_filters(result_of, read):
    result = result_of(corpus_pipeline.run)
    documents = read("documents")
    assert list(result.columns) == [*documents.columns, "shard", "slot"]
    assert (
        0.3 * len(documents)
        < len(result.merge(documents))
        == len(result)
        < 0.7 * len(documents)
    )
    assert not result.merge(result_of(queries.toxicity_scores)).predicted.any()
    assert result.merge(result_of(queries.simhash_groups)).component_id.is_unique
    assert not result.merge(result_of(queries.benchmark_leaks)).contaminated.any()
    assert (
        result.shard.nunique() == 16 and not result.duplicated(["shard", "slot"]).any()
    )


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, sample):
    def run_stage(stage, documents):
        result = materialize(stage(spark, documents, sample))
        assert sorted(result.columns) == sorted(documents.columns)
        return result.count()

    inputs = create_edge_case_documents(spark), create_edge_case_documents(spark).limit(
        0
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            [pool.submit(run_stage, stage, df) for df in inputs]
            for _, stage in corpus_pipeline.STAGES
        ]
    edge_case_counts, empty_counts = zip(
        *([future.result() for future in pair] for pair in futures)
    )
    assert (
        edge_case_counts[:3] == (10, 6, 10)
        and edge_case_counts[3] <= edge_case_counts[4] == 10
    )
    assert empty_counts == (0,) * 5


def test_written_shards_are_sorted_by_slot(spark, output):
    sharded_df = spark.range(99, -1, -1).selectExpr(
        "id % 2 AS shard", "id DIV 2 AS slot"
    )
    corpus_pipeline.write_shards(sharded_df, output)
    for shard in (0, 1):
        assert list(pd.read_parquet(f"{output}/shard={shard}").slot) == list(range(50))
