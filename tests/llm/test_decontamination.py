"""Tests for the latent space (against a dense SVD) and leak detection on a synthetic corpus."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    TextGenerator,
    create_documents_df,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows_equal
from tests.support.work import recorded
from tripledger.llm.decontamination import (
    DecontaminationConfig,
    compute_lcs_length,
    drop_leaks,
    find_leaks,
)
from tripledger.llm.latent import Passages, Vocabulary, encode, fit_spaces

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=80)] * 2)
def test_lcs_length_matches_dynamic_programming_reference(pattern, text):
    lengths = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        matched = lengths[i, j] + (pattern[i] == text[j])
        lengths[i + 1, j + 1] = max(matched, lengths[i, j + 1], lengths[i + 1, j])
    assert compute_lcs_length(pattern, text) == lengths[-1, -1]


@pytest.mark.parametrize(("rank", "power_iterations"), [(40, 0), (3, 3)])
def test_distributed_svd_matches_dense_svd(spark, rank, power_iterations):
    generator = TextGenerator(1, "ka lo mi")
    vocabulary = Vocabulary(
        items := pa.array([generator.text(10, 50) for _ in range(4)])
    )
    corpus = vocabulary.terms(
        pa.array([generator.text(0, 90) + " other" for _ in range(60)])
    )

    def count_terms(texts):
        passages = (
            t[i : i + 32] for t in texts for i in range(0, max(1, len(t) - 16), 16)
        )
        return np.array(
            [np.bincount(p, minlength=vocabulary.size)[1:] for p in passages]
        )

    blocks = count_terms(corpus), count_terms(vocabulary.terms(items))
    idf = np.log((len(np.vstack(blocks)) + 1) / (np.vstack(blocks) > 0).sum(axis=0))
    tfidf = [
        b * idf / np.linalg.norm(b * idf, axis=1, keepdims=True).clip(1e-9)
        for b in blocks
    ]
    weighted = np.vstack(
        [b * np.sqrt(weight / len(b)) for b, weight in zip(tfidf, (1, 10))]
    )
    _, singular_values, vectors = np.linalg.svd(weighted)

    terms_df = spark.createDataFrame(pa.table({"terms": encode(corpus)})).repartition(3)
    queries = Passages(encode(vocabulary.terms(items)), vocabulary.dtype)
    (space,) = fit_spaces(
        terms_df, [queries], vocabulary, rank, power_iterations=power_iterations
    )
    assert space.idf[1:] == pytest.approx(idf)
    assert space.singular_values[:3] == pytest.approx(singular_values[:3], rel=1e-3)
    assert abs(space.vectors[1:, 0] @ vectors[0]) == pytest.approx(1, abs=1e-3)


def test_flags_copies_and_paraphrases_but_not_clean_documents(spark):
    generator = TextGenerator(2)
    items = [generator.words(generator.random.randint(20, 70)) for _ in range(30)]
    texts = [generator.text(0, 300) for _ in range(400)]
    expected = []

    def add_document(words, item_id=None, kind=None):
        if kind:
            expected.append((len(texts), item_id, kind))
        texts.append(
            f"{generator.text(0, 99)} {', '.join(words).upper()} {generator.text(0, 99)}"
        )

    def replace_every_nth(words, n):
        return ["reworded" if i % n == 1 else word for i, word in enumerate(words)]

    for item_id, words in enumerate(items):
        add_document(words, item_id, "copy")
        add_document(replace_every_nth(words, 4), item_id, "copy")
        add_document(
            [*replace_every_nth(words, 2), f"answer{item_id}"], item_id, "paraphrase"
        )
        add_document([*replace_every_nth(words, 2), "wrong"])
        add_document([*words[:5], f"answer{item_id}"])
        if len(words) >= 60:
            add_document(words[20:44], item_id, "excerpt")
    rows = [
        (item_id, " ".join(words), f"answer{item_id}")
        for item_id, words in enumerate(items)
    ]
    documents = create_documents_df(spark, texts)
    benchmark = table(spark, BENCHMARK_SCHEMA, rows)
    leaks_df = find_leaks(
        documents, benchmark, DecontaminationConfig("answer", block_bytes=5_000)
    )
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "kind"), expected)


def test_matches_exhaustive_search_on_rare_word_substitutions_and_short_excerpts(spark):
    generator = TextGenerator(4)
    items = [generator.words(generator.random.randint(24, 90)) for _ in range(30)]
    texts = [generator.text(0, 200) for _ in range(100)]
    word_counts = Counter(" ".join(texts).split())
    excerpts = set()
    # Add synthetically corrupted copies of the benchmark items.
    for item_id, words in enumerate(items):
        rarest_first = sorted(range(len(words)), key=lambda i: word_counts[words[i]])
        for fraction in 0.25, 0.33, 0.4:
            to_replace = rarest_first[: int(fraction * len(words))]
            leak = " ".join(
                "synonym" if i in to_replace else word for i, word in enumerate(words)
            )
            texts.append(f"{generator.text(0, 40)} {leak} {generator.text(0, 40)}")
        excerpts.add((len(texts), item_id))
        texts.append(
            f"{generator.text(0, 40)} {' '.join(words[7:20])} {generator.text(0, 40)}"
        )
    documents = create_documents_df(spark, texts)
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))

    exhaustive_df = find_leaks(
        documents, benchmark, DecontaminationConfig(relative_cosine=-np.inf)
    )
    expected = {row[:2] for row in exhaustive_df.collect()}
    assert excerpts < expected and len(expected) > 100
    assert {row[:2] for row in find_leaks(documents, benchmark).collect()} == expected
    clean_ids = {row.doc_id for row in drop_leaks(documents, benchmark).collect()}
    assert clean_ids == set(range(len(texts))) - {doc_id for doc_id, _ in expected}


def test_batching_blocks_reduces_corpus_scans_without_changing_results(spark, tmp_path):
    generator = TextGenerator(3)
    items = [generator.text(30, 50) for _ in range(40)]
    texts = [f"{generator.text()} {item} {generator.text()}" for item in items]
    texts += [generator.text() for _ in range(100)]
    create_documents_df(spark, texts).write.parquet(
        path := f"{tmp_path}/documents.parquet"
    )
    documents = spark.read.parquet(path)
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(items))
    block_bytes = sum(len(item) + 8 for item in items) // 4 + 1

    results = []
    for blocks_per_scan, expected_scans in (1, 4), (4, 1):
        config = DecontaminationConfig(
            block_bytes=block_bytes, blocks_per_scan=blocks_per_scan
        )
        with recorded(spark) as metrics:
            results.append(sorted(find_leaks(documents, benchmark, config).collect()))
        assert metrics.scans("documents") == expected_scans
        assert [row[:2] for row in results[-1]] == [
            (item_id, item_id) for item_id in range(40)
        ]
    unbatched, batched = ([row.cosine for row in rows] for rows in results)
    assert batched == pytest.approx(unbatched, abs=1e-4)
    clean_df = drop_leaks(
        documents,
        benchmark,
        DecontaminationConfig(block_bytes=block_bytes, blocks_per_scan=3),
    )
    assert_rows_equal(
        clean_df.select("doc_id"), [(doc_id,) for doc_id in range(40, 140)]
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question = (
        "Which river runs through the old town of Velm before it reaches the sea?"
    )
    items = [(1, question), (1, question), (2, question), (None, question)]
    items += [(3, None), (4, ""), (5, "one"), (6, "東京は日本の首都です")]
    contaminated = [(20, f"{LONG_TEXT} {question}"), (21, question), (21, question)]
    contaminated += [(22, "はい、東京は日本の首都です。")]
    documents = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*make_edge_case_rows(), *contaminated])
    )
    benchmark = with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))

    expected = [
        (doc_id, item_id, 1.0) for doc_id in (20, 21) for item_id in (1, 2, None)
    ]
    leaks_df = find_leaks(documents, benchmark).select("doc_id", "item_id", "lcs_share")
    assert_rows_equal(leaks_df, [*expected, (22, 6, 1.0)])
    clean_df = drop_leaks(documents, benchmark)
    assert clean_df.columns == documents.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), make_edge_case_rows())


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a b c d e")]), (["a b c d e"], [])]
)
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert (
        find_leaks(
            create_documents_df(spark, texts), table(spark, BENCHMARK_SCHEMA, items)
        ).collect()
        == []
    )
