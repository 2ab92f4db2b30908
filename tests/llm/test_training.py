"""Tests for the size-limited sample used to train the classifiers."""

from tests.llm.corpus import DOCUMENTS_SCHEMA, table
from tripledger.llm.training import collect_labelled_sample

LABELS_SCHEMA = "doc_id long, label int"


def test_duplicate_rows_and_ids_do_not_inflate_collected_row_count(spark, monkeypatch):
    rows = [
        (0, "too long " * 100),
        *[(0, "a copy")] * 3_000,
        (1, "one"),
        (1, "another"),
        (2, None),
    ]
    documents_df = table(spark, DOCUMENTS_SCHEMA, rows)
    labels_df = table(spark, LABELS_SCHEMA, [(0, 1), (0, 1), (1, 0), (2, 0)])
    collected_tables = []
    original_to_arrow = type(documents_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(documents_df), "toArrow", spy_to_arrow)
    sample = collect_labelled_sample(
        documents_df, labels_df, max_rows=10, max_bytes=800
    )
    expected = [("", 0), ("a copy", 1), ("another", 0), ("one", 0)]
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == expected
    assert max(map(len, collected_tables)) == len(expected)


def test_sample_balances_classes_and_weights_restore_class_counts(spark):
    documents_df = table(
        spark, DOCUMENTS_SCHEMA, [(n, f"text {n}") for n in range(2_000)]
    )
    labels_df = table(spark, LABELS_SCHEMA, [(n, int(n < 100)) for n in range(2_000)])
    sample = collect_labelled_sample(
        documents_df, labels_df, max_rows=100, max_bytes=10_000
    )
    assert len(sample.texts) == 100 and 35 <= sample.labels.sum() <= 65
    assert [
        round(sample.weights[sample.labels == label].sum()) for label in (0, 1)
    ] == [1_900, 100]
