"""Tests for vectorized tokenization and the helpers that run vectorized code on Spark."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, create_labels_df
from tripledger.llm.batches import (
    apply_text_udf,
    sum_partitions,
    text_or_empty,
    slice_by_bytes,
)
from tripledger.llm.training import collect_labelled_sample
from tripledger.llm.words import TokenizedTexts

WORD_PATTERN = regex.compile(r"(?V1)[[\pL\pM\pN]&&[　-鿿]]|[[\pL\pM\pN]--[　-鿿]]+")
ALPHABET = "abAB 1.\n\x00_éÉİẞ́\xa0—東の。\N{TAXI}\N{DESERET CAPITAL LETTER BEE}"


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text(ALPHABET, max_size=40), max_size=5))
@example(
    [
        "aaaaaaaabbbbbbbb11111111 aaaaaaaa11111111bbbbbbbb bbbbbbbbaaaaaaaa11111111",
        "a" * 99,
    ]
)
def test_tokenization_matches_reference_regex(texts):
    tokens = TokenizedTexts(pa.array(texts, pa.string()))
    matches = [
        (row, match)
        for row, text in enumerate(texts)
        for match in WORD_PATTERN.finditer(text)
    ]
    assert list(zip(tokens.owners(), *tokens.spans())) == [
        (row, *m.span()) for row, m in matches
    ]

    lowered = [pc.utf8_lower(match[0]).as_py() for _, match in matches]
    for keys, terms in (tokens.keys(), lowered), (
        tokens.stem_keys(3),
        [w[:3] for w in lowered],
    ):
        assert len(set(keys)) == len(set(terms)) == len(set(zip(keys, terms)))


def test_slice_by_bytes_covers_all_rows_and_limits_slice_size():
    texts = pa.array(["", "x" * 5_000, "y", *[""] * 20])
    slices = list(slice_by_bytes(texts, 1_000))
    assert [row for chunk in slices for row in range(chunk.start, chunk.stop)] == list(
        range(23)
    )
    assert (
        slices[0] == slice(0, 2)
        and max(chunk.stop - chunk.start for chunk in slices) <= 8
    )


@pytest.mark.parametrize("fan_in", [2, 256])
def test_sum_partitions_merges_multi_chunk_partial_sums(spark, monkeypatch, fan_in):
    monkeypatch.setattr("tripledger.llm.batches.FAN_IN", fan_in)

    def accumulate_ids(acc, batches):
        for batch in batches:
            acc[:, batch["id"].to_numpy() * 1_000] += [[1], [2]]

    total = sum_partitions(
        spark.range(70, numPartitions=5), accumulate_ids, (2, 70_000)
    )
    assert total[:, ::1_000].tolist() == [[1] * 70, [2] * 70] and total.sum() == 210


def test_invalid_utf8_does_not_fail_task(spark):
    # The 0xFF byte deliberately makes this string invalid UTF-8.
    text = text_or_empty(F.unhex(F.lit("61FF2062")).cast("string"))
    word_count = apply_text_udf(
        lambda texts: pa.array(TokenizedTexts(texts).counts), "long", text
    )
    assert spark.range(1).select(word_count).first()[0] == 2


def test_sample_respects_size_limits_and_includes_minority_class(spark):
    texts = (
        [f"text {n:04}" for n in range(400)]
        + ["text 0399"] * 50
        + ["x" * 999, "no label"]
    )
    labels_df = create_labels_df(
        spark, [n < 20 for n in range(451)] + [None], "boolean"
    )
    sample = collect_labelled_sample(
        create_documents_df(spark, texts), labels_df, max_rows=60, max_bytes=50 * 9
    )

    sampled_texts = sample.texts.to_pylist()
    assert len(sampled_texts) == len(set(sampled_texts)) == 50
    assert sample.labels.tolist() == [text < "text 0020" for text in sampled_texts]
    assert sample.labels.sum() == 20 and np.isclose(sample.weights.sum(), 400)
