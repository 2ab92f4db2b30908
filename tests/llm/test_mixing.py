"""Tests for raking token shares to targets and sampling with the resulting probabilities."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    create_documents_df,
    create_edge_case_documents,
    make_edge_case_rows,
    table,
)
from tests.support.work import recorded
from tripledger.llm.mixing import Mixture, rake

ROWS = np.array([0, 0, 1, 1])
COLUMNS = np.array([0, 1, 0, 1])
EQUAL_SHARES = [np.array([0.5, 0.5])] * 2


def compute_sampling_probabilities(tokens, target_shares, keep_share):
    row_factors, column_factors = rake(
        [ROWS, COLUMNS], np.array(tokens), target_shares, keep_share
    )
    return np.minimum(1, row_factors[ROWS] * column_factors[COLUMNS])


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = [400, 100, 100, 100]
    assert tokens * compute_sampling_probabilities(
        tokens, EQUAL_SHARES, 60 / 700
    ) == pytest.approx([20, 10, 10, 20])


def test_raking_compensates_for_saturated_cell():
    tokens = [900, 100, 100, 10]
    assert tokens * compute_sampling_probabilities(
        tokens, EQUAL_SHARES, 200 / 1_110
    ) == pytest.approx([10, 90, 90, 10])


def test_rare_category_limits_mixture_size():
    tokens = [100, 100, 5, 5]
    assert tokens * compute_sampling_probabilities(
        tokens, EQUAL_SHARES, 1.0
    ) == pytest.approx([5, 5, 5, 5])


def test_conflicting_targets_are_logged(caplog):
    probs = compute_sampling_probabilities(
        [50, 0, 0, 50], [np.array([0.9, 0.1]), np.array([0.1, 0.9])], 0.2
    )
    assert np.all((probs >= 0) & (probs <= 1)) and "cannot all be met" in caplog.text


def compute_token_shares(plan, weights, column):
    return (plan.tokens * weights).groupby(plan[column]).sum() / (
        plan.tokens * weights
    ).sum()


def test_meets_explicit_source_language_and_topic_targets(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            "w " * rng.randint(0, 40),
            *map(rng.choice, ["eeef", ["hot", "b", str(n)], "xy"]),
        )
        for n in range(6_000)
    ]
    targets = {
        "source": {"hot": 0.3, "b": 0.4},
        "lang": {"e": 0.3, "f": 0.2, "absent": 0.5},
        "topic": {"x": 0.7, "y": 0.3},
    }
    documents = table(spark, f"{DOCUMENTS_SCHEMA}, subject string", rows)
    plan = (
        Mixture(documents, targets, keep_share=0.4, topic_column="subject")
        .plan()
        .toPandas()
    )

    assert (plan.tokens * plan.probability).sum() == pytest.approx(
        0.4 * plan.tokens.sum()
    )
    for column, value, share in (
        ("source", "hot", 0.3),
        ("lang", "f", 0.4),
        ("topic", "x", 0.7),
    ):
        assert compute_token_shares(plan, plan.probability, column)[
            value
        ] == pytest.approx(share)
        assert compute_token_shares(plan, plan.sampled, column)[value] == pytest.approx(
            share, abs=0.03
        )


def test_infers_topics_and_smooths_shares_without_targets(spark):
    generator = TextGenerator(2)
    topics = ["harbour anchor sailor vessel ", "garden flower meadow blossom "]
    rows = [
        (n, topics[n % 5 == 0] * 5 + generator.text(9, 9), "ef"[n % 2], "s")
        for n in range(500)
    ]
    plan = (
        Mixture(table(spark, DOCUMENTS_SCHEMA, rows), smoothing=0.5, topics=2)
        .plan()
        .toPandas()
    )
    assert plan.groupby(plan.doc_id % 5 == 0).topic.nunique().tolist() == [1, 1]
    assert sorted(
        compute_token_shares(plan, plan.probability, "topic")
    ) == pytest.approx([1 / 3, 2 / 3])


@pytest.mark.parametrize("by_joins", [False, True])
def test_meets_per_source_targets_with_hundreds_of_small_sources(
    spark, monkeypatch, by_joins
):
    if by_joins:
        monkeypatch.setattr("tripledger.llm.mixing._CELLS_IN_MEMORY", 0)
    sizes = [("hot", 2_000), (None, 20), *((f"s{n}", 10 + n % 7) for n in range(300))]
    cells = [
        ("w " * (size * multiplier - 1), lang, source, "x")
        for source, size in sizes
        for lang, multiplier in [("common", 249), ("rare", 1)]
    ]
    rows = [(n, *cell) for n, cell in enumerate(cells)]
    documents = table(spark, f"{DOCUMENTS_SCHEMA}, subject string", rows)
    mixture = Mixture(documents, keep_share=0.1, topic_column="subject")
    plan = mixture.plan().toPandas()

    assert (plan.tokens * plan.probability).sum() == pytest.approx(
        0.1 * plan.tokens.sum()
    )
    for column in "source", "lang":
        smoothed = plan.fillna("null").groupby(column).tokens.sum() ** 0.7
        actual = compute_token_shares(plan.fillna("null"), plan.probability, column)
        assert actual.to_dict() == pytest.approx((smoothed / smoothed.sum()).to_dict())
    sampled_df = mixture.sample()
    assert sampled_df.columns == documents.columns
    assert sorted(row.doc_id for row in sampled_df.collect()) == sorted(
        plan.doc_id[plan.sampled]
    )


def test_tiny_source_is_fully_sampled_and_limits_mixture_only_with_zero_shortfall(
    spark, caplog
):
    rows = [
        (0, "", "e", "stray"),
        *((n, "w " * 999, "e", "big") for n in range(1, 101)),
    ]
    documents = table(spark, DOCUMENTS_SCHEMA, rows)
    plan = Mixture(documents, topic_column="lang").plan().toPandas()
    assert (plan.tokens * plan.probability).sum() == pytest.approx(
        0.6 * plan.tokens.sum()
    )
    assert (
        plan.probability[plan.doc_id == 0].item() == 1 and "kept whole" in caplog.text
    )

    plan = Mixture(documents, topic_column="lang", max_shortfall=0).plan().toPandas()
    source_share = compute_token_shares(plan, plan.probability, "source")["stray"]
    assert (
        source_share == pytest.approx(1 / (1 + 100_000**0.7))
        and "limit the mix" in caplog.text
    )


def test_sample_matches_plan_with_one_python_eval_and_no_shuffle(spark):
    generator = TextGenerator(3)
    rows = [(n, generator.text(), "eef"[n % 3], f"s{n % 4}") for n in range(400)]
    mixture = Mixture(table(spark, DOCUMENTS_SCHEMA, rows), smoothing=0.1)
    with recorded(spark) as metrics:
        sampled_ids = sorted(row.doc_id for row in mixture.sample().collect())
    assert sampled_ids == sorted(
        row.doc_id for row in mixture.plan().where("sampled").collect()
    )
    assert len(list(metrics.nodes("ArrowEvalPython"))) == 1 and not list(
        metrics.nodes("Exchange")
    )


def test_token_counting_and_sampling_handle_edge_case_rows(spark):
    documents = create_edge_case_documents(spark)
    mixture = Mixture(documents)
    plan = mixture.plan().collect()
    tokens = {row.doc_id: row.tokens for row in plan}
    assert [tokens[doc_id] for doc_id in range(8)] == [1, 1, 1, 1, 2, 5, 2, 120_001]
    assert len(plan) == len(make_edge_case_rows()) == len(set(plan)) + 1
    assert all(0 < row.probability <= 1 for row in plan)

    sampled_df = mixture.sample()
    assert sampled_df.columns == documents.columns
    expected_ids = sorted(row.doc_id for row in plan if row.sampled)
    assert (
        sorted(doc_id for (doc_id,) in sampled_df.select("doc_id").collect())
        == expected_ids
    )


def test_empty_input_returns_empty_plan_and_unknown_targets_raise(spark):
    assert Mixture(create_documents_df(spark, [])).plan().collect() == []
    with pytest.raises(ValueError, match="no targets for"):
        Mixture(create_documents_df(spark, []), {"colour": {}})
