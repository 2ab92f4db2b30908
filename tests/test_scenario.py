"""Tests for the reporting rules on a snapshot history small enough to verify manually."""

from pathlib import Path

import pytest
from tests.support.tables import assert_rows_equal
from tripledger.operators import rules
from tripledger.plans import audits, billing, reports


@pytest.mark.parametrize(
    "query",
    [
        audits.row_outcomes,
        audits.suppressed_bookings,
        billing.agent_scorecard,
        reports.route_counts,
    ],
)
def test_joined_rule_lists_match_inlined_result(spark, awkward, monkeypatch, query):
    inlined_rows = query(spark, awkward).collect()
    monkeypatch.setattr(rules, "MAX_INLINE_ENTRIES", 1)
    assert_rows_equal(query(spark, awkward), inlined_rows)
