"""Tests for detecting and redacting identifiers and quasi-identifiers. All PII is synthetic."""

import re
import time

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    create_documents_df,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows_equal
from tests.support.work import recorded
from tripledger.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from tripledger.llm.sanitisation import find_personal_data, sanitise


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    doubled = [
        sum(extract_digits(str(2 * digit))) for digit in extract_digits(text)[-2::-2]
    ]
    return (
        14 <= len(extract_digits(text)) <= 19
        and sum(doubled + extract_digits(text)[::-2]) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@.-_+ ()é٣",
    "a",
    "b.c",
    "0",
    "1.2",
    "255.",
    "256",
    "0007",
    "4111 1111 ",
    "1111-1111",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
@example("a@b.c_d@e.f a@b.c@d.e @a.b@c.d a@b@c.d")
@example("1.2.3.4.5.6.7.8 256.1.1.1.1 +4111 1111 1111 1111 +1 (555) 010-0199.")
def test_identifiers_match_reference_regexes(text):
    assert [span[:3] for span in find_identifiers(text)] == find_reference_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not find_reference_spans(text)


def test_long_runs_of_letters_or_digits_take_linear_time():
    start_time = time.process_time()
    assert (
        find_identifiers("a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1 +1" + " " * 10**6)
        == []
    )
    assert time.process_time() - start_time < 5


def add_background_texts(*texts):
    """Return `texts` followed by background texts that share their common words."""
    return [*texts, *(f"ask the marshal or see note{n} today" for n in range(60))]


def test_quasi_identifier_is_redacted_in_all_documents(spark):
    pii_texts = [f"ask Quorvax Marbella, 1{n} at QM@X.test today" for n in range(19)]
    texts = add_background_texts(
        *pii_texts, "\N{TAXI} see QUORVAX or marbella", "Zed z@x.test", "Zed"
    )
    rows_by_id = {
        row.doc_id: row for row in sanitise(create_documents_df(spark, texts)).collect()
    }

    # The prefix "quo" is unique to one person, while "mar" is common enough to keep.
    assert rows_by_id[0].text == "ask  Mar*, 10  [email] today"
    assert rows_by_id[19].text == "\N{TAXI} see  or mar*"
    assert [span[:3] for span in rows_by_id[19].spans] == [
        (6, 13, "term"),
        (17, 25, "term"),
    ]
    assert [rows_by_id[n].text for n in range(20, len(texts))] == [
        "Zed [email]",
        *texts[21:],
    ]


def test_term_is_redacted_regardless_of_distance_from_identifier(spark):
    body = "ask the marshal today " * 30
    pii_texts = [f"Ilvane {body}note{n} Quorvax a@x.test" for n in range(6)]
    pii_texts += [
        f"Ilvane Quorvax {body}note{n} a@x.test or a@x.test" for n in range(6, 10)
    ]
    texts = add_background_texts(*pii_texts)
    expected = (
        re.sub("Ilvane|Quorvax", "", text).replace("a@x.test", "[email]")
        for text in texts
    )
    sanitised_df = sanitise(create_documents_df(spark, texts)).select("doc_id", "text")
    assert_rows_equal(sanitised_df, list(enumerate(expected)))


def test_disclosure_threshold_is_fraction_of_entity_information_content(spark):
    # Of 63 documents, 2 have the phone number and 4 have "velk": 1 + log(2 / 4) / log(64 / 2) = 0.8.
    texts = add_background_texts(
        "velk +1 555 010 0199", "+1-555-010-0199 velk", "velk", "a velk"
    )[:63]
    for threshold, expected_ids in (0.79, [0, 1, 2, 3]), (0.81, [0, 1]):
        pii_df = find_personal_data(
            create_documents_df(spark, texts), max_disclosure=threshold
        )
        assert sorted(row.doc_id for row in pii_df.collect()) == expected_ids


def test_common_words_are_not_shuffled_when_bitmap_filter_is_saturated(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("tripledger.llm.sanitisation._FILTER_BITS", 6)
    texts = [
        f"{verb} the name{n} at u{n}@x.test"
        for n in range(300)
        for verb in ("ask", "see")
    ]
    documents = create_documents_df(session, [*texts, *["ask the see at " * 100] * 500])
    with recorded(session) as metrics:
        rows = (
            find_personal_data(documents).selectExpr("doc_id", "spans.kind").collect()
        )
    assert dict(rows) == {doc_id: ["term", "email"] for doc_id in range(600)}
    # The 500 texts without PII contain 200,000 words, far above this limit.
    assert metrics.largest_task() < 10_000


def test_handles_edge_case_rows_duplicates_and_overlapping_spans(spark):
    duplicate = "Ilse ilse@x.test"
    overlap = "4111111111111111@10.0.0.1"
    pii_rows = [
        (20, duplicate),
        (20, duplicate),
        (21, duplicate),
        (22, overlap),
        (23, LONG_TEXT + " a@x.test"),
    ]
    documents = with_conflicting_columns(
        table(
            spark,
            DOCUMENTS_SCHEMA,
            [*make_edge_case_rows(), *pii_rows, (None, duplicate)],
        )
    )
    redacted = [(doc_id, "Ilse [email]", 1) for doc_id in (20, 20, 21)]
    redacted += [(22, "[email]", 3), (23, LONG_TEXT + " [email]", 1)]
    sanitised_df = sanitise(documents).selectExpr("doc_id", "text", "size(spans)")
    assert_rows_equal(
        sanitised_df, [*((*row, 0) for row in make_edge_case_rows()), *redacted]
    )


def test_distinct_texts_with_same_doc_id_keep_separate_spans(spark):
    texts = [
        "velk +1 555 010 0199",
        "+1-555-010-0199 velk",
        "see velk",
        "nothing to hide",
        None,
    ]
    rows = [*((0, text) for text in texts), *enumerate(add_background_texts(), start=1)]
    sanitised_df = sanitise(
        table(spark, DOCUMENTS_SCHEMA, rows), max_disclosure=0.8
    ).filter("doc_id = 0")
    expected = [(" [phone]", 2), ("[phone] ", 2), ("see ", 1), (texts[3], 0), (None, 0)]
    assert_rows_equal(sanitised_df.selectExpr("text", "size(spans)"), expected)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []
