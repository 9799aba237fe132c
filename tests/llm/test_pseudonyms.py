"""Test keyed permutations and pseudonymization. All keys and PII are synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlab.llm import policies, queries
from basketlab.llm.corpus import read_table
from basketlab.llm.feistel import KeyedPermutation
from basketlab.llm.pseudonyms import (
    Pseudonymizer,
    luhn_check_digit,
    pseudonymize,
    depseudonymize,
)
from tests.compare import to_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_executed_plan,
)

KEY = b"made-up key"
FORWARD = Pseudonymizer(KEY, 1)
BACKWARD = Pseudonymizer(KEY, -1)
VALID_PII = {
    "card": ["4111111111111111", "5500-0000-0000-0004", "3782 822463 10005"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["078-05-1120"],
    "ipv4": ["192.0.2.17", "0.0.0.0", "255.255.255.255"],
    "phone": ["+1 (088) 555-0142", "202-555-0142", "+44 20 7946 0958", "+4930901820"],
    "date": [
        "2024-02-29",
        "1.2.1999",
        "12/25/2020",
        "25/12/2020",
        "05 March 2020",
        "May 9, 1950",
    ],
    "email": ["Jo.Doe+7@mail.example.com", "a@example.org"],
}
INVALID_PII = (
    "4111111111111112 DE00370400440532013000 666-12-3456 078-00-1120 256.1.1.1 1.2.3.4.5 01.2.3.4"
    " 2023-02-29 1850-01-01 13/13/2020 3.4111111111111111 version 4.0 me@home +12345"
)


def to_format_mask(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 257, 1000])
def test_cipher_is_a_permutation_and_shift_has_no_fixed_points(size):
    cipher = KeyedPermutation(KEY, "tweak", size)
    values = list(range(size))
    encrypted = [cipher.encrypt(value) for value in values]
    assert sorted(encrypted) == values == [cipher.decrypt(value) for value in encrypted]
    assert size == 1 or all(cipher.shift(value, 1) != value for value in values)


def test_different_keys_and_tweaks_produce_different_permutations():
    ciphers = [
        KeyedPermutation(*pair, 10**6)
        for pair in [(KEY, "a"), (KEY, "b"), (b"other", "a")]
    ]
    assert all(
        len({cipher.encrypt(value) for cipher in ciphers}) == 3 for value in range(50)
    )


@pytest.mark.parametrize(
    "kind, value", [(kind, v) for kind in VALID_PII for v in VALID_PII[kind]]
)
def test_pseudonymization_preserves_format_and_round_trips(kind, value):
    text = f"é😀 {value}. End"
    pseudonymized, spans = FORWARD.rewrite(text)
    assert spans == [(kind, 3, 3 + len(value))]
    assert pseudonymized != text and to_format_mask(pseudonymized) == to_format_mask(
        text
    )
    assert BACKWARD.rewrite(pseudonymized) == (text, spans)


def test_pseudonyms_pass_independent_validation():
    assert luhn_check_digit("7992739871") == "3"
    iban = FORWARD.rewrite(VALID_PII["iban"][0])[0]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert date.fromisoformat(FORWARD.rewrite("2024-02-29")[0]).year in range(
        1900, 2100
    )


def test_invalid_pii_candidates_are_unchanged():
    assert FORWARD.rewrite(INVALID_PII) == (INVALID_PII, [])


@pytest.mark.parametrize(
    "one, other",
    [
        ("4111111111111111", "4111 1111 1111 1111"),
        ("(202) 555-0142", "+1 202.555.0142"),
        ("jo.doe@example.com", "Jo.Doe@Example.COM"),
    ],
)
def test_formatting_variants_get_consistent_pseudonyms(one, other):
    first, second = (
        re.sub(r"\W", "", FORWARD.rewrite(text)[0]).lower() for text in (one, other)
    )
    assert second.endswith(first)


def test_adjacent_pii_values_are_detected_separately():
    text = (
        "192.0.2.17 +1 (202) 555-0142 4111111111111111 a1@example.org 2020-01-05T10:00"
    )
    kinds = [kind for kind, _, _ in FORWARD.rewrite(text)[1]]
    assert kinds == ["ipv4", "phone", "card", "email", "date"]


@settings(deadline=None, database=None)
@given(
    st.dates(date(1900, 1, 1), date(2099, 12, 31)),
    st.sampled_from(
        ["{d:%Y/%m/%d}", "{d:%d/%m/%Y}", "{d.month}/{d.day}/{d:%Y}", "{d:%B %d, %Y}"]
    ),
)
def test_dates_round_trip(day, date_format):
    text = date_format.format(d=day)
    pseudonymized, _ = FORWARD.rewrite(text)
    assert pseudonymized != text and BACKWARD.rewrite(pseudonymized)[0] == text


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    card = VALID_PII["card"][0]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, card),
        (20, card),
        (None, f"{LONG_TEXT} {card}"),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "1 AS pii", "2 AS rewritten")
    result_df = pseudonymize(docs_df, KEY)
    rows_by_id = index_by_id(result_df)
    pseudonym = FORWARD.rewrite(card)[0]
    assert [(rows_by_id[n].text, rows_by_id[n].pii) for n in range(8)] == [
        (text, []) for text in EDGE_CASE_TEXTS
    ]
    assert (
        rows_by_id[20].text == pseudonym
        and rows_by_id[None].text == f"{LONG_TEXT} {pseudonym}"
    )
    assert result_df.count() == len(rows) and rows_by_id[20].rewritten == 2
    assert "Exchange" not in get_executed_plan(result_df)
    assert pseudonymize(docs_df.limit(0), KEY).count() == 0


def test_sample_corpus_round_trips_with_session_key(spark, medium_folder, configure):
    configure({policies.PSEUDONYM_KEY_CONF: KEY.decode()})
    original_df = read_table(spark, medium_folder, "documents").select("doc_id", "text")
    pseudonymized_df = queries.pseudonymized_documents(spark, medium_folder)
    changed_df = pseudonymized_df.select("doc_id", "text").exceptAll(original_df)
    assert changed_df.count() == pseudonymized_df.filter("n_pii > 0").count() > 10
    assert to_sorted_rows(
        depseudonymize(pseudonymized_df, KEY).select("doc_id", "text")
    ) == to_sorted_rows(original_df)
