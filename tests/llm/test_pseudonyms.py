"""Format-preserving pseudonymization tests. All keys, numbers and addresses are synthetic."""

import re
from datetime import datetime
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from starwright.llm.pseudonyms import permute, pseudonymize, depseudonymize
from starwright.llm.queries import PSEUDONYM_KEY_SETTING, pseudonymized_documents
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    write_documents,
    uses_python_udf,
)

KEY = "a key for the tests"
VALID_PII = [
    *(
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "GB82 WEST 1234 5698 7654 32",
        "667-12-3456",
    ),
    *(
        "192.0.2.17",
        "+1 (017) 555-7713",
        "017-555-7713",
        "+49 30 5550123",
        "Zoé.34@mail7.example.com",
    ),
    *(
        "2021-03-04",
        "4 March 2021",
        "Mar 4, 2021",
        "04.03.2021",
        "03/04/2021",
        "b44e15e09fd311c3cf3163b66d5a9875",
    ),
]
INVALID_PII = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-12-3456",
    "1.2.3.256",
    "1.2.3.4.5",
    "2021-02-30",
]
INVALID_PII += ["x4111111111111111", "version 3.14", "1234", "user@host"]


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c
        for c in text
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def originals(spark):
    rows = [
        (doc_id, f"See {value}, or ({value})!")
        for doc_id, value in enumerate(VALID_PII + INVALID_PII)
    ]
    return make_documents_df(
        spark, rows + [(8000, " ".join(VALID_PII * 20))] + EDGE_CASE_DOCUMENTS
    )


@pytest.fixture(scope="module")
def replaced(originals):
    """Map each value to its pseudonym, checking that every occurrence gets the same one."""
    texts = dict(collect_sorted(pseudonymize(originals, KEY), "doc_id", "text"))
    pseudonyms = [
        re.fullmatch(r"See (.+), or \(\1\)!", texts[i])[1]
        for i in range(len(VALID_PII + INVALID_PII))
    ]
    assert texts[8000] == " ".join(pseudonyms[: len(VALID_PII)] * 20)
    return dict(zip(VALID_PII + INVALID_PII, pseudonyms))


def test_permute_is_bijective_and_key_dependent(spark):
    domain = [list(symbols) for symbols in product(range(5), range(7), range(10))]
    df = make_df(spark, [(symbols,) for symbols in domain], "symbols array<int>")
    outputs = df.select(
        [permute(F.col("symbols"), F.lit([5, 7, 10]), key=key) for key in "ab"]
    ).collect()
    assert sorted(output_a for output_a, _ in outputs) == domain
    assert sum(output_a == output_b for output_a, output_b in outputs) < 10


def test_replaces_only_valid_pii_and_preserves_format(replaced):
    assert all(replaced[value] != value for value in VALID_PII)
    assert all(
        shape(replaced[value]) == shape(value)
        for value in VALID_PII
        if "Mar" not in value
    )
    assert all(replaced[value] == value for value in INVALID_PII)


def test_pseudonyms_pass_luhn_iban_and_ipv4_validation(replaced):
    for card in VALID_PII[:3]:
        reversed_digits = enumerate(reversed(extract_digits(replaced[card])))
        assert (
            sum(
                sum(divmod(int(digit) * (1 + pos % 2), 10))
                for pos, digit in reversed_digits
            )
            % 10
            == 0
        )
    iban = replaced[VALID_PII[3]].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(replaced["192.0.2.17"])


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert (
        extract_digits(replaced["4111 1111 1111 1111"]) == replaced["4111111111111111"]
    )
    assert extract_digits(replaced["+1 (017) 555-7713"]) == "1" + extract_digits(
        replaced["017-555-7713"]
    )
    formats = ["%Y-%m-%d", "%d %B %Y", "%b %d, %Y", "%d.%m.%Y", "%m/%d/%Y"]
    assert (
        len(
            {
                datetime.strptime(replaced[value], pattern)
                for value, pattern in zip(VALID_PII[10:], formats)
            }
        )
        == 1
    )


def test_detects_pii_adjacent_to_words_and_years(spark):
    cases = [
        ("{} BIC GEBABEBB", "BE68 5390 0754 7034"),
        ("{} EUR", "ES91 2100 0418 4502 0005 1332"),
        ("{} 250 euros", "AT61 1904 3002 3457 3201"),
        ("since 2024 {}", "4111 1111 1111 1111"),
        ("{} 2024", "4111 1111 1111 1111"),
    ]
    texts = [
        text for template, value in cases for text in (value, template.format(value))
    ]
    pseudonymized_df = pseudonymize(
        make_documents_df(spark, list(enumerate(texts))), KEY
    )
    actual = [text for _, text in collect_sorted(pseudonymized_df, "doc_id", "text")]
    assert not set(actual) & set(texts)
    assert actual[1::2] == [
        template.format(pseudonym)
        for (template, _), pseudonym in zip(cases, actual[::2])
    ]


def test_round_trip_restores_all_rows_without_python_udfs(originals):
    restored_df = depseudonymize(pseudonymize(originals, KEY), KEY)
    assert collect_sorted(restored_df) == collect_sorted(originals)
    assert not uses_python_udf(restored_df)


def test_missing_key_warns_or_raises(spark, tmp_path):
    with pytest.warns(UserWarning, match=PSEUDONYM_KEY_SETTING):
        assert (
            pseudonymized_documents(spark, write_documents(tmp_path, [])).collect()
            == []
        )
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_documents_df(spark, []), "")
