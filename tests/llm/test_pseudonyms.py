"""Test that pseudonyms are format-preserving, valid, consistent and reversible with the key.

All PII and keys in this module are synthetic.
"""

import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, length, lit, replace

from assaykit.llm.feistel import FeistelCipher
from assaykit.llm.pseudonyms import pseudonymize, pseudonymize_text
from assaykit.llm.queries import PSEUDONYM_SECRET_SETTING, pseudonymized_documents
from assaykit.session import temporary_settings
from assaykit.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tests.support.rows import evaluate_expression, collect_sorted_rows

KEY = "test key"
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "NL91 ABNA 0417 1643 00",
    ],
    "ssn": ["078-05-1120", "899-99-9999", "667-01-0001"],
    "ip": ["192.0.2.55", "255.255.255.0"],
    "date": ["1987-11-23", "11/23/1987", "23.11.1987", "2000/02/29"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+442079460958"],
    "email": [
        "Jo.Doe42@mail.example.com",
        "jo.doe42@mail.example.com",
        "renée_7@example.org",
    ],
}
NON_PII_TEXTS = [
    "4111111111111112 DE88370400440532013000 000-12-3456 666-12-3456 123-00-4567",
    "256.1.1.1 01.2.3.4 1.2.3.4.5 2023-02-29 13/13/2020 1899-12-31 February 30, 2020",
    "version 4.0. of 2019, page 12, 3.1415926535897932 and f4111111111111111a, @home, +15",
]


def pseudonymize_texts(spark, texts, key=KEY, inverse=False):
    return evaluate_expression(
        spark, pseudonymize_text(col("x"), key, inverse=inverse), "string", texts
    )


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn_check(text):
    reversed_digits = enumerate(map(int, extract_digits(text)[::-1]))
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in reversed_digits
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [value for examples in PII_VALUES.values() for value in examples]
    return dict(zip(values, pseudonymize_texts(spark, values)))


@pytest.mark.parametrize("radices", [[10], [10, 10, 10], [3, 26, 2, 5]])
def test_cipher_is_invertible_permutation(spark, radices):
    domain = [list(digits) for digits in product(*map(range, radices))]
    encrypted = evaluate_expression(
        spark, FeistelCipher(KEY).permute(col("x"), lit(radices)), "array<int>", domain
    )
    decrypt_expr = FeistelCipher(KEY, inverse=True).permute(col("x"), lit(radices))
    assert (
        sorted(encrypted)
        == domain
        == evaluate_expression(spark, decrypt_expr, "array<int>", encrypted)
    )
    assert len(radices) == 1 or sum(a == b for a, b in zip(domain, encrypted)) < 10


def test_replaces_every_pii_type_and_preserves_format(pseudonyms):
    for pii_type, examples in PII_VALUES.items():
        for value in examples:
            text, detected_types = pseudonyms[value]
            assert (
                detected_types == [pii_type]
                and text != value
                and shape(text) == shape(value)
            )


def test_pseudonyms_are_valid_values(pseudonyms):
    assert all(
        passes_luhn_check(pseudonyms[value].text) for value in PII_VALUES["card"]
    )
    for value in PII_VALUES["iban"]:
        iban = pseudonyms[value].text.replace(" ", "")
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    for value in PII_VALUES["ip"]:
        assert max(map(int, pseudonyms[value].text.split("."))) <= 255


def test_pseudonyms_are_consistent_across_formats(spark, pseudonyms):
    def get_pseudonym(pii_type, index):
        return pseudonyms[PII_VALUES[pii_type][index]].text

    assert extract_digits(get_pseudonym("card", 0)) == extract_digits(
        get_pseudonym("card", 1)
    )
    assert extract_digits(get_pseudonym("iban", 0)) == extract_digits(
        get_pseudonym("iban", 1)
    )
    assert extract_digits(get_pseudonym("phone", 0)) == "1" + extract_digits(
        get_pseudonym("phone", 1)
    )
    assert (
        extract_digits(get_pseudonym("phone", 2))
        == extract_digits(get_pseudonym("phone", 3))
        and get_pseudonym("phone", 3)[:3] == "+44"
    )
    assert get_pseudonym("email", 0).lower() == get_pseudonym("email", 1)

    day = date.fromisoformat(get_pseudonym("date", 0))
    assert datetime.strptime(get_pseudonym("date", 1), "%m/%d/%Y").date() == day
    actual = pseudonymize_texts(
        spark, ["November 23, 1987", "23 November 1987", "1987-11-23T10:00:00"]
    )
    expected = [
        f"{day:%B} {day.day}, {day:%Y}",
        f"{day.day} {day:%B %Y}",
        f"{day}T10:00:00",
    ]
    assert [result.text for result in actual] == expected


def test_adjacent_values_are_replaced_separately_and_reversible_with_key(
    spark, pseudonyms
):
    pairs = list(product(pseudonyms, repeat=2))
    texts = [f"see {first} {second}." for first, second in pairs]
    pseudonymized = [result.text for result in pseudonymize_texts(spark, texts)]

    assert pseudonymized == [
        f"see {pseudonyms[a].text} {pseudonyms[b].text}." for a, b in pairs
    ]
    assert [
        result.text for result in pseudonymize_texts(spark, pseudonymized, inverse=True)
    ] == texts
    assert not {
        result.text for result in pseudonymize_texts(spark, texts, "other key")
    } & set(pseudonymized)


def test_adjacent_number_does_not_prevent_detection(spark):
    templates = {
        "BE68 5390 0754 7034": "pay {} 50 EUR",
        "ES91 2100 0418 4502 0005 1332": "{} 2023",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "to {} TODAY",
        "4111 1111 1111 1111": "valid until 2029 {} 123",
    }
    standalone_pseudonyms = [
        result.text for result in pseudonymize_texts(spark, templates)
    ]
    texts = [template.format(value) for value, template in templates.items()]
    pseudonymized = [result.text for result in pseudonymize_texts(spark, texts)]

    assert not set(standalone_pseudonyms) & set(templates)
    assert pseudonymized == [
        template.format(pseudonym)
        for pseudonym, template in zip(standalone_pseudonyms, templates.values())
    ]
    assert [
        result.text for result in pseudonymize_texts(spark, pseudonymized, inverse=True)
    ] == texts


def test_invalid_values_are_unchanged(spark):
    assert list(map(tuple, pseudonymize_texts(spark, NON_PII_TEXTS))) == [
        (text, []) for text in NON_PII_TEXTS
    ]


def test_preserves_edge_case_rows_and_fully_pseudonymizes_long_texts(spark, pseudonyms):
    card = PII_VALUES["card"][0]
    filler = "9" * 50_000 + " a@" * 50_000 + " "
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, f"{card} " * 300 + filler + card, "a")]
    )
    result = pseudonymize(docs.withColumn("n_chars", lit(0)), KEY)

    expected = docs.withColumn(
        "text", replace("text", lit(card), lit(pseudonyms[card].text))
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        expected.withColumn("n_chars", length("text"))
    )
    assert pseudonymize(make_documents(spark, []), KEY).isEmpty()


def test_replaces_only_pii_in_sample_corpus(spark, sample_dir, capsys):
    pii_pattern = r"\S+@\S+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b|\(\d{3}\) \d{3}-\d{4}"
    original_texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    with temporary_settings(spark, {PSEUDONYM_SECRET_SETTING: KEY}):
        result = pseudonymized_documents(spark, sample_dir)
    result.explain()

    assert not re.search(f"Python|Exchange|{KEY}", capsys.readouterr().out)
    for doc_id, text, _, num_replaced in result.collect():
        matches = re.findall(pii_pattern, original_texts[doc_id])
        values = [
            value
            for value in matches
            if not value.isdigit() or passes_luhn_check(value)
        ]
        assert num_replaced == len(values) and not any(
            value in text for value in values
        )
        assert re.split(pii_pattern, text) == re.split(
            pii_pattern, original_texts[doc_id]
        )
