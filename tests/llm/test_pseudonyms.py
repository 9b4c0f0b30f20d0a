"""All PII and secret keys in these tests are synthetic."""

import datetime as dt
import re
from itertools import product

import pytest
from pyspark.sql.functions import array, col, lit

from linemill.llm import plans
from linemill.llm.feistel import field, permute
from linemill.llm.pseudonyms import (
    SECRET_CONF_KEY,
    pseudonymise,
    report_pseudonyms,
    session_secret,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_are_intact,
    documents,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    read_table_rows,
)

SECRET_KEY = "a made-up key"
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "phone": ["+1 (212) 555-0142", "212.555.0142", "+44 20 7946 0958"],
    "ssn": ["078-05-1120", "667-01-0001"],
    "ip": ["192.0.2.15", "203.0.113.255"],
    "email": ["Jo.doe+7@mail.example.com"],
    "date": [
        "2001-02-03",
        "02/03/2001",
        "03.02.2001",
        "25/12/1980",
        "February 3, 2001",
    ],
}
PII_NEAR_MISSES = (
    "4111111111111112 0.4111111111111111 x4111111111111111 GB83WEST12345698765432 666-12-3456 "
    "256.1.1.1 1.2.3.4.5 2023-02-29 1850-01-01 version 2.0 of 1999 12345678 a@b"
)


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(card: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(extract_digits(card)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark):
    """Return the pseudonyms of `PII_VALUES` by PII type, each extracted from surrounding text."""
    cases = [(kind, value) for kind, values in PII_VALUES.items() for value in values]
    rows = [
        (doc_id, f"é <{value}>, <{value}>.") for doc_id, (_, value) in enumerate(cases)
    ]
    pseudonyms_by_kind = {kind: [] for kind in PII_VALUES}
    report = sorted(report_pseudonyms(documents(spark, rows), SECRET_KEY).collect())
    for (kind, _), row in zip(cases, report):
        assert (row.n_replaced, row.kinds) == (2, [kind, kind])
        pseudonyms_by_kind[kind].append(re.fullmatch(r"é <(.*)>, <\1>\.", row.text)[1])
    return pseudonyms_by_kind


def test_feistel_network_is_a_keyed_permutation(spark):
    tuples = list(product(range(2, 9), range(10), range(5, 8)))
    fields = array(field(col("a"), 2, 7), field(col("b"), 0, 10), field(col("c"), 5, 3))
    permuted_cols = (permute(fields, lit(key)) for key in ("one", "another"))
    permuted_a, permuted_b = zip(
        *create_df(spark, tuples, "a int, b int, c int")
        .select(*permuted_cols)
        .collect()
    )
    assert sorted(map(tuple, permuted_a)) == sorted(map(tuple, permuted_b)) == tuples
    assert (
        sum(
            a == b or tuple(a) == plaintext
            for a, b, plaintext in zip(permuted_a, permuted_b, tuples)
        )
        < 10
    )


def test_replaces_every_value_and_preserves_format(pseudonyms):
    for kind, values in PII_VALUES.items():
        for value, pseudonym in zip(values, pseudonyms[kind]):
            assert pseudonym != value
            assert shape(pseudonym) == shape(value) or value.startswith("February")
    assert pseudonyms["email"][0].endswith("@mail.example.com")


def test_pseudonyms_are_valid_values(pseudonyms):
    assert all(map(passes_luhn, pseudonyms["card"]))
    iban = pseudonyms["iban"][0]
    assert (
        int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97 == 1
    )
    assert all(
        int(octet) <= 255
        for address in pseudonyms["ip"]
        for octet in address.split(".")
    )
    assert re.fullmatch(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", pseudonyms["phone"][0])
    assert pseudonyms["phone"][2].startswith("+44")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    for kind in ("card", "iban"):
        assert pseudonyms[kind][0] == pseudonyms[kind][1].replace(" ", "")
    assert extract_digits(pseudonyms["phone"][0])[1:] == extract_digits(
        pseudonyms["phone"][1]
    )
    iso, slashed, dotted, _, long_form = pseudonyms["date"]
    date_formats = {
        iso: "%Y-%m-%d",
        slashed: "%m/%d/%Y",
        dotted: "%d.%m.%Y",
        long_form: "%B %d, %Y",
    }
    assert len({dt.datetime.strptime(*pair) for pair in date_formats.items()}) == 1


def test_distinct_values_get_distinct_pseudonyms(spark):
    days = [
        dt.date(1900, 1, 1) + dt.timedelta(n)
        for n in (*range(150), *range(72_899, 73_049))
    ]
    values = [*map(str, days), *(f"10.0.{n % 3}.{n}" for n in range(256))]
    result = report_pseudonyms(
        documents(spark, [(1, " ".join(values))]), SECRET_KEY
    ).first()
    assert result.n_replaced == len(set(result.text.split())) == len(values)
    assert all(
        1900 <= dt.date.fromisoformat(day).year < 2100
        for day in result.text.split()[:300]
    )


def test_edge_cases_and_near_misses_are_unchanged(spark, pseudonyms):
    unchanged_rows = [*EDGE_CASE_DOCUMENTS, (1, PII_NEAR_MISSES)]
    before, after = (
        [(None, f"{LONG_TEXT} {v['ip'][0]}")] * 2 for v in (PII_VALUES, pseudonyms)
    )
    result = pseudonymise(
        documents(spark, unchanged_rows + before), SECRET_KEY
    ).toArrow()
    assert_extra_columns_are_intact(result)
    assert_same_rows(result.select(["doc_id", "text"]), unchanged_rows + after)
    assert report_pseudonyms(documents(spark, []), SECRET_KEY).collect() == []


def test_warns_when_secret_is_missing(spark):
    with pytest.warns(UserWarning, match=SECRET_CONF_KEY):
        session_secret(spark)


def test_plan_replaces_all_pii_without_python_udfs_or_shuffle(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(plans, "session_secret", lambda _: SECRET_KEY)
    pii_pattern = re.compile(
        r"\b[\w.]+@[\w.]+com|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\d+(?:\.\d+){3}"
    )
    result_df = plans.pseudonymised_texts(spark, data_root / "sf0.01")
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(result_df))
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    for row in read_table_rows(data_root / "sf0.01", "documents"):
        values, actual = pii_pattern.findall(row["text"]), results_by_id.pop(
            row["doc_id"]
        )
        is_pii = [
            not v.isdigit() or (passes_luhn(v) and v[0] in "23456") for v in values
        ]
        assert (
            actual.n_replaced == sum(is_pii)
            and [v not in actual.text for v in values] == is_pii
        )
        assert pii_pattern.split(actual.text) == pii_pattern.split(row["text"])
    assert not results_by_id
