"""Pseudonymization preserves format and validity, and is reversible. All PII here is synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, size

from logsieve.llm import queries
from logsieve.llm.feistel import permute
from logsieve.llm.pseudonyms import pseudonymize, restored_text
from tests.builders import frame, collect_sorted_rows
from tests.llm.corpus import (
    documents,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    uses_python_workers,
)

# Dummy secret for tests only.
SECRET = "test secret"

VALID = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
    ],
    "ssn": ["078-05-1120", "665-99-9999", "667-01-0001"],
    "date": [
        *["2024-02-29", "29.02.2024", "02/29/2024", "29/02/2024", "2024/02/29"],
        *["1900-01-01", "2099-12-31", "31/12/1980", "05/06/1980"],
    ],
    "ipv4": ["192.0.2.17", "255.255.255.255", "10.0.99.100"],
    "phone": [
        *["+1 (212) 555-0187", "(212) 555-0187", "212-555-0187", "1-212-555-0187"],
        "+49 30 1234567",
    ],
    "email": [
        *["Jo.Doe+77@mail.example.com", "x_1y@example.org"],
        *["josé@example.com", "maría.garcía@example.com", "иван@пример.рф"],
    ],
}
INVALID = [
    *[
        "4111111111111112",
        "41111111111111111111111",
        "id4111111111111111",
        "0.4111111111111111",
    ],
    *["000-12-3456", "666-12-3456", "900-12-3456", "123-00-4567"],
    *["2023-02-29", "1899-12-31", "13/13/2020", "256.1.1.1", "1.2.3.4.5", "01.2.3.4"],
    *["+1234", "Version 2.0.", "@example.com", "a@b"],
]
VALUES = [value for values in VALID.values() for value in values]


def outline(text: str) -> str:
    for char_range in ("A-Z", "a-z", "0-9", "à-ö", "а-џ"):
        text = re.sub(f"[{char_range}]", char_range[0], text)
    return text


def passes_luhn(number: str) -> bool:
    digits = map(int, re.findall(r"\d", number)[::-1])
    return (
        sum(sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)) % 10
        == 0
    )


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, dict]:
    """Map each value to its output row when pseudonymized as a standalone document."""
    texts = VALUES + INVALID
    rows = (
        pseudonymize(documents(spark, make_documents(texts)), SECRET)
        .toArrow()
        .to_pylist()
    )
    return {texts[row["doc_id"]]: row for row in rows}


def test_feistel_network_permutes_full_domain_and_is_invertible(spark):
    domain = [list(digits) for digits in product(range(7), range(10), range(3))]
    radices, tweak = lit([7, 10, 3]), lit("tweak")
    df = frame(spark, [{"x": digits} for digits in domain], "x ARRAY<INT>")
    df = df.withColumn("y", permute(col("x"), radices, tweak, SECRET))
    df = df.withColumn("back", permute(col("y"), radices, tweak, SECRET, inverse=True))
    actual = collect_sorted_rows(
        df.withColumn("other", permute(col("x"), radices, tweak, "other secret"))
    )
    assert (
        sorted(y for _, y, _, _ in actual)
        == domain
        == [restored for _, _, restored, _ in actual]
    )
    assert sum(y in (x, other_y) for x, y, _, other_y in actual) < 10


def test_valid_values_are_replaced_preserving_format(replaced):
    for kind, values in VALID.items():
        for value in values:
            assert replaced[value]["text"] != value
            assert outline(replaced[value]["text"]) == outline(value)
            assert replaced[value]["pii_spans"] == [
                {"kind": kind, "start": 0, "end": len(value)}
            ]
    assert all(passes_luhn(replaced[value]["text"]) for value in VALID["card"])
    assert all(IPv4Address(replaced[value]["text"]) for value in VALID["ipv4"])


def test_invalid_values_are_unchanged(replaced):
    assert [(replaced[v]["text"], replaced[v]["pii_spans"]) for v in INVALID] == [
        (value, []) for value in INVALID
    ]


def test_pseudonyms_are_consistent_across_formats(replaced):
    pseudonyms = {
        kind: [replaced[value]["text"] for value in values]
        for kind, values in VALID.items()
    }
    assert pseudonyms["card"][0] == pseudonyms["card"][1].replace(" ", "")
    assert (
        len({re.sub(r"\D", "", number)[-10:] for number in pseudonyms["phone"][:4]})
        == 1
    )
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y", "%Y/%m/%d"]
    (parsed_date,) = {
        datetime.strptime(*pair).date()
        for pair in zip(pseudonyms["date"], date_formats)
    }
    assert date(1900, 1, 1) <= parsed_date <= date(2099, 12, 31)


def test_embedded_values_get_same_pseudonyms_at_reported_spans(spark, replaced):
    text = "\U0001f4a5 é, " + ". ".join((VALUES + INVALID) * 20) + " 2024-02-29T10:00"
    row = pseudonymize(documents(spark, make_documents([text])), SECRET).first()
    expected = [replaced[value]["text"] for value in [*VALUES * 20, "2024-02-29"]]
    assert [row.text[span.start : span.end] for span in row.pii_spans] == expected


def test_adjacent_values_are_detected_and_restored(spark, replaced):
    values_by_template = {
        "order 1234 {}": ["4111 1111 1111 1111"],
        "{}/{}": ["4111111111111111", "4222222222222"],
        "{}/{}.": ["1900-01-01", "2024-02-29"],
        "{}-{}": ["10.0.99.100", "192.0.2.17"],
        "({}-{})": ["1900-01-01", "2099-12-31"],
        "{} {} {}": ["31/12/1980", "4111 1111 1111 1111", "2024/02/29"],
        "联系{}": ["josé@example.com"],
    }
    texts = [
        template.format(*values) for template, values in values_by_template.items()
    ]
    # In runs of random 4-digit groups, one window in ten is a valid card number, and many overlap.
    rng = random.Random(0)
    digit_runs = [
        " ".join(str(rng.randrange(1000, 10_000)) for _ in range(40))
        for _ in range(100)
    ]
    dates = [
        f"{date(1999, 1, 1) + timedelta(days):%d/%m/%Y}" for days in range(0, 900, 3)
    ]
    input_rows = make_documents([*texts, *digit_runs, " ".join(dates)])
    pseudonymized_df = pseudonymize(documents(spark, input_rows), SECRET)
    actual = collect_sorted_rows(
        pseudonymized_df.select(
            "doc_id", "text", restored_text("text", SECRET).alias("back")
        )
    )
    assert [restored for *_, restored in actual] == [row["text"] for row in input_rows]
    assert [text for _, text, _ in actual[: len(texts)]] == [
        template.format(*(replaced[value]["text"] for value in values))
        for template, values in values_by_template.items()
    ]
    for digit_run, (_, text, _) in zip(digit_runs, actual[len(texts) :]):
        windows = [
            digit_run[start : start + 19] for start in range(0, len(digit_run) - 18, 5)
        ]
        assert not any(window in text for window in windows if passes_luhn(window))


def test_round_trip_restores_edge_case_rows_and_adjacent_values(spark):
    input_df = documents(
        spark,
        make_edge_case_rows()
        + make_documents([" ".join(VALUES), " ".join(VALUES[::-1])]),
    )
    pseudonymized_df = pseudonymize(input_df, SECRET)
    assert "Exchange" not in get_physical_plan(
        pseudonymized_df
    ) and not uses_python_workers(pseudonymized_df)
    assert collect_sorted_rows(
        pseudonymized_df.where("doc_id = 0").select(size("pii_spans"))
    ) == [(len(VALUES),)]
    restored_df = pseudonymized_df.withColumn("text", restored_text("text", SECRET))
    assert collect_sorted_rows(restored_df.drop("pii_spans")) == collect_sorted_rows(
        input_df.drop("pii_spans")
    )
    assert pseudonymize(documents(spark, []), SECRET).count() == 0


def test_replaces_all_emails_phone_numbers_and_ips_in_sample_corpus(
    spark, corpus_folder, corpus_sql
):
    original_text = "\n".join(corpus_sql.table("documents").df().text)
    pseudonymized_text = "\n".join(
        queries.pseudonymized_documents(spark, corpus_folder).toPandas().text
    )
    pii_values = re.findall(
        r"\b[\w.]+@[\w.]+|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+", original_text
    )
    assert (
        len(pii_values) > 20
        and [value for value in pii_values if value in pseudonymized_text] == []
    )
    assert len(pseudonymized_text) == len(original_text)
