"""Test PII detection and masking. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re
import time

import pytest

from marketframe.llm import queries
from marketframe.llm.pii import (
    MIN_SCORE,
    RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from marketframe.sources.tables import table_path
from tests.llm.building import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    edge_case_documents,
    collect_sorted_rows,
    read_sample_rows,
)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] if position % 2 else digit
        for position, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_result(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, validator) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if validator(match[0])
    ]
    serialized_spans = ",".join(
        "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_base_spans_match_reference_on_sample_edge_case_and_random_texts(
    spark, tables, tmp_path
):
    rng = random.Random(0)
    fragments = [
        *"@.-+ (\na0é😀٣",
        "a@b.c",
        "1.2",
        ".255",
        ".256",
        "4111 1111",
        "11111111",
        "+49 30",
        " invoice ",
    ]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    extra_rows = list(
        enumerate(
            random_texts
            + [text for (text,) in read_sample_rows(tables, "documents", "text")],
            100,
        )
    )
    edge_case_documents(spark, extra_rows).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    pii_df = queries.personal_data(spark, str(tmp_path))
    expected = sort_rows(
        (doc_id, *reference_result(text))
        for doc_id, text in EDGE_CASE_ROWS + extra_rows
    )
    assert collect_sorted_rows(pii_df, *pii_df.columns[:6]) == expected
    assert all(
        sum(row[column_index] for row in expected) > 10 for column_index in range(1, 5)
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Pay BE68 5390 0754 7034 NOW", [("iban", "BE68 5390 0754 7034", 0.8)]),
        ("IBAN: GB82WEST12345698765432", [("iban", "GB82WEST12345698765432", 1.0)]),
        ("IBAN: GB83WEST12345698765432", []),
        ("SSN 123-45-6789", [("ssn", "123-45-6789", 0.75)]),
        ("part 123-45-6789", []),
        ("SSN 666-45-6789", []),
        ("Call (212) 555-0142 today", [("local_phone", "(212) 555-0142", 0.65)]),
        ("Call about order 212-555-0142", []),
        ("Call +1 (212) 555-0142", [("phone", "+1 (212) 555-0142", 1.0)]),
        (
            "from 2001:db8::8a2e:370:7334 at 12:30:45",
            [("ipv6", "2001:db8::8a2e:370:7334", 0.6)],
        ),
        ("Visa 4222222222222", [("short_card", "4222222222222", 0.65)]),
        ("version 1.2.3.4", [("ip", "1.2.3.4", 0.5)]),
    ],
)
def test_matches_are_validated_and_scored_by_context(text, expected):
    spans = [span for recognizer in RECOGNIZERS for span in recognizer.find(text)]
    assert [
        (kind, text[start:end], score)
        for kind, start, end, score in spans
        if score >= MIN_SCORE
    ] == expected


@pytest.mark.parametrize(
    "unit", ["a", "7", "0.", "a@", "@a.b ", "+1 ", "1:", "DE12", "12 "]
)
def test_recognizers_run_in_linear_time_on_repetitive_input(unit):
    text = unit * 200_000 + " 1"
    start_time = time.process_time()
    for recognizer in RECOGNIZERS:
        list(recognizer.find(text))
    assert time.process_time() - start_time < 5


def test_masking_removes_all_pii_and_preserves_other_data(spark):
    cases = {
        "😀 jo@mail.example, 192.0.2.1.": "😀 [EMAIL], [IP].",
        "4111111111111111@mail.example": "[EMAIL]",
        "192.0.2.1 4111 1111 1111 1111": "[IP] [CARD]",
        "1 to 4111 1111 1111 1112": "1 to 4111 1111 1111 1112",
    }
    docs = edge_case_documents(
        spark, [(20, text, None, None, len(text)) for text in cases]
    )
    masked_df = mask_personal_data(docs)
    expected = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (20, text, len(text)) for text in cases.values()
    ]
    assert collect_sorted_rows(masked_df, "doc_id", "text", "n_chars") == sort_rows(
        expected
    )
    assert (
        masked_df.dtypes == docs.dtypes
        and list(masked_df.first()[5:]) == CLASHING_NAMES
    )
    assert collect_sorted_rows(find_personal_data(masked_df), "spans") == [([],)] * len(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_personal_data(documents(spark, [])).isEmpty()
        and mask_personal_data(documents(spark, [])).isEmpty()
    )
