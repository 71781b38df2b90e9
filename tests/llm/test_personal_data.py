"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowweir.llm import boosting, queries
from flowweir.llm.corpus import read_corpus
from flowweir.llm.expressions import exclusive_scan
from flowweir.llm.personal_data import (
    find_personal_data,
    fit_personal_data_model,
    generate_personal_examples,
    redact_personal_data,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_df,
    prose,
    with_conflicting_columns,
)


def extract_digits(value: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", value)))


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
]


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_certain_spans(df) -> list[list[tuple[str, int, int]]]:
    return [
        [span[:3] for span in row.spans if span.certain]
        for row in collect_sorted_by_id(df)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_personal_data_model(
        make_documents(spark, [*map(prose, range(100)), *EDGE_CASE_TEXTS])
    )


def test_exclusive_scan_returns_prefix_sums_for_each_array_length(spark):
    arrays_df = make_df(
        spark,
        "doc_id int, numbers array<int>",
        ((size, list(range(1, size + 1))) for size in range(30)),
    )
    rows = collect_sorted_by_id(
        arrays_df.withColumn(
            "sums", exclusive_scan(F.col("numbers"), lambda a, b: a + b)
        )
    )
    assert all(
        row.sums == list(itertools.accumulate([0, *row.numbers]))[:-1] for row in rows
    )


def test_boosted_trees_learn_xor_and_sql_margins_match_numpy(spark):
    features = np.array(list(itertools.product(range(6), range(5))))
    labels = ((features[:, 0] > 1) ^ (features[:, 1] > 2)).astype(int)
    trees = boosting.fit_boosted_trees(features, labels, np.full(30, 20))
    assert ((trees.margins(features) > 0) == labels).all()
    df = make_df(spark, "doc_id int, x array<int>", enumerate(features.tolist()))
    margins = [
        row.margin
        for row in collect_sorted_by_id(df.withColumn("margin", F.expr(trees.sql("x"))))
    ]
    assert margins == pytest.approx(trees.margins(features))


def test_calibration_recovers_slope_and_intercept():
    margins = np.repeat(np.arange(-4.0, 5.0), 2)
    labels = np.tile([0, 1], 9)
    probabilities = boosting.sigmoid(0.5 * margins - 1)
    counts = 10_000 * np.where(labels, probabilities, 1 - probabilities)
    assert boosting.calibrate(margins, labels, counts) == pytest.approx(
        (0.5, -1), abs=0.01
    )


def test_certain_spans_match_reference_rules(spark, model):
    fragments = [
        *"1..@@  -+()aé😀\n_$\\",
        "25",
        "0256",
        "007",
        "1.2.3",
        "b.c",
        "4111 1111 1111 1111",
        "+49 30",
        "55501",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=30)) for _ in range(1_500)),
    ]
    findings_df = find_personal_data(
        with_conflicting_columns(
            make_documents(spark, texts), "spans", "row", "all", "it"
        ),
        model,
    )
    assert collect_certain_spans(findings_df) == list(map(plain_spans, texts))


def test_scan_is_not_truncated_by_long_runs_or_many_matches(spark, model):
    runs = [
        "x" * 300_000,
        "7" * 100_000,
        "1 " * 50_000,
        "a." * 50_000,
        "+1" + "(" * 100_000,
        "\n" * 100_000,
    ]
    texts = [f"{run} end@mail.example" for run in runs] + ["é a@b.c" * 20_000]
    expected = [[("email", len(run) + 1, len(run) + 17)] for run in runs] + [
        plain_spans(texts[-1])
    ]
    assert (
        collect_certain_spans(find_personal_data(make_documents(spark, texts), model))
        == expected
    )


def test_redacts_based_on_format_and_context(spark, model):
    non_pii_texts = [
        "order 2025550143 of 12.03.1984",
        "10:15:30 in 1990-2020",
        "ISBN 978-3-161-48410-0",
        "4111111111111112",
    ]
    cases = {
        "😀 ring +1 (202) 555-0143 or (202) 555-0199.": "😀 ring [PHONE] or [TELEPHONE].",
        "call 2025550143, born 12.03.1984": "call [TELEPHONE], born [BIRTHDATE]",
        "ann [at] mail [dot] example at 192.0.2.7@mail.example": "[MAILBOX] at [EMAIL]",
        "card 4111 1111 1111 1111 09/27, SSN 000-12-3456": "card [PAYMENT] 09/27, SSN [SSN]",
        "pay GB82 WEST 1234 5698 7654 32 from 2001:db8::7a": "pay [IBAN] from [HOST]",
        **{text: text for text in [*non_pii_texts, *EDGE_CASE_TEXTS, prose(500)]},
    }
    corpus = with_conflicting_columns(make_documents(spark, cases), "spans", "row")
    redacted_df = redact_personal_data(corpus.union(corpus), model)
    assert redacted_df.columns == corpus.columns
    assert [
        (row.text, row.spans) for row in collect_sorted_by_id(redacted_df)[::2]
    ] == [(text, "theirs") for text in cases.values()]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, model):
    examples = list(
        generate_personal_examples(
            [prose(seed, 20).split() for seed in range(300, 400)],
            1_000,
            random.Random(1),
        )
    )
    rows = collect_sorted_by_id(
        find_personal_data(
            make_documents(spark, [example.text for example in examples]), model
        )
    )
    detected, false_positives = [], []
    for example, row in zip(examples, rows):
        if example.start < example.end:
            detected.append(
                any(
                    span.start <= example.start and example.end <= span.end
                    for span in row.spans
                )
            )
        else:
            false_positives.append(any(not span.certain for span in row.spans))
    assert np.mean(detected) >= 0.97 and np.mean(false_positives) <= 0.03


def test_empty_corpus_fits_model_and_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert (
        find_personal_data(
            empty_df, fit_personal_data_model(empty_df, examples=300)
        ).collect()
        == []
    )


def test_findings_query_matches_reference_without_python_udfs_or_shuffle(
    spark, medium_dir, capsys
):
    findings_df = queries.personal_data_findings(spark, medium_dir)
    findings_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    texts = [
        row.text
        for row in collect_sorted_by_id(read_corpus(spark, medium_dir, "documents"))
    ]
    for text, row in zip(texts, collect_sorted_by_id(findings_df), strict=True):
        spans = plain_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        assert row[1:-1] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        # In this sample, the reference rules only miss card numbers adjacent to other numbers.
        assert (
            re.sub(r"payment:\d+:\d+,?", "", row.spans).strip(",") == serialized_spans
        )
        assert all(
            is_card(text[int(start) : int(end)])
            for start, end in re.findall(r"payment:(\d+):(\d+)", row.spans)
        )
