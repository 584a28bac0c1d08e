"""Tests for PII detection: rule-based spans against Python regexes, model spans on held-out data.

All addresses, numbers and keys in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from courtform.llm import queries
from courtform.llm.pii import boosting
from courtform.llm.pii.detector import (
    _drop_nested_spans,
    detect_pii,
    fit_detector,
    redact,
)
from courtform.llm.pii.examples import generate_synthetic_examples
from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    get_physical_plan,
    uses_python_udf,
    table,
    with_clashing_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_rule_based_spans_are_detected_in_any_context(spark, detector):
    fragments = [
        "a@b.cd",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "0",
        "255",
        "256",
        "1.2.3.4",
        "007.0.0.1",
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 010-9999",
        "🙂",
        "é",
        "\n",
    ]
    rng = random.Random(2)
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(1, 9)))) for i in range(1500)
    ]
    for row in detect_pii(
        make_documents_df(spark, rows).repartition(4), detector
    ).collect():
        rule_spans = [span[:3] for span in row.spans if span.kind in REFERENCE_RULES]
        assert rule_spans == reference_spans(row.text), row.text


def test_held_out_precision_and_recall(spark, detector):
    held_out_df = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "wanted"
    )
    rows = detect_pii(held_out_df, detector).collect()
    expected = {(row.text, *span[1:3]) for row in rows for span in row.wanted}
    detected = {(row.text, *span[1:3]) for row in rows for span in row.spans}
    model_spans = {
        (r.text, *s[1:3])
        for r in rows
        for s in r.spans
        if s.kind not in REFERENCE_RULES
    }
    assert len(expected & detected) >= 0.95 * len(expected) > 400
    assert len(expected & model_spans) >= 0.95 * len(model_spans)


def test_redaction_depends_on_context(spark, detector):
    cases = {
        "Please call 2025550143 today.": "Please call [CONTACT] today.",
        "Your order 2025550143 has left.": None,
        f'Set token = "{"7f3a" * 10}" here': 'Set token = "[SECRET]" here',
        f"See commit {'7f3a' * 10} there": None,
        "🙂 ann [at] example [dot] org, or ann@example.org": "🙂 [CONTACT], or [EMAIL]",
        "SSN: 000-12-3456, on 2021-03-10 at 12:30:05": "SSN: [IDENTITY], on 2021-03-10 at 12:30:05",
        "Dial +1 (202) 555-0143 or 10.0.0.1@host.example": "Dial [PHONE] or [EMAIL]",
        "In 1998 about 3 400 000 people paid 19.99 each.": None,
    }
    docs_df = make_documents_df(spark, enumerate(cases))
    redacted = redact(detect_pii(docs_df, detector)).select("text").collect()
    assert [row.text for row in redacted] == [
        after or before for before, after in cases.items()
    ]


def test_handles_edge_cases_and_very_long_texts(spark, detector, tmp_path):
    texts = ["7" * 100_000, "1 " * 50_000, "a@b" + ".c" * 50_000, "1.2.3.4, " * 5000]
    long_rows = list(enumerate(texts, 1))
    make_documents_df(spark, edge_case_rows() + long_rows).write.parquet(
        str(tmp_path / "rows")
    )
    docs_df = with_clashing_columns(spark.read.parquet(str(tmp_path / "rows")))
    redacted_df = redact(detect_pii(docs_df, detector))
    assert not uses_python_udf(redacted_df) and "Exchange" not in get_physical_plan(
        redacted_df
    )

    actual = redacted_df.select("doc_id", "text", size("spans"), "found").collect()
    assert len(actual) == len(edge_case_rows()) + len(long_rows)
    assert set(actual) == {
        *(
            (doc_id, text, 0, "mine")
            for doc_id, text in edge_case_rows() + long_rows[:2]
        ),
        (3, "[EMAIL]", 1, "mine"),
        (4, "[IP], " * 5000, 5000, "mine"),
    }


def test_precision_and_recall_on_handwritten_sentences(spark, detector):
    """No sentence matches a training template or a detection rule. Pipes delimit the PII spans."""
    labeled_texts = [
        "My cell is |07700 900123|, if the office is shut.",
        "Ring the landlord on |020 7946 0958| about the boiler.",
        "She left her number, |(202) 555-0177|, with the porter.",
        "Text |202-555-0191| when you land.",
        "Complaints go to |kim at example dot org| these days.",
        "Write to |lee(at)example(dot)com| for a copy.",
        "His social security number is |000-45-6789|, the form says.",
        "Passport |X1234567| expires in May.",
        "Wire the rent to |GB00TEST12345698765432| by Friday.",
        "The password is |hunter2Blue99|, do not share it.",
        "export API_KEY=|zq81mmT0aa7Lk29vXe44Pb6r|",
        "Authorization: Bearer |9c1d44e0b7aa4f3e8d2b6c51f0a97e13|",
        "We thank the key players 2019-2020 for a fine season.",
        "The bridge cost 2 350 000 euros and opened on 2021-06-30.",
        "Flight BA2490 leaves from gate 12 at 18:45.",
        "See ISBN 978-0-00-000000-2, pages 100-120.",
        "Version 10.4.2 fixed issue 20231187 last week.",
        "The file's checksum is 5d41402abc4b2a76b9719d911017c592.",
        "Invoice 4400012873 was paid in full.",
        "Meet me at noon or look at the dot on the map.",
        "The census counted 38765432 residents.",
        "Part KX4471902 is out of stock.",
    ]
    docs_df = make_documents_df(
        spark, enumerate(text.replace("|", "") for text in labeled_texts)
    )
    expected = {
        (i, span)
        for i, text in enumerate(labeled_texts)
        for span in text.split("|")[1::2]
    }
    detected = {
        (row.doc_id, row.text[span.start : span.end])
        for row in detect_pii(docs_df, detector).collect()
        for span in row.spans
    }
    precision, recall = (
        len(expected & detected) / len(spans) for spans in (detected, expected)
    )
    print(
        f"precision {precision:.2f} of {len(detected)}, recall {recall:.2f} of {len(expected)}"
    )
    assert precision >= 0.8 and recall >= 0.8


def test_sql_tree_margins_match_python(spark, detector):
    features = np.random.default_rng(0).geometric(0.15, (300, 64)) - 1
    features_df = table(spark, zip(features.tolist()), "features array<int>")
    actual = features_df.selectExpr(
        boosting.margin_sql(detector.trees, "features")
    ).collect()
    assert np.allclose(
        np.ravel(actual), boosting.predict_margins(detector.trees, features)
    )


def test_deduplicates_spans_by_highest_probability(spark):
    spans = [("contact", 3, 9, 0.6), ("secret", 3, 9, 0.9), ("identity", 3, 9, 0.7)]
    schema = (
        "spans array<struct<kind: string, start: int, end: int, probability: double>>"
    )
    assert table(spark, [(spans,)], schema).select(
        _drop_nested_spans(col("spans"))
    ).first()[0] == [spans[1]]


def test_training_requires_candidates(spark):
    with pytest.raises(ValueError):
        fit_detector(generate_synthetic_examples(spark, 0))


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 4, 20_000)
    labels = rng.random(len(scores)) < boosting.sigmoid(0.5 * scores - 1)
    assert boosting.fit_calibration(scores, labels) == pytest.approx(
        (0.5, -1), abs=0.06
    )
    probabilities = boosting.sigmoid(0.5 * scores - 1)
    threshold = boosting.find_precision_threshold(0.9, probabilities, labels)
    assert threshold > 0.5 and labels[probabilities >= threshold].mean() >= 0.9


def test_query_hashes_and_counts_rule_based_spans(spark, small_dir):
    corpus_df = queries.read_table(spark, small_dir, "documents")
    texts = dict(corpus_df.select("doc_id", "text").collect())
    rows = queries.personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts) and any("secret:" in row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.spans.startswith(serialized)
        assert (
            not row.spans
            or re.search("(?i)[0-9]{16}|token = ", texts[row.doc_id])
            or spans
        )
