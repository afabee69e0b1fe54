"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from random import Random

import pytest

from boxmart.llm.pii.examples import generate_synthetic_examples
from boxmart.llm.pii.model import fit_span_model
from boxmart.llm.pii.redaction import find_personal_data, redact_personal_data
from boxmart.llm.queries import personal_data
from tests.llm.texts import frame, to_sorted_tuples, prose, with_conflicting_columns


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    reversed_digits = extract_digits(text)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
    return (
        13 <= len(reversed_digits) <= 19
        and sum(reversed_digits[::2] + doubled) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_rule_based_spans_match_reference_regexes_and_are_always_retained(
    spark, tmp_path
):
    fragments = [
        *"..  -@+(a😀",
        "1",
        "25",
        "256",
        "0007",
        "b.c",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 (555) 010-",
    ]
    rng = Random(0)
    texts = [None, "", *("".join(rng.choices(fragments, k=40)) for _ in range(400))]
    rows = [*enumerate(texts), (None, "a@b.example"), (None, "a@b.example")]
    with_conflicting_columns(frame(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    actual = personal_data(spark, str(tmp_path)).collect()
    assert len(actual) == len(rows) and all(
        sum(row[f"n_{kind}"] for row in actual) > 20 for kind in REFERENCE_RULES
    )
    for row in actual:
        expected = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, dict(rows)[row.doc_id] or "")
            if is_valid(match[0])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert [span for span in row.spans.split(",") if span in expected] == expected


def test_span_precision_and_recall_on_held_out_texts(spark, model):
    examples = generate_synthetic_examples(spark, 1000, seed=1).collect()
    true_spans = {(n, *span) for n, row in enumerate(examples) for span in row.spans}
    rows = find_personal_data(
        frame(spark, enumerate(row.text for row in examples)), model
    ).collect()
    detected_spans = {
        (row.doc_id, *span[:3]): span.certain for row in rows for span in row.spans
    }
    model_spans = {
        span for span, is_rule_based in detected_spans.items() if not is_rule_based
    }
    assert (
        len(model_spans & true_spans) >= 0.95 * len(model_spans) > len(true_spans) / 2
    )
    assert len(detected_spans.keys() & true_spans) >= 0.95 * len(true_spans)


def test_redacts_by_format_and_context_and_preserves_other_text(spark, model):
    long_text = f"{'a' * 300_000} @ {'1' * 300_000} {prose(1, 20_000)}"
    redactions = {
        "Write to ann@mail.example or bo [at] mail [dot] org today.": "Write to [EMAIL] or [EMAIL] today.",
        "Ask zoé.38@mail.example.com first.": "Ask [EMAIL] first.",
        "Call 2025550143 now.": "Call [PHONE] now.",
        "From 192.0.2.7 and 2001:db8::8a2e:370 it came.": "From [IP] and [IP] it came.",
        "Paid with 4111.1111.1111.1111, said +1 (202) 555-0143.": "Paid with [CARD], said [PHONE].",
        f"{long_text} 192.0.2.7": f"{long_text} [IP]",
    }
    unchanged = [
        None,
        "",
        "Order 2025550143 is late.",
        "On 2024-03-15 at 12:30:45, in version 2.0.",
        prose(2),
    ]
    docs = with_conflicting_columns(frame(spark, enumerate([*redactions, *unchanged])))
    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.columns == docs.columns
    assert to_sorted_tuples(
        row[:2] for row in redacted_df.collect()
    ) == to_sorted_tuples(enumerate([*redactions.values(), *unchanged]))


def test_empty_tables(spark, model):
    assert find_personal_data(frame(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_examples(spark, 0))
