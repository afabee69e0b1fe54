"""PII detection and redaction using strict patterns and model-scored candidate spans. Requires no shuffle."""

from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from boxmart.llm.pii.candidates import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_strict_spans,
    find_candidate_spans,
)
from boxmart.llm.pii.model import SpanModel
from boxmart.llm.rows import with_text
from boxmart.llm.tasks import map_matching_texts

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
_SPAN_BATCH_SIZE = 4096
_FREE, _CERTAIN, _BELIEVED = 0, 1, 2


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, sorted by kind (email, ip, card, phone), then by start.

    Spans that match a strict pattern and pass its validation are marked ``certain`` and always included. Candidates
    that meet their kind's threshold are added in descending order of probability, unless they overlap an accepted
    candidate or are already fully covered. Ties are broken by kind and position.

    Null and empty texts have no spans. Texts are scanned in linear time and never truncated. Rows are processed
    independently, so null IDs and duplicate rows pass through. Other columns are ignored; empty input returns no rows.
    """
    spans = map_matching_texts(
        docs.sparkSession,
        PREFILTER_PATTERN,
        partial(_select_spans, model),
        _SPANS_SCHEMA,
    )
    return docs.select("doc_id", coalesce(spans, array()).alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a tag such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged under the first span's tag. Texts without PII, including nulls, are unchanged.
    """
    redacted = map_matching_texts(
        docs.sparkSession, PREFILTER_PATTERN, partial(_redact_text, model), "string"
    )
    return with_text(docs, coalesce(redacted, "text"))


def _select_spans(model: SpanModel, text: str) -> list[tuple]:
    selected = [(*span, True, 1.0) for span in find_strict_spans(text)]
    coverage = bytearray(len(text))
    for _, start, end, *_ in selected:
        coverage[start:end] = bytes([_CERTAIN]) * (end - start)
    candidates = (
        span
        for span in find_candidate_spans(text)
        if _FREE in coverage[span.start : span.end]
    )
    for probability, (kind, start, end) in sorted(
        _filter_by_probability(model, text, candidates), key=lambda x: (-x[0], x[1])
    ):
        if _BELIEVED not in coverage[start:end]:
            coverage[start:end] = bytes([_BELIEVED]) * (end - start)
            selected.append((kind, start, end, False, probability))
    return sorted(selected, key=lambda span: (PII_KINDS.index(span[0]), *span[1:3]))


def _filter_by_probability(
    model: SpanModel, text: str, candidates: Iterator[Span]
) -> Iterator[tuple[float, Span]]:
    while spans := list(islice(candidates, _SPAN_BATCH_SIZE)):
        for probability, span in zip(model.probabilities(text, spans).tolist(), spans):
            if probability >= model.thresholds[span.kind]:
                yield probability, span


def _redact_text(model: SpanModel, text: str) -> str | None:
    """Return the text with PII spans replaced by tags, or None if no PII is found."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(
        _select_spans(model, text), key=lambda span: span[1]
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None
