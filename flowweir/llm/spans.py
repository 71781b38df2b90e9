"""Column expressions for reporting and redacting detected text spans.

A span has a ``kind``, a ``start`` and an exclusive ``end`` (zero-based code point offsets). ``certain`` is true if
it was detected by a rule rather than a model. Spans are stored in an array sorted by start and may overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowweir.llm.expressions import let, exclusive_scan, sanitize_text

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean>>"


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def span_report_columns(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return the ``n_<kind>``, ``base_sha256`` and ``spans`` report columns.

    The counts and digest cover only rule-based spans, so retraining does not affect them. ``spans`` lists all spans.
    """
    rule_spans = F.filter(spans, lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged, and null text stays null."""

    def replace_spans(inputs: Column) -> Column:
        def redact_segment(span: Column, prev_max_end: Column) -> Column:
            preceding_text = F.substr(
                inputs.text, prev_max_end + 1, span.start - prev_max_end
            )
            return F.when(
                span.start >= prev_max_end,
                F.concat(preceding_text, F.lit("["), F.upper(span.kind), F.lit("]")),
            )

        ends = inputs.spans.end
        redacted_prefix = F.array_join(
            F.zip_with(
                inputs.spans,
                exclusive_scan(ends, lambda acc, end: F.greatest(acc, end)),
                redact_segment,
            ),
            "",
        )
        return F.when(
            F.size(ends) > 0,
            F.concat(redacted_prefix, F.substr(inputs.text, F.array_max(ends) + 1)),
        )

    return F.coalesce(
        let(
            F.struct(sanitize_text(text).alias("text"), spans.alias("spans")),
            replace_spans,
        ),
        text,
    )
