"""Detect PII spans in text and replace them with placeholder tags."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollmood.llm.batches import whole_text
from pollmood.llm.pii.arrays import let, prefix_scan
from pollmood.llm.pii.candidates import KINDS, find_candidates
from pollmood.llm.pii.model import PiiModel

_SPAN_FIELDS = ("kind", "start", "end", "certain")
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _sort_by_start(
    spans: Column, tiebreakers: Callable[[Column], Sequence[Column]]
) -> Column:
    keyed = F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"), *tiebreakers(span), span.alias("span")
        ),
    )
    return F.sort_array(keyed)["span"]


def _with_previous_max_end(spans: Column) -> Column:
    """Sort spans by start, longest first, and add `reach`: the maximum end offset of all preceding spans."""

    def add_max_end(ordered: Column) -> Column:
        max_ends = F.slice(
            F.concat(F.array(F.lit(0)), prefix_scan(ordered["end"], F.greatest)),
            1,
            F.size(ordered),
        )
        return F.zip_with(
            ordered, max_ends, lambda span, max_end: span.withField("reach", max_end)
        )

    return let(
        _sort_by_start(spans, lambda span: (-span["end"], ~span["certain"])),
        add_max_end,
    )


def _select_span_fields(spans: Column) -> Column:
    return F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in _SPAN_FIELDS))
    )


def detect_pii_spans(text: Column | str, model: PiiModel) -> Column:
    """Return all `certain` spans, plus model-accepted spans not contained in another, sorted by start and then kind."""
    accepted = _select_span_fields(
        F.filter(find_candidates(whole_text(text)), model.accepts)
    )
    selected = F.filter(
        _with_previous_max_end(accepted),
        lambda span: span["certain"] | (span["end"] > span["reach"]),
    )
    return _sort_by_start(
        _select_span_fields(selected),
        lambda span: [F.array_position(F.lit(list(KINDS)), span["kind"])],
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as `[EMAIL]`. Overlapping spans are merged under the first span's tag."""

    def redact(sorted_spans: Column, utf32_text: Column) -> Column:
        # UTF-32 has a fixed width of four bytes, so slicing does not need to scan the preceding text.
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), slice_bytes), "UTF-32"
            )

        def build_segment(span: Column) -> Column:
            segment = F.concat(
                slice_text(span["reach"], span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= span["reach"], segment)

        suffix = F.substr(text, F.array_max(sorted_spans["end"]) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def redact_if_needed(sorted_spans: Column) -> Column:
        redacted = let(
            F.encode(whole_text(text), "UTF-32"),
            lambda utf32_text: redact(sorted_spans, utf32_text),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return let(_with_previous_max_end(spans), redact_if_needed)


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a `spans` column with the PII in each full `text`, as an array of `kind`, `start`, `end` and `certain`.

    Offsets are 0-based and measured in code points, and `end` is exclusive. A null or empty text has no spans.
    """
    return docs.withColumn("spans", detect_pii_spans("text", model))


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace the PII in each `text` with tags. Nulls and texts without PII are left unchanged."""
    return docs.withColumn(
        "text", replace_spans(F.col("text"), detect_pii_spans("text", model))
    )
