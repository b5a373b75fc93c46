"""Column expressions over arrays and spans that run in near-linear time on very long texts.

A span is a struct with `start` as its first field and an exclusive `end`. Both are zero-based
code point offsets.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 256


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, treating null as the empty string."""
    return F.unhex(F.substring(F.sha2(coalesce_empty(text), 256), 1, 32))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to Spark as a single JSON string regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a loop in the body references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array with a Hillis-Steele scan."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(exponents, values, scan_step)

    return bind(numbers.cast("array<bigint>"), scan)


def merge_spans(spans: Column, closing: Sequence[str] = ()) -> Column:
    """Sort spans and merge those that overlap.

    A merged span takes `end` and the fields listed in `closing` from the span that ends last,
    and all other fields from the span that starts first.
    """

    def merge_sorted(by_start: Column, by_end: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(by_start, i)["start"] >= F.get(by_end, i - 1)["end"], F.lit(True)
            )

        def copy_end_fields(span: Column, last_span: Column) -> Column:
            for name in ("end", *closing):
                span = span.withField(name, last_span[name])
            return span

        return F.zip_with(
            F.filter(by_start, lambda _, i: has_gap_before(i)),
            F.filter(by_end, lambda _, i: has_gap_before(i + 1)),
            copy_end_fields,
        )

    def get_end_fields(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("end", *closing)))

    return bind(
        F.sort_array(spans),
        lambda by_start: bind(
            F.sort_array(F.transform(by_start, get_end_fields)),
            lambda by_end: merge_sorted(by_start, by_end),
        ),
    )


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace each span in `text` with `marker(span)`. Spans must be sorted and non-overlapping."""

    def rewrite(bound_spans: Column, chunks: Column) -> Column:
        # Spark finds an offset by scanning from the start of a string, so slice by chunk first.
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                F.floor(offset / _CHUNK_SIZE).cast("int") for offset in (start, end)
            )
            chunk_text = F.array_join(
                F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
            )
            return F.substr(
                chunk_text,
                (start % _CHUNK_SIZE + 1).cast("int"),
                (end - start).cast("int"),
            )

        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(bound_spans, i - 1)["end"], F.lit(0))
            return F.concat(slice_text(previous_end, span["start"]), marker(span))

        suffix = slice_text(F.element_at(bound_spans, -1)["end"], F.length(text))
        return F.concat(
            F.array_join(F.transform(bound_spans, build_segment), ""), suffix
        )

    def rewrite_if_needed(bound_spans: Column) -> Column:
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_SIZE}}}+"), 0)
        return F.when(
            F.size(bound_spans) > 0, bind(chunks, lambda c: rewrite(bound_spans, c))
        ).otherwise(text)

    return bind(spans, rewrite_if_needed)
