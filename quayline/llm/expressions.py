"""Column expressions for arrays and text spans. Offsets are in code points and end-exclusive."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.columns import zero_if_null, truncating_divide

_BLOCK_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row however often it is used."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative numbers.

    Appending to an array copies it, so this uses a Hillis-Steele scan instead, which doubles the
    stride at each step and takes a logarithmic number of passes.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, zero_if_null(F.get(acc, i - stride)))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let(numbers, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for the leftmost non-overlapping matches.

    The pattern must not produce empty matches.
    """

    def make_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(matches, prefix_scan(lengths, operator.add), make_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def split_into_blocks(text: Column) -> Column:
    """Split text for ``substring_from_blocks``. A plain substring would scan from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)


def substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the substring from ``start`` to ``end`` at a cost independent of its offset."""
    first_block, last_block = (
        truncating_divide(offset, F.lit(_BLOCK_CHARS)).cast("int")
        for offset in (start, end)
    )
    block_text = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return F.substring(block_text, start % _BLOCK_CHARS + 1, end - start)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the given spans in the text. Overlapping spans share the first one's replacement."""

    def make_edit(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            span["end"].alias("end"),
            replacement(span).alias("text"),
        )

    def rebuild_text(blocks: Column, edits: Column, max_ends: Column) -> Column:
        def render_edit(edit: Column, i: Column) -> Column:
            prev_end = zero_if_null(F.get(max_ends, i - 1))
            unchanged = substring_from_blocks(blocks, prev_end, edit["start"])
            return F.when(edit["start"] >= prev_end, F.concat(unchanged, edit["text"]))

        suffix = substring_from_blocks(
            blocks, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat_ws("", F.transform(edits, render_edit), suffix)

    def apply_edits(edits: Column) -> Column:
        return let(
            prefix_scan(edits["end"], F.greatest),
            lambda max_ends: let(
                split_into_blocks(text),
                lambda blocks: rebuild_text(blocks, edits, max_ends),
            ),
        )

    edited_text = let(F.sort_array(F.transform(spans, make_edit)), apply_edits)
    return F.when(F.size(spans) > 0, edited_text).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    items = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(items, ",")
