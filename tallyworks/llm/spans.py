"""Operations on per-row arrays of spans, using only built-in Spark functions.

A span is a struct with `start` and an exclusive `end`, given as zero-based code point offsets.
All operations run in roughly linear time in the text length and the number of spans.
"""

import codecs
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of at every use inside a lambda."""
    return F.transform(F.array(value), body)[0]


def find_matches(text: Column, patterns: Sequence[str], context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches of each pattern, in pattern order.

    A match has `start`, `end`, `value`, the index of its `pattern`, and up to `context_chars`
    characters `before` and `after` it, truncated at adjacent matches of the same pattern. Spark
    does not return match offsets, so they are computed as running sums of match and gap lengths.
    """

    def split_on_pattern(pattern: str) -> Column:
        def with_gaps(values: Column) -> Column:
            gaps = F.when(F.size(values) > 0, F.split(text, pattern))
            return F.struct(values.alias("values"), gaps.alias("gaps"))

        return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)

    def build_spans(parts: Column, pattern_index: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            let(lengths, _running_totals),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                pattern_index.alias("pattern"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    return F.flatten(
        F.transform(F.array(*map(split_on_pattern, patterns)), build_spans)
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping spans in start order, keeping the other fields of each group's first span.

    Starts and ends are sorted independently. A new merged span begins wherever a start is at or
    after the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        ordered, ends = bounds["ordered"], bounds["ends"]
        first_spans = F.filter(
            ordered, lambda span, i: (i == 0) | (span.start >= F.get(ends, i - 1))
        )
        last_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(ordered, i + 1).start, end) >= end
        )
        return F.zip_with(
            first_spans, last_ends, lambda span, end: span.withField("end", end)
        )

    def sort_bounds(unsorted: Column) -> Column:
        ordered = F.array_sort(
            unsorted, lambda a, b: F.signum(a.start - b.start).cast("int")
        )
        return F.struct(
            ordered.alias("ordered"), F.sort_array(unsorted["end"]).alias("ends")
        )

    return let(let(spans, sort_bounds), merge_sorted)


def replace(
    text: Column, spans: Column, label_fn: Callable[[Column], Column]
) -> Column:
    """Merge overlapping spans and replace each merged span in `text` with `label_fn(span)`."""

    # UTF-32 uses four bytes per code point, so slicing needs no scan from the start of the text.
    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        part = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), "UTF-32")

    def apply_replacements(inputs: Column) -> Column:
        utf32, merged = inputs["wide"], inputs["unions"]

        def previous_end(i: Column) -> Column:
            return F.zeroifnull(F.get(merged, i - 1).end)

        parts = F.transform(
            merged,
            lambda span, i: F.concat(
                slice_text(utf32, previous_end(i), span.start), label_fn(span)
            ),
        )
        return F.concat_ws(
            "", parts, slice_text(utf32, previous_end(F.size(merged)), F.length(text))
        )

    def replace_if_any(merged: Column) -> Column:
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        inputs = F.struct(utf32.alias("wide"), merged.alias("unions"))
        return F.when(F.size(merged) > 0, let(inputs, apply_replacements)).otherwise(
            text
        )

    return let(merge_spans(spans), replace_if_any)


def format_spans(spans: Column) -> Column:
    """Format spans that have a `kind` field as comma-separated `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def _running_totals(numbers: Column) -> Column:
    """Return the prefix sums of an array.

    Appending copies the array, so the sums are built in blocks, each starting from its own offset.
    """

    def scan(values: Column, offset: Column) -> Column:
        return F.aggregate(
            values,
            F.array(offset),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def sum_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, x: acc + x)

    def scan_block(block: Column, offset: Column) -> Column:
        return F.slice(scan(block, offset), 2, _SUM_BLOCK_SIZE)

    def scan_all_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            scan(F.transform(blocks, sum_block), F.lit(0)), 1, F.size(blocks)
        )
        return F.flatten(F.zip_with(blocks, offsets, scan_block))

    starts = F.sequence(F.lit(0), F.size(numbers), F.lit(_SUM_BLOCK_SIZE))
    return let(
        F.transform(starts, lambda start: F.slice(numbers, start + 1, _SUM_BLOCK_SIZE)),
        scan_all_blocks,
    )
