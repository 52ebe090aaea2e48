"""Built-in column expressions over texts and arrays whose cost stays near linear in their size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    ceil,
    concat,
    element_at,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """The leftmost matches of ``pattern`` that do not overlap."""
    return regexp_extract_all(text, lit(pattern), group)


def extract_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return matches(text, WORD_PATTERN)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once even if ``body`` uses it inside a loop."""
    return transform(array(value), body)[0]


def index_range(start: Column | int, stop: Column) -> Column:
    """The numbers from ``start`` up to but without ``stop``; none if there are none."""
    return when(stop > start, sequence(lit(start), stop - 1)).otherwise(array())


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each element merged with all before it, by an associative ``merge``.

    Each pass doubles the stretch that an element covers. Appending to an array element by element
    would copy it each time.
    """

    def doubled(merged: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            merged,
            lambda x, i: when(i < stride, x).otherwise(merge(merged[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        return aggregate(index_range(0, ceil(log2(size(items) + 1))), items, doubled)

    return let(values, scan)


def replace_spans(pieces: Column, spans: Column, filler: str) -> Column:
    """Join ``pieces`` into a text, with ``filler`` in place of each stretch that ``spans`` cover.

    The spans have a ``start`` and an exclusive ``end``, are sorted by start, and may overlap.
    """

    def joined(items: Column, covered_to: Column) -> Column:
        def stretch(start: Column, stop: Column) -> Column:
            return array_join(
                transform(index_range(start, stop), lambda i: items[i]), ""
            )

        def up_to(span: Column, i: Column) -> Column:
            before = stretch(covered_to[i], span["start"])
            return when(span["start"] >= covered_to[i], concat(before, lit(filler)))

        rest = stretch(element_at(covered_to, -1), size(items))
        return concat(array_join(transform(spans, up_to), ""), rest)

    ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    return let(
        pieces, lambda items: let(ends, lambda covered_to: joined(items, covered_to))
    )
