"""Column expressions for text processing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, matching the delimiters used by bytes.split().
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the full text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of per element in a higher-order function."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def splice(
    tokens: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Concatenate ``tokens`` into a string, replacing the tokens of each span with ``replacement(span)``.

    Spans have a ``start`` and an exclusive ``end``, must be sorted by start, and may overlap.
    """

    def build_text(parts: Column, gap_starts: Column) -> Column:
        def join_slice(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(parts, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        chunks = F.transform(
            spans,
            lambda span, i: F.concat(
                join_slice(gap_starts[i], span["start"]), replacement(span)
            ),
        )
        return F.concat(
            F.array_join(chunks, ""),
            join_slice(F.element_at(gap_starts, -1), F.size(parts)),
        )

    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    return bind(
        tokens,
        lambda parts: bind(ends, lambda gap_starts: build_text(parts, gap_starts)),
    )
