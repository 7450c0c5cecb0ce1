"""Host and visible text extraction for raw web pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The HTML elements that start a new line.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    "|section|table|title|tr|ul"
)

# (pattern, replacement) pairs, applied in order: hidden content, line-breaking tags, other tags, and blank lines.
_REWRITES = (
    (r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))", ""),
    (rf"(?i)</?(?:{_BLOCK_TAGS})\b[^<>]*+>", "\n"),
    (r"<[/!?]?[A-Za-z][^<>]*+>", ""),
    (r"\n\s++", "\n"),
)


def host_of(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
        ),
        F.lit(""),
    )


def extract_visible_text(html: Column) -> Column:
    """Extract visible text from HTML, one line per block element. Entities such as ``&amp;`` are not decoded."""
    for pattern, replacement in _REWRITES:
        html = F.regexp_replace(html, pattern, replacement)
    return F.btrim(html, F.lit("\n"))
