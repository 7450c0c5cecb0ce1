"""Boilerplate removal: drop lines that appear on too large a fraction of a host's pages.

Text is split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace. Each line is
counted once per page, and blank lines are always kept. Every row counts as a page, including duplicate rows,
and pages with a null host are grouped as a single host.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.text import text_or_empty
from adtally.operators.joins import join_skewed, unique_column_name
from adtally.sources.workspace import materialize

# When splitting a large host in a skewed join, count each page as this many narrow rows.
_PAGE_WEIGHT = 30


def find_boilerplate(
    pages: DataFrame, host_col: str = "host", max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``line_pages`` and ``host_pages`` for each boilerplate line.

    Args:
        host_col: Name of the column that identifies a page's host.
        max_ratio: A line is boilerplate if it appears on more than this fraction of the host's pages.
        min_pages: Minimum number of pages the line must appear on. Prevents small hosts from losing all content.
    """
    host = F.col(host_col).alias("host")
    host_counts = materialize(pages.groupBy(host).agg(F.count("*").alias("host_pages")))
    hashes = F.array_except(
        F.transform(_lines(), _line_hash), F.array(_line_hash(F.lit("")))
    )
    page_lines = pages.select(host, F.explode(hashes).alias("line_hash"))
    line_counts = page_lines.groupBy("host", "line_hash").agg(
        F.count("*").alias("line_pages")
    )
    frequent_lines = line_counts.filter(F.col("line_pages") >= min_pages)
    joined = join_skewed(
        frequent_lines,
        host_counts,
        ["host"],
        "inner",
        match_nulls=True,
        key_counts=_host_weights(host_counts, "host"),
    )
    return joined.filter(F.col("line_pages") / F.col("host_pages") > max_ratio)


def drop_boilerplate(
    pages: DataFrame,
    host_col: str = "host",
    max_ratio: float = 0.1,
    min_pages: int = 3,
    count_as: str = "dropped_lines",
) -> DataFrame:
    """Remove boilerplate from each page's ``text`` and add the number of removed lines as column ``count_as``.

    The remaining lines keep their order and content. A page containing only boilerplate is kept with empty
    text, and null text stays null. See ``find_boilerplate`` for the other arguments.

    Each page is joined to a sorted array of its host's boilerplate hashes instead of being exploded into rows.
    The array length is bounded by the host's mean lines per page divided by ``max_ratio``, regardless of page count.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be above 0")
    join_key, hashes_col, kept_lines_col = (
        unique_column_name(pages, name) for name in ("site", "listed", "kept")
    )
    boilerplate_by_host = find_boilerplate(
        pages, host_col, max_ratio, min_pages
    ).groupBy(F.col("host").alias(join_key), "host_pages")
    host_hashes = materialize(
        boilerplate_by_host.agg(
            F.sort_array(F.collect_list("line_hash")).alias(hashes_col)
        )
    )
    keyed_pages = pages.withColumn(join_key, F.col(host_col))
    joined = join_skewed(
        keyed_pages,
        host_hashes.drop("host_pages"),
        [join_key],
        match_nulls=True,
        key_counts=_host_weights(host_hashes, join_key),
    )
    filtered = joined.withColumn(
        kept_lines_col,
        F.filter(
            _lines(),
            lambda line: ~_sorted_array_contains(F.col(hashes_col), _line_hash(line)),
        ),
    )
    return filtered.withColumns(
        {
            "text": F.when(
                F.col("text").isNotNull(), F.array_join(kept_lines_col, "\n")
            ),
            count_as: (F.size(_lines()) - F.size(kept_lines_col)).cast("long"),
        }
    ).drop(join_key, hashes_col, kept_lines_col)


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\v\f\r")))


def _host_weights(hosts: DataFrame, join_key: str) -> DataFrame:
    return hosts.select(
        join_key, (F.col("host_pages") * _PAGE_WEIGHT).alias("row_count")
    )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search, since long pages produce large arrays. Returns false for a null array."""

    def search_step(state: Column, exponent: Column) -> Column:
        next_idx = state["at"] + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_array, next_idx) <= state["value"],
            state.withField("at", next_idx),
        ).otherwise(state)

    exponents = F.sequence(F.ceil(F.log2(F.size(sorted_array))).cast("int"), F.lit(0))
    initial_state = F.struct(F.lit(0), value).cast("struct<at: int, value: long>")
    found = F.aggregate(
        exponents,
        initial_state,
        search_step,
        lambda state: F.get(sorted_array, state["at"]) == state["value"],
    )
    return F.coalesce(found, F.lit(False))
