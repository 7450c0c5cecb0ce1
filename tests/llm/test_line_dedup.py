"""Tests for per-host boilerplate line removal."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adtally.llm.definitions import PAGES_WITHOUT_BOILERPLATE_SQL
from adtally.llm.line_dedup import drop_boilerplate
from adtally.llm.markup import host_of, extract_visible_text
from adtally.llm.queries import pages_without_boilerplate
from tests.llm.corpus import assert_matches_statement, carried_rows, documents
from tests.support.compare import assert_same_rows


def run_line_dedup(spark, rows, ratio, min_pages):
    result = drop_boilerplate(documents(spark, rows), "source", ratio, min_pages)
    return [
        (row["doc_id"], row["text"], row["dropped_lines"])
        for row in carried_rows(result, ["dropped_lines"])
    ]


def brute_force_line_dedup(rows, ratio, min_pages):
    pages_per_host = Counter(host for _, _, host in rows)
    doc_freq = Counter(
        (host, line)
        for _, text, host in rows
        for line in set(map(str.strip, (text or "").split("\n")))
    )
    for doc_id, text, host in rows:
        lines = (text or "").split("\n")
        counts = [doc_freq[host, line.strip()] if line.strip() else 0 for line in lines]
        kept_lines = [
            line
            for line, count in zip(lines, counts)
            if count < min_pages or count / pages_per_host[host] <= ratio
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines)


def test_drops_only_lines_above_per_host_frequency_threshold(spark):
    rows = [
        (1, "Menu\nfirst\n\nhalf\n Menu \r", "a"),
        (2, "Menu\n\nhalf", "a"),
        (3, "Menu", "a"),
        (4, "twice\ntwice\ntwice\n", "a"),
        (5, "Menu\nother", "b"),
    ]
    expected = [
        (1, "first\n\nhalf", 2),
        (2, "\nhalf", 1),
        (3, "", 1),
        (4, rows[3][1], 0),
        (5, "Menu\nother", 0),
    ]
    assert_same_rows(run_line_dedup(spark, rows, 0.5, 2), expected)


@pytest.mark.parametrize("session", ["spark", "scaled_spark"])
def test_matches_brute_force_on_edge_cases_and_skewed_data(request, session):
    rng = random.Random(3)
    texts = [
        "\n".join(f"line {int(rng.paretovariate(0.5))}" for _ in range(8))
        for _ in range(200)
    ]
    rows = [
        (n, text, rng.choice(["a", "a", "b", None])) for n, text in enumerate(texts)
    ]
    long_text = "\n".join(map(str, range(30_000)))
    rows += [
        (None, None, "a"),
        (None, "", None),
        rows[0],
        *((300 + n, f"{long_text}\nend {n}", "long") for n in range(3)),
    ]
    assert_same_rows(
        run_line_dedup(request.getfixturevalue(session), rows, 0.1, 3),
        brute_force_line_dedup(rows, 0.1, 3),
    )


def test_extracts_host_and_visible_text(spark):
    html = '<!DOCTYPE html><script>a="</p>"</script><P>1 < 2 <b>bold</b><br>\n <!-- <p>x --><li>last<style>p{'
    urls = ["HTTPS://user@Example.ORG:8080/a?b", "//example.net", "not a url", None]
    row = (
        spark.range(1)
        .select(
            extract_visible_text(F.lit(html)), *(host_of(F.lit(url)) for url in urls)
        )
        .first()
    )
    assert tuple(row) == ("1 < 2 bold\nlast", "example.org", "example.net", None, None)


def test_matches_reference_sql_on_sample_data(spark, sample_tables):
    result = pages_without_boilerplate(spark, sample_tables)
    assert_matches_statement(
        result, sample_tables, "pages", PAGES_WITHOUT_BOILERPLATE_SQL
    )
