"""PII detection by bootstrapped contextual extraction, using only DataFrame functions.

Strict matches that pass validation are the seeds. Every mention of a seed or candidate identifier generates
lexical patterns: the previous word, the previous two words, the next two words, and the value's shape. Patterns
and identifiers form a corpus-wide bipartite graph that is scored iteratively. A pattern's confidence reflects
the share of its identifiers known to be of one kind; an identifier takes the confidence of its best pattern and
then counts as evidence for others. For example, "call +44 20 7946 0958" is evidence that "call 020 7946 0123"
contains a phone number.

The algorithm follows Agichtein and Gravano, "Snowball" (DL 2000). Identifiers are stored only as hashes.
Evidence is counted over distinct identifiers, so duplicate documents add none.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.pii_kinds import (
    CANDIDATE_PATTERN,
    PII_KINDS,
    PREFILTER_PATTERN,
    PiiKind,
)
from adtally.llm.text import bind, matches, splice, text_or_empty
from adtally.operators.joins import join_lookup, join_skewed, unique_column_name
from adtally.sources.workspace import materialize

_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern confidence scoring.

    A pattern's confidence for a kind is ``known / (known + wrong + unknown_weight * unknown + doubt)``, where
    ``known``, ``wrong`` and ``unknown`` count its identifiers that are, cannot be, and might be of that kind.

    Attributes:
        min_confidence: Minimum confidence for a pattern to discover identifiers.
        unknown_weight: Weight of an unclassified identifier as evidence against a pattern.
        doubt: Pseudocount of wrong identifiers, which keeps a rare pattern from being trusted by chance.
        max_steps: Maximum number of scoring iterations, which also limits semantic drift from the seeds.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.2
    doubt: float = 2.0
    max_steps: int = 5


@dataclass(frozen=True)
class PiiFindings:
    """The result of PII detection.

    Attributes:
        documents: One row per input row, even for null or duplicate ids: ``doc_id``, ``text_hash`` and
            ``spans``. A span has ``start`` and an exclusive ``end`` in code points, its ``kind``, its
            ``confidence`` and a ``seed`` flag. Spans are sorted by start. Seeds of different kinds
            may overlap; a discovered span never overlaps another span.
        patterns: The trusted ``pattern`` strings, each with its ``kind`` and ``confidence``.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PiiFindings:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in a single scan of the texts."""
    rows = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    extracted = F.concat(
        *(_extract_mentions(kind.pattern, kind) for kind in PII_KINDS),
        _extract_mentions(CANDIDATE_PATTERN, None)
    )
    hashed = rows.withColumn("text_hash", F.xxhash64("text"))
    mentions = materialize(
        hashed.select(
            "row",
            "doc_id",
            "text_hash",
            F.inline_outer(F.when(F.col("text").rlike(PREFILTER_PATTERN), extracted)),
        )
    )
    patterns, identifiers = _score_graph(mentions.filter("usable"), config)
    return PiiFindings(_locate_spans(mentions, identifiers), patterns.drop("row_count"))


def redact(docs: DataFrame, findings: PiiFindings) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Other texts are unchanged."""
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    flagged = findings.documents.filter(F.size("spans") > 0).distinct()
    flagged = materialize(
        flagged.select(
            F.struct("doc_id", "text_hash").alias(key_col),
            F.col("spans").alias(spans_col),
        )
    )
    keyed = docs.withColumn(
        key_col, F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))
    )
    redacted = splice(
        F.split("text", ""),
        F.col(spans_col),
        lambda span: F.format_string("[%S]", span["kind"]),
    )
    joined = join_lookup(keyed, flagged, [key_col])
    return joined.withColumn(
        "text", F.when(F.isnull(spans_col), F.col("text")).otherwise(redacted)
    ).drop(key_col, spans_col)


def _extract_mentions(pattern: str, kind: PiiKind | None) -> Column:
    """Extract the strict matches of ``kind``, or candidate identifiers if ``kind`` is None.

    Spark's regex extraction returns no positions, so each match records its end relative to the previous match's.
    Matches that fail validation are retained to compute those offsets, but are not ``usable``.
    """

    def build_mention(value: Column, index: Column, gaps: Column) -> Column:
        possible_kinds = (
            [F.lit(kind.name)]
            if kind
            else [F.when(other.could_be(value), other.name) for other in PII_KINDS]
        )
        return F.struct(
            F.lit(kind and kind.name).cast("string").alias("seed_kind"),
            index.alias("number"),
            (F.length(gaps[index]) + F.length(value)).alias("advance"),
            F.length(value).alias("length"),
            (kind.check(value) if kind else F.lit(True)).alias("usable"),
            F.xxhash64(F.lower(F.translate(value, " ()-", ""))).alias("identifier"),
            F.array_compact(F.array(*possible_kinds)).alias("possible_kinds"),
            _context_patterns(gaps[index], value, gaps[index + 1]).alias("patterns"),
        )

    def build_mentions(values: Column) -> Column:
        split_text = F.when(F.size(values) > 0, F.split("text", pattern))
        return bind(
            split_text,
            lambda gaps: F.transform(
                values, lambda value, index: build_mention(value, index, gaps)
            ),
        )

    return bind(matches(F.col("text"), pattern), build_mentions)


def _context_patterns(before: Column, value: Column, after: Column) -> Column:
    def extract_words(text: Column) -> Column:
        return matches(F.lower(text), r"\p{L}+")

    def build_patterns(context: Column) -> Column:
        left = context["left"]
        right = context["right"]
        space = F.lit(" ")
        shape = F.regexp_replace(
            F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]", "9"
        )
        return F.array(
            F.concat(F.get(left, 0), F.lit(" _")),
            F.concat(F.get(left, 1), space, F.get(left, 0), F.lit(" _")),
            F.concat(F.lit("_ "), F.get(right, 0), space, F.get(right, 1)),
            shape,
        )

    max_chars = F.lit(_CONTEXT_CHARACTERS)
    context = F.struct(
        F.reverse(extract_words(F.right(before, max_chars))).alias("left"),
        extract_words(F.left(after, max_chars)).alias("right"),
    )
    return F.array_compact(bind(context, build_patterns))


def _score_graph(
    mentions: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and identifiers once an iteration adds no identifier, or after ``max_steps``."""
    edges = _build_edges(mentions, config)
    seeds = (
        mentions.filter("seed_kind IS NOT NULL")
        .groupBy("identifier")
        .agg(F.min("seed_kind").alias("known_kind"))
    )
    identifiers = seeds = materialize(seeds.withColumn("confidence", F.lit(1.0)))
    known_count = identifiers.count()
    for _ in range(max(config.max_steps, 1)):
        patterns = materialize(_trusted_patterns(edges, identifiers, config))
        matched_edges = join_skewed(
            edges, patterns, ["pattern", "kind"], "inner", key_counts=patterns
        )
        candidates = seeds.unionByName(
            matched_edges.select(
                "identifier", F.col("kind").alias("known_kind"), "confidence"
            )
        )
        best = candidates.groupBy("identifier").agg(
            F.max(F.struct("confidence", "known_kind")).alias("best")
        )
        identifiers = materialize(best.select("identifier", "best.*"))
        known_count, previous_count = identifiers.count(), known_count
        if known_count == previous_count:
            break
    return patterns, identifiers


def _build_edges(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Build one ``pattern, identifier`` edge per possible ``kind``, with the pattern's count of ``identifiers``.

    Patterns too rare to be trusted even if all their identifiers were seeds are pruned.
    """
    exploded = mentions.select(
        F.explode("patterns").alias("pattern"), "identifier", "possible_kinds"
    )
    kinds = F.array_distinct(F.flatten(F.collect_set("possible_kinds")))
    pairs = materialize(
        exploded.groupBy("pattern", "identifier").agg(kinds.alias("kinds"))
    )
    count = F.col("row_count")
    pattern_counts = pairs.groupBy("pattern").agg(F.count("*").alias("row_count"))
    pattern_counts = materialize(
        pattern_counts.filter(count / (count + config.doubt) >= config.min_confidence)
    )
    frequent = join_skewed(
        pairs, pattern_counts, ["pattern"], "inner", key_counts=pattern_counts
    )
    return materialize(
        frequent.select(
            "pattern",
            "identifier",
            count.alias("identifiers"),
            F.explode("kinds").alias("kind"),
        )
    )


def _trusted_patterns(
    edges: DataFrame, identifiers: DataFrame, config: BootstrapConfig
) -> DataFrame:
    confidence = F.coalesce("confidence", F.lit(0.0))
    # Sum as decimals so that threshold comparisons do not depend on row order.
    known = F.sum(
        F.when(F.col("known_kind") == F.col("kind"), confidence)
        .otherwise(0)
        .cast("decimal(8,7)")
    )
    unknown = F.sum((1 - confidence).cast("decimal(8,7)"))
    denominator = (
        F.col("identifiers")
        - (1 - config.unknown_weight) * unknown.cast("double")
        + config.doubt
    )
    return (
        join_skewed(edges, identifiers, ["identifier"])
        .groupBy("pattern", "kind", "identifiers")
        .agg(
            F.try_divide(known.cast("double"), denominator).alias("confidence"),
            F.count("*").alias("row_count"),
        )
        .filter(F.col("confidence") >= config.min_confidence)
        .drop("identifiers")
    )


def _locate_spans(mentions: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Compute the spans of seeds and trusted candidates. Documents without mentions are not shuffled."""
    is_seed = F.col("seed")
    start = F.col("start")
    end = F.col("end")
    with_offsets = (
        join_skewed(mentions.filter("number IS NOT NULL"), identifiers, ["identifier"])
        .repartition("row")
        .withColumn(
            "end",
            F.sum("advance")
            .over(Window.partitionBy("row", "seed_kind").orderBy("number"))
            .cast("int"),
        )
        .withColumns(
            {
                "start": end - F.col("length"),
                "seed": F.isnotnull("seed_kind") & F.col("usable"),
            }
        )
    )
    doc_window = Window.partitionBy("row")
    max_seed_end = F.max(F.when(is_seed, end)).over(doc_window.orderBy("start"))
    next_seed_start = F.min(F.when(is_seed, start)).over(
        doc_window.orderBy(start.desc())
    )
    is_discovered = (
        F.isnull("seed_kind") & F.isnotnull("known_kind") & ~F.col("overlaps")
    )
    span = F.struct(
        "start",
        "end",
        F.coalesce("seed_kind", "known_kind").alias("kind"),
        "confidence",
        "seed",
    )
    with_mentions = (
        with_offsets.withColumn(
            "overlaps",
            F.coalesce((max_seed_end > start) | (next_seed_start < end), F.lit(False)),
        )
        .groupBy("row", "doc_id", "text_hash")
        .agg(
            F.sort_array(F.collect_list(F.when(is_seed | is_discovered, span))).alias(
                "spans"
            )
        )
        .drop("row")
    )
    without_mentions = mentions.filter("number IS NULL").select(
        "doc_id", "text_hash", F.array().alias("spans")
    )
    return with_mentions.unionByName(without_mentions)
