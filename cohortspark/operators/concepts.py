"""Match codes and names against a literal pattern table of any size, using only SQL functions.

Texts are deduplicated before matching. The first few characters at each position form an anchor,
which is joined to look up the lengths of patterns with that prefix. Substrings of those lengths
are then joined to the patterns. All joins are equi-joins, so the cost scales with the texts and
their matches rather than the cross product of texts and patterns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators.crowding import salted_join
from cohortspark.sources.scratch import materialise

_ANCHOR_CHARS = 4

# Maximum prefix length used as the join key. Longer patterns are verified against the full text.
_HEAD_CHARS = 48


def pattern_matches(texts: DataFrame, patterns: DataFrame, anywhere: bool) -> DataFrame:
    """Join each distinct ``text`` to the rows of ``patterns`` whose ``pattern`` is a prefix of it.

    With ``anywhere``, patterns match any substring, including inside a word or overlapping another
    match. Characters are compared exactly. Nulls never match; an empty pattern matches every text.
    """
    texts = texts.select("text").dropna().distinct()
    texts = materialise(texts.withColumn("_id", F.monotonically_increasing_id()))
    pattern_prefixes = patterns.dropna(subset="pattern").selectExpr(
        "*", f"left(pattern, {_HEAD_CHARS}) _head"
    )
    anchors = pattern_prefixes.selectExpr(
        f"left(_head, {_ANCHOR_CHARS}) AS anchor", "length(_head) AS size"
    )
    lengths = [
        length for (length,) in anchors.select(F.length("anchor")).distinct().collect()
    ]

    max_start = "greatest(length(text), 1)" if anywhere else "1"
    substrings = texts.selectExpr(
        "*", f"explode(sequence(1, {max_start})) AS start"
    ).selectExpr("_id", f"substr(text, start, {_HEAD_CHARS}) AS tail")
    text_anchors = F.array(
        *(F.left("tail", F.lit(length)) for length in lengths or [0])
    )
    probes = substrings.withColumn("anchor", F.explode(F.array_distinct(text_anchors)))
    anchor_matches = probes.join(anchors.distinct(), "anchor")
    candidates = anchor_matches.selectExpr(
        "_id", "left(tail, size) AS _head"
    ).distinct()
    prefix_matches = candidates.join(pattern_prefixes, "_head").join(texts, "_id")
    is_match = (F.contains if anywhere else F.startswith)("text", "pattern")
    return prefix_matches.filter(is_match).select("text", *patterns.columns)


def concept_counts(
    facts: DataFrame, patterns: DataFrame, by: Sequence[str], anywhere: bool
) -> DataFrame:
    """Count matching rows (``n_rows``) and distinct patterns (``n_patterns``) by group and concept.

    Only combinations with a match are returned. Each row of ``facts`` represents ``n_rows`` source
    rows with the same ``text``, each counted once per concept. ``patterns`` is deduplicated on its
    ``concept`` and ``pattern`` columns. The facts are scanned once.
    """
    facts = materialise(facts.dropna(subset="text").select(*by, "text", "n_rows"))
    matches = pattern_matches(
        facts, patterns.select("concept", "pattern").distinct(), anywhere
    )
    is_first = (
        F.row_number().over(Window.partitionBy("text", "concept").orderBy("pattern"))
        == 1
    )
    matched_facts = salted_join(facts, matches.withColumn("is_first", is_first), "text")
    return matched_facts.groupBy(*by, "concept").agg(
        F.sum(F.when(F.col("is_first"), F.col("n_rows"))).alias("n_rows"),
        F.count_distinct("pattern").alias("n_patterns"),
    )
