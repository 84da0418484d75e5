"""Detect benchmark contamination with a prefix-filtered set similarity join. SQL functions only.

Each window of a benchmark item is a set of shingles with their offsets. A document span can only
reach the overlap threshold if it contains one of the window's rarest shingles, called its prefix.
Only prefixes are joined with the corpus. Length and positional filters prune the candidates, and
the remaining spans are verified word by word.

Texts are split into overlapping chunks, and shingles pass through a bounded-size membership filter
on the map side. Only candidates and their surrounding words are shuffled, regardless of benchmark
size or how long or repetitive a text is.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.corpus import WORD_PATTERN, freeing_shuffles, texts, extract_words
from cohortspark.llm.sieve import (
    MAX_BROADCAST_BYTES,
    flag_probable_matches,
    filter_probable_matches,
)
from cohortspark.operators.crowding import salted_join
from cohortspark.sources.scratch import Scratch, materialise

# Chunk stride: the number of consecutive window start positions that each chunk covers.
CHUNK_WORDS = 256

# Rows with the same id are distinguished by a hash of their text.
_ROW_KEY_COLUMNS = ["doc_id", "version"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
    *,
    shingle_words: int = 3,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that overlap with benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``hit_words`` (zero-based positions) and sorted
    ``item_ids`` for each row.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, or the whole item if shorter. It matches a document span of the same length that has at
    least ``min_containment`` of its shingles at the same offsets; 1 requires an exact match. Every
    word in a matching span counts as a hit.

    Null texts and texts without words match nothing, on either side. Very long texts are searched
    in full, and their matches stay in separate rows until merged. Duplicate items count once, and
    an item with a null id produces hits but is not listed. Rows that share a ``doc_id`` are
    evaluated independently.
    """
    prefix_join = _PrefixJoin(
        window_words, min_containment, shingle_words, max_broadcast_bytes
    )
    spark = docs.sparkSession
    df = _with_version_hash(texts(docs))
    with freeing_shuffles(spark), Scratch(spark) as scratch:
        windows, matches = prefix_join.run(df, benchmark, scratch)
        matches = scratch.materialise(matches)
        hits = materialise(
            _merge_spans(matches).join(
                _collect_item_ids(matches, windows), _ROW_KEY_COLUMNS
            )
        )
    hit_positions = F.transform(
        "passages", lambda span: F.sequence(span.start, span.end - 1)
    )
    word_counts = df.select(
        *_ROW_KEY_COLUMNS,
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words"),
    )
    return word_counts.join(hits, _ROW_KEY_COLUMNS, "left").select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce(F.flatten(hit_positions), F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
    *,
    shingle_words: int = 3,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` hits, with all columns unchanged.

    Null and empty texts are kept, very long texts are checked in full, and rows with a null id are
    dropped. Rows that share a ``doc_id`` are evaluated independently. Rows that the membership
    filter proves clean are not shuffled.
    """
    prefix_join = _PrefixJoin(
        window_words, min_containment, shingle_words, max_broadcast_bytes
    )
    spark = docs.sparkSession
    df = _with_version_hash(texts(docs, F.struct("*").alias("original")))
    with freeing_shuffles(spark), Scratch(spark) as scratch:
        _, matches = prefix_join.run(df, benchmark, scratch)
        contaminated_keys = materialise(matches.select(*_ROW_KEY_COLUMNS).distinct())
    df = flag_probable_matches(
        df.drop("text"), contaminated_keys, "version", max_broadcast_bytes
    )
    false_positives = df.filter("passes").join(
        contaminated_keys, _ROW_KEY_COLUMNS, "anti"
    )
    return df.filter("NOT passes").unionByName(false_positives).select("original.*")


def _with_version_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("version", F.xxhash64("doc_id", "text"))


@dataclass(frozen=True)
class _PrefixJoin:
    window_words: int
    min_containment: float
    shingle_words: int
    sieve_bytes: int

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Lengths must be positive, and min_containment above 0 and at most 1."
            )

    def run(
        self, docs: DataFrame, benchmark: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidate windows with their ``item_id``, and the matching document spans."""
        item_chunks = scratch.materialise(self._item_chunks(benchmark))
        widths = [
            row.width for row in item_chunks.select("width").distinct().collect()
        ] or [1]
        doc_shingles = _explode_shingles(
            self._chunks(docs, *_ROW_KEY_COLUMNS).withColumn(
                "width", F.explode(F.lit(widths))
            )
        )
        shared = self._sifted(
            doc_shingles.filter(F.col("position") < CHUNK_WORDS),
            _explode_shingles(item_chunks),
        )
        counts = scratch.materialise(shared.groupBy("shingle").count())
        windows = scratch.materialise(self._windows(item_chunks, counts))
        prefixes = windows.select(
            "window", "length", "width", "needed", F.inline("prefix")
        )
        candidates = self._in_context(self._sifted(doc_shingles, prefixes))
        pairs = salted_join(candidates, prefixes.distinct(), "shingle", counts=counts)
        return windows, _verify_candidate_pairs(_filter_candidate_pairs(pairs))

    def _sifted(self, shingles: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return filter_probable_matches(shingles, lookup_df, "shingle", self.sieve_bytes)

    def _chunks(self, df: DataFrame, *keys: str) -> DataFrame:
        """Split texts into overlapping chunks of ``words``, starting at word offset ``first``."""

        def build_chunk(start: Column) -> Column:
            words = F.slice("words", start + 1, CHUNK_WORDS + self.window_words - 1)
            return F.struct(start.alias("first"), words.alias("words"))

        starts = F.sequence(F.lit(0), F.size("words"), F.lit(CHUNK_WORDS))
        words_df = df.select(*keys, extract_words("text").alias("words"))
        return words_df.select(*keys, F.inline(F.transform(starts, build_chunk)))

    def _item_chunks(self, benchmark: DataFrame) -> DataFrame:
        """Chunk items, adding window ``length``, shingle ``width`` and the overlap ``needed``."""
        items = (
            benchmark.filter(F.isnotnull("text")).select("item_id", "text").distinct()
        )
        return (
            self._chunks(items, "item_id")
            .filter(f"size(words) >= IF(first = 0, 1, {self.window_words:d})")
            .withColumn("chunk", F.monotonically_increasing_id())
            .withColumn("length", F.least(F.size("words"), F.lit(self.window_words)))
            .withColumn("width", F.least("length", F.lit(self.shingle_words)))
            .withColumn(
                "needed",
                F.ceil(_shingle_count() * (self.min_containment * (1 - 1e-12))),
            )
        )

    def _windows(self, item_chunks: DataFrame, counts: DataFrame) -> DataFrame:
        """Build each ``window`` and its ``prefix``: the rarest shingles, one of which must match.

        Shingles absent from the corpus rank as rarest and need no join. Windows whose entire prefix
        is absent, as most are, are dropped here.
        """
        shingles = self._sifted(
            _explode_shingles(item_chunks).select("chunk", "shingle", "position"),
            counts,
        )
        ranked_shingles = (
            salted_join(shingles, counts, "shingle")
            .groupBy("chunk")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(count, shingle, position))) AS by_rarity"
                )
            )
        )
        in_window_expr = "filter(by_rarity, one -> one.position BETWEEN start AND start + length - width)"
        prefix_expr = "slice(own, 1, size(own) - needed + 1)"
        return (
            item_chunks.join(ranked_shingles, "chunk")
            .withColumn("start", F.expr("explode(sequence(0, size(words) - length))"))
            .withColumn("own", F.expr(in_window_expr))
            .filter("size(own) >= needed")
            .selectExpr(
                "item_id",
                "array_join(slice(words, start + 1, length), ' ') AS window",
                "length",
                "width",
                "needed",
                f"transform({prefix_expr}, one -> struct(one.shingle, one.position - start AS offset))"
                " AS prefix",
            )
            .distinct()
        )

    def _in_context(self, shingles: DataFrame) -> DataFrame:
        """Select each shingle with its document offset (``place``) and surrounding ``context``.

        ``before`` counts the context words preceding the shingle, and ``onwards`` counts the rest.
        """
        return shingles.selectExpr(
            *_ROW_KEY_COLUMNS,
            "shingle",
            "first + position AS place",
            f"least(position, {self.window_words - 1:d}) AS before",
            f"least(size(words) - position, {self.window_words:d}) AS onwards",
            "array_join(slice(words, position - before + 1, before + onwards), ' ') AS context",
        )


def _shingle_count() -> Column:
    return F.col("length") - F.col("width") + 1


def _explode_shingles(chunks: DataFrame) -> DataFrame:
    """Explode chunks to one row per ``position``, with a hashed ``shingle`` of ``width`` words."""
    return (
        chunks.filter("size(words) >= width")
        .withColumn("position", F.expr("explode(sequence(0, size(words) - width))"))
        .withColumn("shingle", F.expr("xxhash64(slice(words, position + 1, width))"))
    )


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Prune shingle-window pairs by position and length, and add each candidate ``span``.

    The positional filter requires at least as many words before the shingle as in the window. The
    length filter requires the text to extend to the end of the window.
    """
    span = F.expr(
        "slice(split(context, ' '), greatest(before - offset, 0) + 1, length)"
    )
    return pairs.filter("before >= offset AND onwards >= length - offset").withColumn(
        "span", span
    )


def _verify_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the ``[start, end)`` spans with enough ``window`` shingles at matching offsets."""
    window = F.split("window", " ")

    def matches_at(start: Column) -> Column:
        return F.slice("span", start, "width") == F.slice(window, start, "width")

    overlap = F.size(F.filter(F.sequence(F.lit(1), _shingle_count()), matches_at))
    is_match = F.when(F.col("needed") == _shingle_count(), F.col("span") == window)
    matches = pairs.filter(is_match.otherwise(overlap >= F.col("needed")))
    return matches.selectExpr(
        *_ROW_KEY_COLUMNS, "window", "place - offset AS start", "start + length AS end"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent spans into ``passages`` covering ``n_hit`` words."""
    window_spec = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy(*_ROW_KEY_COLUMNS, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("after_gap").over(window_spec))
        .groupBy(*_ROW_KEY_COLUMNS, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            F.expr("sum(end - start) AS n_hit"),
            F.expr("sort_array(collect_list(struct(start, end))) AS passages"),
        )
    )


def _collect_item_ids(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the sorted ``item_ids`` of the windows matched in each row."""
    matched_windows = matches.select(*_ROW_KEY_COLUMNS, "window").distinct()
    matched_items = salted_join(
        matched_windows, windows.select("window", "item_id"), "window"
    )
    return matched_items.groupBy(*_ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
