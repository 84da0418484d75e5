"""Build one training example per assistant turn of a conversation. Uses only SQL functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL_PREFIX = "<|"

# Output is quadratic in conversation length, so it is spread across tasks in chunks of this size.
_EXAMPLES_PER_CHUNK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``start``, role, ``separator``, text, ``end``.

    ``start`` and ``end`` must begin with ``<|``, which never appears in escaped text. Roles are
    URL-encoded, so ``separator`` must begin with ``<|`` or a newline.
    """

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>\n"

    def __post_init__(self):
        has_prefix = self.start.startswith(_CONTROL_PREFIX) and self.end.startswith(
            _CONTROL_PREFIX
        )
        if not has_prefix or not self.separator.startswith((_CONTROL_PREFIX, "\n")):
            raise ValueError(
                "A text or role could imitate the markers of this template."
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn, URL-encoding its role and escaping its text."""
        start, separator, end = map(F.lit, (self.start, self.separator, self.end))
        return F.concat(start, F.url_encode(role), separator, escape(text), end)

    def parse(self, example: Column) -> Column:
        """Parse an example into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(rendered: Column) -> Column:
            body = F.substr(rendered, F.lit(len(self.start) + 1))
            parts = F.split(body, rf"\Q{self.separator}\E", 2)
            return F.struct(
                F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
            )

        segments = F.split(example, rf"\Q{self.end}\E")
        return F.transform(
            F.filter(segments, lambda segment: segment != ""), parse_turn
        )


def escape(text: Column) -> Column:
    r"""Escape ``<|`` as ``<\|``. Existing escapes get another backslash to stay reversible."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape(F.substr("text", start + 1, end - start))


def build_prefix_target_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``trainable_role`` turn: the history so far, with loss on that turn.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, and ignores other columns. Returns
    ``conv_id``; ``n_turns`` in the example; ``is_whole``, true if it covers the full conversation;
    ``text``; and the loss mask as zero-based code point offsets ``[loss_start, loss_end)``. With
    ``keep_unanswered``, a conversation that does not end in a reply also produces one full example
    with an empty mask, so that no turn is lost.

    Null texts and roles become empty strings. Turns are ordered by number (nulls last), then by
    role and text. Duplicate rows are kept as separate turns, and rows with a null ``conv_id`` are
    dropped. Each conversation is collected into one row only because its last example contains all
    of it, so it must fit in one Spark string.
    """
    short_df, long_df = build_short_and_long_examples(
        turns, template, trainable_role, keep_unanswered
    )
    return short_df.union(long_df)


def build_short_and_long_examples(
    turns: DataFrame, template: ChatTemplate, trainable_role: str, keep_unanswered: bool
) -> tuple[DataFrame, DataFrame]:
    """Like ``build_prefix_target_examples``, but return short and long conversations separately.

    Intended for callers that group by conversation next: examples from short conversations are
    still partitioned by ``conv_id`` and need no second shuffle.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    grouped = (
        turns.filter(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(sorted_turns.alias("all"))
    )

    def build_boundary(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == trainable_role
        is_last = index == F.size("all") - 1
        target_len = F.when(is_reply, F.length(escape(turn["text"]))).otherwise(0)
        fields = (
            (index + 1).alias("n_turns"),
            is_last.alias("is_whole"),
            target_len.alias("target"),
        )
        return F.when(is_reply | (is_last & keep_unanswered), F.struct(*fields))

    rendered = F.transform(
        "all", lambda turn: template.render(turn["role"], turn["text"])
    )
    conversations = grouped.withColumns(
        {
            "rendered": rendered,
            "endings": F.array_compact(F.transform("all", build_boundary)),
        }
    )
    is_long = F.size("all") > _EXAMPLES_PER_CHUNK
    short_df = conversations.filter(~is_long)
    long_df = _chunk_conversations(conversations.filter(is_long))
    return _explode_examples(short_df, template), _explode_examples(long_df, template)


def _chunk_conversations(conversations: DataFrame) -> DataFrame:
    """Split ``endings`` into chunks, each with only the turns it needs, and repartition."""
    starts = F.sequence(F.lit(1), F.size("endings") + 1, F.lit(_EXAMPLES_PER_CHUNK))
    return (
        conversations.select(
            "conv_id", "rendered", "endings", F.explode(starts).alias("first")
        )
        .withColumn("endings", F.slice("endings", F.col("first"), _EXAMPLES_PER_CHUNK))
        .withColumn("rendered", F.slice("rendered", 1, F.array_max("endings.n_turns")))
        .repartition("conv_id", "first")
    )


def _explode_examples(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    return (
        conversations.select("conv_id", "rendered", F.inline("endings"))
        .withColumn("text", F.array_join(F.slice("rendered", 1, F.col("n_turns")), ""))
        .withColumn("loss_end", F.length("text") - len(template.end))
        .withColumn("loss_start", F.col("loss_end") - F.col("target"))
        .select("conv_id", "n_turns", "is_whole", "text", "loss_start", "loss_end")
    )
