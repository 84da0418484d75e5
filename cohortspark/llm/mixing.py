"""Mixing sources to target weights by weighted fair queueing. SQL functions only.

Each source is a queue of its documents, shuffled anew for every epoch. A document's virtual finish
time is its source's tokens up to its end, divided by the source's weight. Sorting all documents by
that time interleaves the sources so that every prefix keeps their proportions, and the mix is the
prefix that fills the budget. A source that runs out stops, and the others go on by their weights.

As in a network, a long document queues as several packets, so that it cannot hold its source back.
All running totals are taken over range slices, so no source has to fit in one task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.values import finite
from cohortspark.operators.crowding import salted_join
from cohortspark.operators.measures import total
from cohortspark.operators.ordered import with_running_aggregates
from cohortspark.sources.scratch import materialise

PACKET_TOKENS = 1024


@dataclass(frozen=True)
class SourceMix:
    """``targets`` has per ``source`` its ``weight``, ``source_size`` and ``target`` in tokens.

    ``schedule`` is the mix in training order. At each ``offset`` it takes so many ``tokens`` of a
    ``doc_id`` from its ``first_token`` on; it also has the document's ``source`` and ``size``,
    the ``epoch`` and the virtual ``finish`` time.

    ``documents`` has per input row ``doc_id``, ``source``, ``size``, ``source_size``, ``target``
    and the tokens ``taken`` over all epochs.
    """

    targets: DataFrame
    schedule: DataFrame
    documents: DataFrame

    def texts(self, docs: DataFrame) -> DataFrame:
        """For a mix of ``word_counts``: each ``offset`` with ``doc_id``, ``epoch`` and ``text``.

        A piece has its words with the white space that follows each. However long a text is, it is
        shuffled and split once. Of rows with the same id, source and size, the lowest text serves.
        """
        piece = F.struct("offset", "epoch", "first_token", "tokens")
        wanted = self.schedule.groupBy("doc_id", _null_safe_source_key(), "size")
        wanted = wanted.agg(F.collect_list(piece).alias("pieces"))
        rows = docs.groupBy("doc_id", _null_safe_source_key(), _word_count()).agg(
            F.min("text").alias("text")
        )
        words = F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0).alias("words")

        def cut(piece: Column) -> Column:
            own = F.slice(
                "words", (piece.first_token + 1).cast("int"), piece.tokens.cast("int")
            )
            return piece.withField("text", F.array_join(own, ""))

        split = rows.join(wanted, ["doc_id", "queue", "size"]).select(
            "doc_id", "pieces", words
        )
        # Exploding keeps Catalyst from splitting the text again for each of its pieces.
        once = split.withColumn("words", F.explode(F.array("words")))
        pieces = once.select("doc_id", F.inline(F.transform("pieces", cut)))
        return pieces.select("offset", "doc_id", "epoch", "text")


def count_document_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and, as ``size``, the words of the whole text, however long."""
    return docs.select("doc_id", "source", _word_count())


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Each ``source`` with a ``weight`` from a repeating pattern, by code point and null last."""
    sources = docs.select(_null_safe_source_key(), "source").distinct()
    numbered = with_running_aggregates(
        sources, "queue", up_to={"number": total(F.lit(1))}
    )
    turn = ((F.col("number") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, pattern)))[turn].alias("weight")
    )


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 1,
    *,
    packet_tokens: int = PACKET_TOKENS,
    seed: int = 0,
) -> SourceMix:
    """Mix rows of ``doc_id``, ``source`` and ``size``; other columns are ignored.

    ``weights`` has ``source`` and ``weight``, and several rows of a source add up. Null is a source
    like any other, and one without a positive weight is left out. The mix has exactly ``budget``
    tokens, by default as many as the corpus, unless ``max_epochs`` of all sources are fewer. No
    source falls short of its target by more than a packet.

    Null and negative sizes count as 0, and nothing is taken of them. Rows that share an id queue
    one by one, and rows without one take no part. Equal finish times go by source. The result
    depends on the rows and the ``seed`` alone, and an empty table gives empty ones.
    """
    if min(max_epochs, packet_tokens) < 1 or (budget or 0) < 0:
        raise ValueError(
            "Epochs and packets must be positive, and the budget not negative."
        )
    rows = materialise(
        sizes.filter(F.isnotnull("doc_id")).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long").alias("doc_id"),
            _null_safe_source_key(),
            F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        )
    )
    sources = materialise(_sources(rows, weights))
    if budget is None:
        budget = sources.select(F.sum("source_size")).first()[0] or 0
    sources = sources.withColumn(
        "target", _allocate_token_budget(sources, budget, max_epochs)
    )
    rows = materialise(
        salted_join(rows, sources.drop("count"), "queue", counts=sources)
    )

    packets = _split_into_packets(
        _expand_epochs_with_offsets(rows, max_epochs, seed), packet_tokens
    )
    schedule = materialise(_truncate_to_budget(packets, budget))
    taken = schedule.groupBy("row").agg(F.sum("tokens").alias("taken"))
    documents = rows.join(taken, "row", "left").withColumn(
        "taken", F.zeroifnull("taken")
    )
    return SourceMix(
        sources.select("queue.source", "weight", "source_size", "target"),
        schedule.select(
            "offset",
            "doc_id",
            "first_token",
            "tokens",
            "queue.source",
            "size",
            "epoch",
            "finish",
        ),
        documents.select(
            "doc_id", "queue.source", "size", "source_size", "target", "taken"
        ),
    )


def _word_count() -> Column:
    return (
        F.zeroifnull(F.regexp_count("text", F.lit(r"\S+"))).cast("long").alias("size")
    )


def _null_safe_source_key() -> Column:
    """The source as a key that joins null to null, and sorts it last."""
    source = F.col("source").cast("string")
    return F.struct(source.isNull().alias("is_null"), source.alias("source")).alias(
        "queue"
    )


def _sources(rows: DataFrame, weights: DataFrame) -> DataFrame:
    found = rows.groupBy("queue").agg(
        F.count("*").alias("count"), F.sum("size").alias("source_size")
    )
    given = weights.groupBy(_null_safe_source_key()).agg(
        F.sum(finite("weight")).alias("weight")
    )
    return found.join(given, "queue", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0))
    )


def _allocate_token_budget(sources: DataFrame, budget: int, max_epochs: int) -> Column:
    """A source's share of the budget, once what the exhausted ones cannot give is shared out.

    Sources run out in order of their tokens per weight. If all before some source are exhausted,
    the rest reach the budget at a certain virtual time. The latest of these times is the true one.
    """
    supply = max_epochs * F.col("source_size")
    weight = F.col("weight")
    in_order = with_running_aggregates(
        sources.filter(weight > 0).withColumn(
            "order", F.struct(supply / weight, "queue")
        ),
        "order",
        up_to={"supplied": total(supply)},
        onwards={"active_weight": total(weight)},
    )
    time = (budget - F.col("supplied") + supply) / F.col("active_weight")
    end = in_order.select(F.max(time)).first()[0] or 0.0
    return F.least(supply.cast("double"), weight * end)


def _expand_epochs_with_offsets(
    rows: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Every document once per ``epoch``, with the tokens of its source that are ``ahead`` of it."""
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    draw = F.xxhash64("doc_id", "epoch", F.lit(seed))
    passes = rows.filter("size > 0 AND weight > 0").drop("source_size", "target")
    passes = passes.withColumn("epoch", epochs)
    passes = passes.withColumn(
        "order", F.struct("epoch", draw, "doc_id", "size", "row")
    )
    queued = with_running_aggregates(
        passes, "order", by=["queue"], up_to={"through": total("size")}
    )
    return queued.withColumn("ahead", F.col("through") - F.col("size"))


def _split_into_packets(queued: DataFrame, packet_tokens: int) -> DataFrame:
    firsts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(packet_tokens).cast("long"))
    tokens = F.least(F.col("size") - F.col("first_token"), F.lit(packet_tokens))
    finish = (F.col("ahead") + F.col("first_token") + tokens) / F.col("weight")
    packets = queued.withColumn("first_token", F.explode(firsts))
    packets = packets.withColumns({"tokens": tokens, "finish": finish})
    document = "row", "doc_id", "queue", "size"
    return packets.select(*document, "epoch", "first_token", "tokens", "finish")


def _truncate_to_budget(packets: DataFrame, budget: int) -> DataFrame:
    """The packets that start within the budget when all are sorted; the last is cut to fit."""
    ordered = packets.withColumn("order", F.struct("finish", "queue"))
    sent = with_running_aggregates(ordered, "order", up_to={"through": total("tokens")})
    sent = sent.select(
        (F.col("through") - F.col("tokens")).alias("offset"), *packets.columns
    )
    left = budget - F.col("offset")
    return sent.filter(left > 0).withColumn("tokens", F.least("tokens", left))
