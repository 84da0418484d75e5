"""Queries that run each operator with production settings on the tables in a folder.

Output text is reported as a digest, so results can be compared cheaply across runs or engines.
"""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import bpe
from cohortspark.llm.bpe_vocabulary import Vocabulary
from cohortspark.llm.chat import (
    ChatTemplate,
    build_short_and_long_examples,
    trainable_text,
)
from cohortspark.llm.corpus import assign_fold, read_table
from cohortspark.llm.decontamination import find_contamination
from cohortspark.llm.language_model import score_documents
from cohortspark.llm.lexical_search import Bm25, LexicalIndex
from cohortspark.llm.line_dedup import deduplicate_lines
from cohortspark.llm.manifest import Manifest, leaf_digest
from cohortspark.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    count_document_words,
)
from cohortspark.llm.simhash import group_near_duplicates
from cohortspark.llm.substring_dedup import remove_repeated_substrings
from cohortspark.llm.top_k import top_k
from cohortspark.llm.toxicity import fit_toxicity
from cohortspark.llm.warc import read_warc
from cohortspark.llm.warc_derivatives import build_derivatives
from cohortspark.sources.scratch import materialise

MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOXICITY_THRESHOLD = 0.5
VOCABULARY_FILE = "word_bpe_49k.json"


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and classify all documents, excluding one ``held_out`` fold of five from training."""
    held_out = assign_fold(5) == 0
    scored = fit_toxicity(docs, labels.filter(~held_out)).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.withColumns({"held_out": held_out, "predicted": predicted})


def load_production_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the training data vocabulary from ``folder``, defaulting to ``TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return classify_toxicity(docs, labels).select(
        "doc_id", "held_out", "score", "predicted"
    )


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then parse and hash the turns and trainable text of the examples."""
    short, long = build_short_and_long_examples(
        turns, template, "assistant", keep_unanswered=True
    )
    return _parse_chat_examples(short, template).union(
        _parse_chat_examples(long, template)
    )


def _parse_chat_examples(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    turn_texts = F.transform(
        template.parse(F.col("text")),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    turn_summary = F.struct(
        F.size(turn_texts).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
    )
    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), turn_summary).alias("whole"),
        F.struct("n_turns", trainable_text().alias("text")).alias("target"),
        F.length("text").alias("chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.array_join(F.sort_array(F.collect_list("target"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "whole.*",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that also appear in an earlier document."""
    return remove_repeated_substrings(
        read_table(spark, folder, "documents"), 50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th id, with vectors quantised to 1/256."""

    def quantise(component):
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(256 * value))

    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in at least 10 documents."""
    return deduplicate_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip every document through the BPE tokenizer."""
    return bpe.round_trip(
        read_table(spark, folder, "documents"), load_production_vocabulary()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates using SimHash of 4-word shingles and a Hamming distance of up to 4."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on six of seven folds."""
    corpus = score_documents(
        read_table(spark, folder, "documents"), assign_fold(7) != 2
    )
    return corpus.scores.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.training.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archive_derivatives(
    spark: SparkSession, folder: str, streamed: bool = False
) -> DataFrame:
    """Extract metadata and plain text from every response in a folder of WARC files."""
    return build_derivatives(
        read_warc(spark, folder, streamed=streamed), keep=["file", "position"]
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's contamination by word 10-gram overlap with benchmark items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def best_matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return LexicalIndex.build(docs).search(
        benchmark, 20, Bm25(k1_tenths=12, b_percent=25)
    )


def manifest_audit(docs: DataFrame, received_text: Column) -> DataFrame:
    """Build a ternary Merkle tree manifest and verify each received document against it.

    ``received_text`` is an expression over ``docs`` that replaces ``text`` during verification.
    """
    fields = {name: F.col(name) for name in MANIFEST_FIELDS}
    received_digest = leaf_digest(list((fields | {"text": received_text}).values()))
    leaves = materialise(
        docs.select(
            "source",
            "doc_id",
            leaf_digest(list(fields.values())).alias("leaf"),
            F.when(~received_text.eqNullSafe(fields["text"]), received_digest).alias(
                "new_leaf"
            ),
        )
    )
    siblings = F.transform(
        "proof", lambda step: F.concat(step["before"], step["after"])
    )
    versions = Manifest.build(leaves, arity=3).versions(leaves)
    return versions.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"),
        (F.col("version_root") == F.col("root")).alias("verified"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix sources up to the corpus word count, with cyclic weights 1, 2, 3 and at most 3 epochs."""
    sizes = materialise(count_document_words(read_table(spark, folder, "documents")))
    mix = mix_sources(sizes, assign_cyclic_weights(sizes, (1, 2, 3)), max_epochs=3)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
