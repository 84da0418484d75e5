"""From raw documents to training tokens: five stages, each stored before the next reads it.

Each stage takes the Spark session, the previous stage's documents and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of their names. Rows with a null ``doc_id`` are dropped, null text is treated as empty,
and empty input produces empty output. Text is never truncated, so each document must fit in the
memory of a single task.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.llm import bpe
from cohortspark.llm.corpus import freeing_shuffles, read_table
from cohortspark.llm.decontamination import remove_contaminated
from cohortspark.llm.line_dedup import deduplicate_lines
from cohortspark.llm.queries import classify_toxicity, load_production_vocabulary
from cohortspark.llm.simhash import group_near_duplicates
from cohortspark.session import create_session
from cohortspark.sources.files import Folder
from cohortspark.sources.scratch import Scratch, new_scratch_path, scratch_scope
from cohortspark.sources.tables import Sources

INPUTS = ("documents", "labels", "benchmark")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5. Each row is scored on its own full text."""
    classified_df = classify_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return classified_df.filter("predicted = 0").select("original.*")


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents and update ``n_chars``. No rows are dropped.

    Each line is counted once per ``doc_id``. Long texts and lines are compared without truncation.
    """
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", text_length)
    output_row = F.when(F.size("dropped") > 0, updated_row).otherwise(F.col("original"))
    return deduplicate_lines(docs).select(output_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each SimHash group, breaking ties by text.

    Fingerprints cover the full text, and all documents with no words form a single group.
    """
    canonical_ids_df = (
        group_near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    )
    candidates_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids_df, "doc_id", "semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        candidates_df.withColumn("number", row_number)
        .filter("number = 1")
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or a shorter item in full.

    The full text is searched, and duplicate rows are evaluated independently.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with checksums of the IDs and the decoded text.

    Text is never truncated, and duplicate rows are encoded independently.
    """
    return bpe.round_trip(docs, load_production_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_frequent_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, work: str | None = None
) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    The result is written to the new directory ``output``, by default under
    ``spark.checkpoint.dir``. Each intermediate table is deleted once the next is written, unless a
    ``work`` directory is given to retain them. In that case, an interrupted run resumes after its
    last completed stage, provided that no input file has changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    output = output or new_scratch_path(spark, "table")
    previous_scratch = Scratch(spark)
    work_folder = work and _get_versioned_work_folder(spark, sf_dir, work)
    for name, stage in filter_stages:
        current_scratch = Scratch(spark)
        build = partial(stage, spark, docs, sf_dir)
        with previous_scratch, scratch_scope(spark), freeing_shuffles(spark):
            docs = (
                _load_or_build_table(spark, work_folder, name, build)
                if work_folder
                else current_scratch.materialise(build())
            )
        previous_scratch = current_scratch
    with previous_scratch:
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)


def _get_versioned_work_folder(spark: SparkSession, sf_dir: str, work: str) -> Folder:
    version = Sources.from_folder(spark, sf_dir).version(INPUTS)
    return Folder(spark, f"{work.rstrip('/')}/inputs-{version.replace(':', '_')}")


def _load_or_build_table(
    spark: SparkSession, kept: Folder, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load a stage's table from the work folder, building it first if it has no completion marker.

    The marker is created only after the write succeeds, so a partially written table is never read.
    """
    marker_file = f"{name}.finished"
    if marker_file not in kept.names(""):
        table_dir = kept.new_subfolder(name)
        build().write.parquet(kept.path(table_dir))
        kept.create_text(marker_file, table_dir)
    return spark.read.parquet(kept.path(kept.read_text(marker_file)))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the tokens")
    parser.add_argument(
        "--work", help="folder that keeps finished stages, to resume from"
    )
    options = parser.parse_args()
    run(create_session(), options.source, options.output, options.work)
