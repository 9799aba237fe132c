"""Build a training mix from raw documents in five stages, persisting each stage's output.

Each stage takes the Spark session, the previous stage's documents and the input table directory,
which contains the labels and the benchmark. All stages except the last preserve the input columns.
See each stage's underlying operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import policies
from basketlab.llm.corpus import read_table
from basketlab.llm.decontamination import find_leaks
from basketlab.llm.near_duplicates import drop_near_duplicates
from basketlab.llm.pseudonyms import pseudonymize
from basketlab.llm.quality_rules import apply_quality_rules
from basketlab.plans.staging import new_work_folder, scratch_scope
from basketlab.session import build_session
from basketlab.sources.paths import StoragePath
from basketlab.sources.tables import store_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or unlike those labelled as good."""
    evaluated_df = apply_quality_rules(
        _pack_row_as_struct(docs), policies.read_trusted_ids(spark, sf_dir)
    )
    return evaluated_df.filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Rows with no words or a null ID never match and are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    annotated_df = find_leaks(
        _pack_row_as_struct(docs), policies.read_benchmark_items(spark, sf_dir)
    )
    return annotated_df.filter(F.size("leaks") == 0).select("row.*")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving every row and its text length."""
    pseudonymized_df = pseudonymize(
        _pack_row_as_struct(docs), policies.get_pseudonym_key(spark)
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    return pseudonymized_df.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split texts into excerpts that fill shards at the target source weights.

    Documents with no words are dropped.
    """
    return policies.build_standard_mix(docs).excerpts()


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing outputs to the shared directory."""
    return run_pipeline(spark, sf_dir, new_work_folder(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, output_folder: str) -> DataFrame:
    """Write each stage's output to ``<output_folder>/<stage>`` and return the final output.

    Rerunning with the same output folder resumes from the first incomplete stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    skip_stage = True
    for name, stage in STAGES:
        path = f"{output_folder}/{name}"
        skip_stage = skip_stage and StoragePath(spark, f"{path}/_SUCCESS").exists()
        if not skip_stage:
            with scratch_scope(spark):
                store_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def _pack_row_as_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full input row as a struct.

    Nesting the row avoids name collisions with the columns that an operator adds.
    """
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="where to store the stages' outputs"
    )
    arguments = parser.parse_args()
    run_pipeline(build_session("corpus pipeline"), arguments.tables, arguments.output)
