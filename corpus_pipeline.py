"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the data directory, which also contains the quality labels and the benchmark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.expressions import unique_column_name
from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.mixing import CorpusMix
from panelcast.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, fit_quality
from panelcast.llm.secret_scan import SecretScanner
from panelcast.llm.simhash import drop_near_duplicates
from panelcast.queries.tables import table, table_path
from panelcast.sources import filesystem
from panelcast.sources.files import files_digest
from panelcast.sources.scratch import short_lived_tables, temporary_folder

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null or blank text is scored as the mean label."""
    score_col = unique_column_name(docs, "_score")
    scored = fit_quality(spark, docs, sf_dir).score(docs, name=score_col)
    return scored.filter(F.col(score_col) >= MIN_QUALITY).drop(score_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item. Null and blank texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows, updating ``n_chars`` if the length changes."""
    old_length_col = unique_column_name(docs, "_length")
    length = F.length("text").cast("long")
    masked = SecretScanner.fit(docs).redact(docs.withColumn(old_length_col, length))
    n_chars = F.when(length != F.col(old_length_col), length).otherwise(
        F.col("n_chars")
    )
    return masked.withColumn("n_chars", n_chars).drop(old_length_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy`` indexes repeated rows."""
    return CorpusMix.plan(docs, SOURCE_WEIGHTS).apply(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    When a stage finishes, its temporary tables and the previous stage's output are deleted, so
    shared storage holds at most two outputs. The final one is kept until the application exits.
    """
    docs = table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = temporary_folder(spark)
        with short_lived_tables():
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir.path}/{name}")
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(f"{stage_dir.path}/{name}")
        previous_dir = stage_dir
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage under ``work_dir`` so reruns skip completed stages.

    ``<stage>.json`` records a completed stage's output directory and input version. All stages
    rerun if any input file changes. Each attempt writes a new directory; none are cleaned up.
    """
    docs = table(spark, sf_dir, "documents")
    version = files_digest(spark, *(table_path(sf_dir, name) for name in INPUT_TABLES))
    for name, stage in STAGES:
        marker_path = f"{work_dir}/{name}.json"
        checkpoint = filesystem.read_marker(spark, marker_path)
        if checkpoint is None or checkpoint["input"] != version:
            checkpoint = {"input": version, "folder": f"{name}-{uuid.uuid4().hex}"}
            with short_lived_tables():
                stage(spark, docs, sf_dir).write.parquet(
                    f"{work_dir}/{checkpoint['folder']}"
                )
            filesystem.write_json(spark, marker_path, checkpoint)
        version = checkpoint["folder"]
        docs = spark.read.parquet(f"{work_dir}/{version}")
    return docs
