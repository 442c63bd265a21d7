"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bm25 import Bm25Index
from panelcast.llm.decontamination import with_benchmark_overlaps
from panelcast.llm.kneser_ney import KneserNey
from panelcast.llm.mixing import SOURCE, CorpusMix
from panelcast.llm.quality import NeighbourClassifier
from panelcast.llm.simhash import near_duplicate_groups
from panelcast.llm.tasks import DOC_ID
from panelcast.llm.token_counts import TokenCounter
from panelcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    AssociationRules,
    apply_curated_rules,
    classify_urls,
)
from panelcast.llm.warc import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_HEADER,
    read_warc,
    write_warc,
)
from panelcast.queries.tables import table
from panelcast.sources.scratch import temporary_folder

CURATED_URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def held_out(n_buckets: int) -> Column:
    """Return whether a document is in the deterministic ``1 / n_buckets`` holdout split."""
    return F.crc32(F.col(DOC_ID).cast("string")) % n_buckets == 0


def fit_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> NeighbourClassifier:
    """Fit the quality classifier on an 80% training split of the labels table."""
    return NeighbourClassifier.fit(
        docs, table(spark, data_dir, "labels").filter(~held_out(5))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked, using curated rule matches as labels to mine rules."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = AssociationRules.mine(apply_curated_rules(pages, CURATED_URL_RULES))
    return classify_urls(pages, CURATED_URL_RULES, mined_rules).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    docs = table(spark, data_dir, "documents")
    scored = fit_quality(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(DOC_ID, held_out(5).alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model fitted on a 90% training split."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out(10))
    model = KneserNey.fit(docs.filter("NOT held_out"))
    scored = model.score(docs).withColumn(
        "train_tokens", F.lit(model.n_tokens).cast("long")
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored.select(
        DOC_ID, "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 5, 2, 1."""
    report = CorpusMix.plan(
        table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).report()
    return report.select(
        DOC_ID, "size", "source_size", "target", "taken", SOURCE, "copies"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, querying with the full text of every 100th document id."""
    docs = table(spark, data_dir, "documents")
    return Bm25Index.build(docs).search(
        docs.filter(F.col(DOC_ID) % 100 == 0), query_id=DOC_ID
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = table(spark, data_dir, "documents")
    counts = TokenCounter.fit(docs, TOKENIZER_FILE).count(docs)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select(DOC_ID, "n_bytes", "n_tokens", over_limit)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads and return the record metadata."""
    warc_dir = temporary_folder(spark).path
    write_warc(table(spark, data_dir, "pages"), warc_dir)

    def get_header(name: str) -> Column:
        return F.col("headers")[name.lower()]

    return read_warc(spark, warc_dir).select(
        get_header(PAGE_ID_HEADER).cast("long").alias("page_id"),
        F.col("http_headers")["content-length"].cast("long").alias("payload_bytes"),
        F.substring_index(get_header("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        get_header(REFERS_TO_PAGE_HEADER).cast("long").alias("refers_to"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlap word count and benchmark item ids."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_overlaps(docs, benchmark).selectExpr(
        DOC_ID,
        "size(`overlaps`) > 0 AS contaminated",
        "aggregate(`overlaps`, 0L, (n, span) -> n + span.end - span.start) AS overlap_words",
        "sort_array(array_distinct(flatten(`overlaps`.item_ids))) AS item_ids",
    )
