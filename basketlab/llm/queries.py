"""Predefined corpus queries over the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm import policies
from basketlab.llm.corpus import read_table
from basketlab.llm.decontamination import find_leaks
from basketlab.llm.html_text import extract_text
from basketlab.llm.near_duplicates import find_near_duplicate_groups
from basketlab.llm.pseudonyms import pseudonymize
from basketlab.llm.quality_classifier import fit_quality_model
from basketlab.llm.quality_rules import apply_quality_rules
from basketlab.llm.secret_scan import GENERIC_RULES, find_secrets
from basketlab.llm.url_filter import USERINFO_AND_PORT_PATTERN, apply_url_rules

NUM_FOLDS = 5
QUALITY_THRESHOLD = 0.3


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "title", "text"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the PII count and spans."""
    documents = pseudonymize(
        read_table(spark, data_dir, "documents"), policies.get_pseudonym_key(spark)
    )
    return documents.select(
        "doc_id",
        "text",
        F.size("pii").cast("long").alias("n_pii"),
        _format_spans(F.col("pii")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using two-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and verdicts, using documents labelled as good as the trusted set."""
    documents = read_table(spark, data_dir, "documents")
    return apply_quality_rules(
        documents, policies.read_trusted_ids(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and top match."""
    documents = read_table(spark, data_dir, "documents")
    with_leaks = find_leaks(documents, policies.read_benchmark_items(spark, data_dir))
    top_leak = F.get("leaks", 0)
    metric_cols = ["bm25", "shared_words", "question_overlap", "answer_overlap"]
    return with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *[top_leak[name].alias(name) for name in ["item_id", *metric_cols]],
    ).fillna(0, metric_cols)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with one fold held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    scored = fit_quality_model(documents, labels.filter(~held_out)).score(documents)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of generic-rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(_format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mix uses from each document, with its source's target."""
    return policies.build_standard_mix(read_table(spark, data_dir, "documents")).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching rule, else by the domain blocklist."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = apply_url_rules(
        pages, policies.build_url_rules(spark), policies.build_blocked_domains(spark)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, policies.URL_RULES))}),
domains AS (
    SELECT site || '.' || parent AS host
    FROM unnest({list(policies.BLOCKED_SITES)}) AS sites(site),
         unnest({list(policies.PARENT_DOMAINS)}) AS parents(parent)
),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule,
       coalesce(r.verdict, CASE WHEN EXISTS (
           SELECT 1 FROM domains d
           WHERE ends_with('.' || regexp_replace(p.host, '{USERINFO_AND_PORT_PATTERN}', '', 'g'), '.' || d.host)
       ) THEN 'block' ELSE 'allow' END) AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    fields = ("kind", "start", "end")
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *[span[field] for field in fields])
    )
    return F.array_join(formatted, ",")
