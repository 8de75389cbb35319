"""Jobs over a folder of Parquet tables: each reads whole tables and applies one operator to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import (
    centroid_clustering,
    decontamination,
    licences,
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_counts,
    url_filters,
    vector_codes,
)
from dealscope.sources.tables import table_path

#: Hosts (with all subdomains) and beginnings of paths whose pages are allowed or blocked.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents labelled as of good quality and not toxic."""
    return table(spark, tables_dir, "labels").where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines other documents share and keep instead, and a digest of what stays."""
    return line_dedup.line_dedup_report(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, a learned quality score and the label it predicts."""
    return quality_classifier.quality_scores(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the counts behind the quality rules and whether it is kept."""
    return quality_rules.quality_report(table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it stands in benchmark items."""
    return decontamination.contamination_report(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of near duplicates and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of documents that fill training sequences, with a checksum of their token ids."""
    return packing.packing_report(table(spark, tables_dir, "documents"), packing.default_tokenizer())


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes stand in passages that occur elsewhere, and a digest of the rest."""
    return repeated_passages.passage_report(table(spark, tables_dir, "documents"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the licence families its notices name."""
    return licences.licence_scan(table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, whether its URL is allowed or blocked, by a rule or by pages it redirects to."""
    pages = table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filters.url_verdicts(pages, rules, url_filters.page_links(pages))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding vector, its short code from learned codebooks and the error of that code."""
    return vector_codes.vector_codes(table(spark, tables_dir, "embeddings"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding vector, its cluster and its distance from the cluster's centroid."""
    return centroid_clustering.vector_clusters(table(spark, tables_dir, "embeddings"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its size in tokens and whether it exceeds the limit of a short context."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"), token_counts.default_tokenizer())
