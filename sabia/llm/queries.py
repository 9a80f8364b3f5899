"""The corpus operators over a folder of tables, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sabia.llm import (decontaminate, exact_dedup, jaccard_join, language, manifest, mixing,
                       personal_data, phrases, ppm, quality, repeats, toxicity, url_filter)
from sabia.sources.tables import read_table


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity.toxic_documents(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document."""
    return language.document_languages(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document for a high-quality corpus, and whether it is drawn."""
    return quality.resample_by_quality(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "labels"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its address."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.addresses_of_trades(pages))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a byte model and under word counts."""
    return ppm.text_scores(read_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return jaccard_join.similar_texts(read_table(spark, tables_dir, "documents"), 4, 85)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are the same but for white space."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and when each document is read in a run that weighs the sources, in that order."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")) \
        .drop("positions")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    return repeats.without_repeats(read_table(spark, tables_dir, "documents")).drop("kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return decontaminate.contained_items(read_table(spark, tables_dir, "documents"),
                                         read_table(spark, tables_dir, "benchmark"))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and network addresses, card and phone numbers in every document."""
    return personal_data.personal_data_digest(
        personal_data.find_personal_data(read_table(spark, tables_dir, "documents")))


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document's content in the manifest, and whether it notices changed texts."""
    return manifest.check_manifest(read_table(spark, tables_dir, "documents"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
