"""Queries that run each operator on a full corpus table with production settings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import tables
from dockcast.llm.decontamination import find_leaks
from dockcast.llm.extraction.labeller import extract_main_text, train_labeller
from dockcast.llm.language import identify_language, fit_language_profiles
from dockcast.llm.mixing import plan_mix
from dockcast.llm.pseudonyms import pseudonymise
from dockcast.llm.quality import QualityRules, fit_bands, evaluate_quality
from dockcast.llm.repeats.suffix_arrays import remove_repeated_bytes
from dockcast.llm.repeats.suffix_trees import remove_repeated_words
from dockcast.llm.simhash import find_near_duplicate_groups
from dockcast.llm.urls import ALLOW, BLOCK, apply_url_rules, build_keyword_block_rules

SECRET_CONFIG_KEY = "spark.dockcast.pseudonym.secret"

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def get_pseudonym_secret(spark: SparkSession) -> bytes:
    """Read the secret from the Spark config. The public fallback key is for trial runs only."""
    if secret := spark.conf.get(SECRET_CONFIG_KEY, None):
        return secret.encode()
    logging.getLogger(__name__).warning(
        "%s is not set: anyone can undo pseudonyms", SECRET_CONFIG_KEY
    )
    return b"public key for trial runs"


def fit_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityRules:
    """Return the default rules, with bands fitted to the high-quality ``docs`` if labels exist."""
    labels = tables.labels(spark, data_dir)
    return (
        QualityRules()
        if labels is None
        else fit_bands(docs, labels.filter(F.col("quality") == 1))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    return find_near_duplicate_groups(tables.documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix 1.5 times the size of the corpus."""
    return plan_mix(tables.documents(spark, data_dir))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text with the kind and position of each PII match."""
    docs = tables.documents(spark, data_dir)
    secret = get_pseudonym_secret(spark)
    return pseudonymise(docs, secret, findings_column="findings").select(
        "doc_id",
        "text",
        F.size("findings").cast("long").alias("n_replaced"),
        "findings",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 100+ bytes; return per-document counts and a hash of the remainder."""
    return remove_repeated_bytes(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from its matching URL rule, falling back to the host blocklist."""
    pages = tables.read_pages(spark, data_dir)
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    with_host_verdicts = apply_url_rules(
        pages,
        build_keyword_block_rules(pages),
        rule_column="listed_host",
        verdict_column="host_verdict",
    )
    verdict = F.when(F.col("rule").isNull(), F.col("host_verdict")).otherwise(
        F.col("verdict")
    )
    return apply_url_rules(with_host_verdicts, rules).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "listed_host"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail result and rejection reason."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return evaluate_quality(docs, fit_quality_rules(spark, docs, data_dir)).drop("text")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    pages = tables.read_pages(spark, data_dir)
    return extract_main_text(pages, train_labeller(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum similarity and matched benchmark items."""
    docs = tables.documents(spark, data_dir)
    benchmark = tables.read_benchmark(spark, data_dir)
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("leaks.similarity")).alias("similarity"),
        "leaks",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted with 25% of documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = tables.documents(spark, data_dir).withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    profiles = fit_language_profiles(docs.filter(~F.col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 20+ words; return per-document counts and a hash of the remainder."""
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalised_text, F.lit("")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_words(tables.documents(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
