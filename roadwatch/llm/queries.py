"""The corpus operators applied to whole tables, one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import (
    byte_bpe,
    credentials,
    fingerprints,
    licenses,
    line_dedup,
    near_duplicates,
    personal_data,
    quality,
    source_mix,
    token_alignment,
    token_counts,
    url_rules,
    vector_codes,
)
from roadwatch.llm.spans import count_kind, span_text
from roadwatch.session import materialize, ship_package
from roadwatch.sources.tables import read_table

URL_RULES = [
    ("net", "/", url_rules.BLOCK),
    ("example.net", "/en/", url_rules.ALLOW),
    ("example.com", "/de/", url_rules.BLOCK),
    ("org", "/fr/", url_rules.ALLOW),
]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, data_dir, "documents")


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by host and path rules: page_id, host, path, rule, verdict."""
    ship_package(spark)
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), "page_id", "url", rules)


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike neighbours are."""
    found = fingerprints.fingerprint_with_next(_documents(spark, data_dir), "doc_id", "text")
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next", "first_edit")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and licence wording in every text, with word positions and labels."""
    found = _documents(spark, data_dir).select("doc_id", licenses.match_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")
    base = F.filter("matches", lambda m: m["label"].isin(*licenses.LICENSE_PHRASES))

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min(F.transform("base", lambda m: m["start"])).alias("first_word"),
        F.array_max(F.transform("base", lambda m: m["start"])).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, divergences from the language and the verdict of every document."""
    docs = _documents(spark, data_dir)
    references = quality.language_references(docs, "text", "lang")
    found = docs.select("doc_id", quality.measure(F.col("text"), F.col("lang"), references).alias("found"))
    return found.select("doc_id", *(f"found.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE of every text and back: token count and digests of ids and decoded bytes."""
    ids = _documents(spark, data_dir).select("doc_id", byte_bpe.encode(F.col("text"), spark).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), spark), 256).alias("decoded_sha256"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    found = personal_data.find_personal_data(_documents(spark, data_dir), "doc_id", "text")
    base = F.filter("spans", lambda s: s["kind"] != "labelled")
    return found.select(
        "doc_id", *(count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS if kind != "labelled"),
        F.sha2(span_text(base, "rank", "start").cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans"), "rank", "start").alias("spans"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text: counts by kind, digests, all spans, and how many look live or copied."""
    found = credentials.find_secrets(_documents(spark, data_dir), "doc_id", "text", "source")
    base = F.filter("secrets", lambda s: s["kind"] != "key")
    return found.select(
        "doc_id", *(count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in credentials.KINDS if kind != "key"),
        F.sha2(span_text(base, "start", "rank").cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("secrets"), "start", "rank").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("bigint").alias("n_copied"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    mix = source_mix.mix_sources(read_table(spark, data_dir, "documents"), "doc_id", "text", "source")
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("bigint").alias("taken"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat elsewhere: doc_id, text, removed_lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, "doc_id", "text")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id and class_id, the least doc_id of its group."""
    return near_duplicates.near_duplicate_groups(_documents(spark, data_dir), "doc_id", "text")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every text, and whether they exceed a context of 1024: doc_id, n_bytes, n_tokens, over_limit."""
    n_tokens = token_counts.count_tokens(F.col("text"), spark)
    counted = _documents(spark, data_dir).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of the embeddings and their errors, also summed by label: vec_id, code, error, label_error."""
    ship_package(spark)
    coded, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", ("label",))
    coded = materialize(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every text, and how common these pairs are in the corpus."""
    return token_alignment.align_documents(_documents(spark, data_dir), "doc_id", "text")
