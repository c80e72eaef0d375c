"""Queries that apply the corpus operators to full tables in a data directory.

The directory holds `NAME.parquet` for `documents`, `labels`, `benchmark`, `embeddings` and `pages`.
"""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm import (
    decontamination,
    embedding_dedup,
    language,
    packing,
    pii,
    pii_candidates,
    quality,
    secret_scan,
    url_rules,
    weighted_minhash,
)
from tallyworks.llm.pii_examples import generate_synthetic_examples
from tallyworks.llm.spans import format_spans
from tallyworks.llm.tokenizing import Vocabulary
from tallyworks.sources import files

# Reference queries for the tests, covering results that can be expressed in plain SQL.
SQL_FOLDER = Path(__file__).parent / "sql"

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", url_rules.ALLOW),
    ("example.com", "/en/", url_rules.BLOCK),
    ("www.example.com", "/en/", url_rules.ALLOW),
    ("net", "/es/", url_rules.BLOCK),
    ("net", "/fr/", url_rules.BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one third from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = language.fit_language_model(docs.filter(~held_out))
    prediction = language.predict_language("text", model)
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the pattern matches."""
    findings = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*secret_scan.PATTERN_KINDS)
    )
    return _build_span_report(findings, pattern_spans, secret_scan.PATTERN_KINDS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group at cosine similarity >= 0.95."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return with_checksum(packing.pack_documents(docs, Vocabulary.default())).drop("ids")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that readers can verify them."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of those marked `certain`."""

    def with_kind_rank(span: Column) -> Column:
        rank = F.array_position(F.lit(list(pii_candidates.KINDS)), span["kind"])
        return F.struct(rank.alias("rank"), span.alias("span"))

    detector = pii.fit_detector(generate_synthetic_examples(spark))
    findings = pii.find_pii(read_table(spark, data_dir, "documents"), detector)
    sorted_findings = findings.withColumn(
        "spans", F.sort_array(F.transform("spans", with_kind_rank))["span"]
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return _build_span_report(
        sorted_findings, certain_spans, ("email", "ip", "card", "phone")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one fifth from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    model = quality.fit_quality_model(docs, labels.filter(~held_out))
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        quality.predict_quality("text", model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by `URL_RULES`. Unmatched pages are allowed."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return url_rules.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class at 0.8 weighted similarity over word 5-grams."""
    return weighted_minhash.find_near_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC-32 of the id, reproducible in any tool. Null ids have no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return findings.withColumn("base", base_spans).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
