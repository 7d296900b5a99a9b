"""Jobs that each apply one operator to a whole corpus and return per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from defect_curves.llm import bpe, packing, pii, secret_scan, spans, warc
from defect_curves.llm.corpus import read_table, read_text_table
from defect_curves.llm.fingerprints import fingerprint
from defect_curves.llm.licenses import scan_licenses
from defect_curves.llm.near_duplicates import duplicate_classes
from defect_curves.llm.quality_classifier import (
    RuleModel,
    fit_quality_model,
    score_quality,
)
from defect_curves.llm.quality_rules import judge_quality
from defect_curves.sources.workspace import create_temp_dir

NUM_FOLDS = 5
CHUNK_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return bpe.round_trip(read_text_table(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether to keep it."""
    return duplicate_classes(read_text_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the rule-based quality filter."""
    verdicts = judge_quality(
        read_text_table(spark, data_dir).select("doc_id", "text"), keep_text=False
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "posterior")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base matches and likely live credentials, with `source` as owner."""

    def count_by_verdict(verdict: str) -> Column:
        matching = F.filter("findings", lambda finding: finding["verdict"] == verdict)
        return size(matching).cast("long").alias(f"n_{verdict}")

    reported = F.filter(
        "findings", lambda finding: finding["base"] | (finding["verdict"] == "live")
    )
    return secret_scan.scan_secrets(read_text_table(spark, data_dir)).select(
        "doc_id",
        *spans.summary(reported, secret_scan.BASE_KINDS),
        count_by_verdict("live"),
        count_by_verdict("example"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = score_quality(
        read_text_table(spark, data_dir), fit_corpus_quality_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> RuleModel:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, if any, and all licenses detected in it."""
    return scan_licenses(read_text_table(spark, data_dir)).select(
        "doc_id",
        "license",
        "category",
        "dice",
        array_join("licenses", ",").alias("licenses"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed training sequences and its token ID checksum."""
    chunks = packing.split_into_chunks(
        bpe.encode(read_text_table(spark, data_dir), vocabulary)
    )
    checksummed_chunks = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_chunks_to_sequences(checksummed_chunks).select(CHUNK_COLUMNS)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages and read the records back. Defaults to a session-scoped temp directory."""
    output_dir = archive_dir or create_temp_dir(spark)
    warc.write_archive(read_text_table(spark, data_dir, "pages"), output_dir)
    return warc.read_archive(spark, output_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's email and IP addresses, card and phone numbers, and other PII."""
    docs_with_spans = pii.find_personal_data(read_text_table(spark, data_dir))
    return docs_with_spans.select(
        "doc_id", *spans.summary(col("spans"), pii.BASE_KINDS)
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, for comparing documents without access to their text."""
    return read_text_table(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


JOBS = (
    token_round_trip,
    near_duplicate_classes,
    quality_verdicts,
    secret_findings,
    quality_scores,
    license_findings,
    packed_pieces,
    archived_pages,
    personal_data_findings,
    document_fingerprints,
)
