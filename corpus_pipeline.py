"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. Its output is
checkpointed to Parquet and read back by the next stage, so neither a lost executor nor a restart
recomputes an earlier stage.

All stages except the last preserve their input columns, regardless of column names. Every stage
accepts an empty DataFrame.
"""

import argparse
import logging
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct

from defect_curves.llm import bpe, packing
from defect_curves.llm.corpus import (
    prepare_for_text_processing,
    read_table,
    get_tables_version,
)
from defect_curves.llm.near_duplicates import drop_near_duplicates
from defect_curves.llm.pii import redact_personal_data
from defect_curves.llm.quality_classifier import score_quality
from defect_curves.llm.quality_rules import judge_quality
from defect_curves.llm.queries import CHUNK_COLUMNS, fit_corpus_quality_model
from defect_curves.session import session_builder
from defect_curves.sources.results import save_result
from defect_curves.sources.versions import new_version, iter_versions_newest_first
from defect_curves.sources.workspace import table_scope, create_temp_dir

log = logging.getLogger("defect_curves.corpus_pipeline")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules.

    Null and empty texts are dropped. Duplicate rows get the same result.
    """
    return (
        judge_quality(_nest_source_row(docs), keep_text=False)
        .filter("kept")
        .select("document.*")
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that the quality classifier accepts.

    Null texts are scored as empty, and duplicate rows get the same score. The model is trained on
    the corpus's labelled documents, since few negative examples remain after the rule filter.
    """
    scored_df = score_quality(
        _nest_source_row(docs), fit_corpus_quality_model(spark, sf_dir)
    )
    return scored_df.filter("predicted = 1").select("document.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest `doc_id` per duplicate cluster.

    This covers exact duplicates, near duplicates and repeated rows. Null and empty texts count as
    duplicates of each other. Rows with a null id are kept.
    """
    return drop_near_duplicates(prepare_for_text_processing(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`, which is null for null texts."""
    return redact_personal_data(prepare_for_text_processing(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token `ids` and positions in the packed sequences.

    A null or empty text yields one chunk containing only the end token. Duplicate rows are each
    packed.
    """
    chunks_df = packing.assign_chunks_to_sequences(
        packing.split_into_chunks(bpe.encode(prepare_for_text_processing(docs)))
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids")).select(*CHUNK_COLUMNS, "ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_dedup", keep_one_of_each_class),
    ("pii", redact),
    ("packing", pack),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all stages on the corpus's `documents` table and return the packed chunks.

    Each stage is checkpointed in `work_dir`, so a later run on the same input files resumes after
    the last completed stage. If the documents or labels have changed, all stages are rerun. By
    default, checkpoints go to a temporary directory under the session's shared directory.
    """
    if work_dir is None:
        work_dir = create_temp_dir(spark)
    else:
        work_dir = posixpath.join(
            work_dir, get_tables_version(spark, sf_dir, "documents", "labels")
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = posixpath.join(work_dir, name)
        if not any(iter_versions_newest_first(spark, stage_dir)):
            with table_scope(spark), new_version(spark, stage_dir, 0) as version_dir:
                stage(spark, docs, sf_dir).write.parquet(version_dir)
            log.info("Finished the stage %s in %s.", name, version_dir)
        docs = spark.read.parquet(
            next(iter_versions_newest_first(spark, stage_dir)).folder
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages and save the padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder of the stages and the sequences"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("defect_curves").setLevel(logging.INFO)

    spark = session_builder().getOrCreate()
    chunks_df = run_pipeline(spark, args.data, posixpath.join(args.output, "stages"))
    save_result(
        spark, args.output, "training", sequences=packing.assemble_sequences(chunks_df)
    )


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so output columns can't overwrite its fields."""
    return prepare_for_text_processing(docs).select(
        struct("*").alias("document"), "text"
    )


if __name__ == "__main__":
    main()
