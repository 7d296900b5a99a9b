"""Read and write web archives stored as seekable Zstandard bundles of WARC records.

An archive is a directory with `bundles/*.warc.zst` and a Parquet `index` that maps each record to
its bundle, frame and offset within that frame. Tasks read and write bundles through PyArrow
filesystems. Each task attempt writes uniquely named files, and only files listed in the committed
index belong to the archive, so executor loss and task retries are safe.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from defect_curves.llm.frames import (
    hint_shuffle_hash,
    text_or_empty,
    with_group_aggregates,
)
from defect_curves.llm.seekable import FrameReader, FrameWriter
from defect_curves.llm.warc_records import RECORD_SCHEMA, format_record, parse_records
from defect_curves.operators.joins import salted_join
from defect_curves.sources.workspace import get_file_system, materialize

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 128 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new archive and return its index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: rows with the largest id
    become response records and the rest become revisit records that refer to them. Null ids rank
    lowest, null html is an empty payload, and a null url is written as `about:blank`. Duplicate
    rows produce duplicate records, and extra columns are ignored. Empty input produces an archive
    with no bundles. Frame and bundle sizes are measured before compression, and a record larger
    than `frame_bytes` gets its own frame.
    """
    spark = pages.sparkSession
    bundle_uri = _resolve_bundle_uri(spark, archive_dir)
    index_schema = _ddl_to_arrow_schema(INDEX_SCHEMA)
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(bundle_uri)
        records = (format_record(*row, warc_date) for row in _rows(batches))
        for first_record in records:
            filesystem.create_dir(path)
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            index_entries = []
            bytes_written = 0
            with filesystem.open_output_stream(
                posixpath.join(path, bundle_name), compression=None
            ) as sink:
                writer = FrameWriter(sink, frame_bytes, compression_level)
                for record_id, page_id, record in chain([first_record], records):
                    index_entries.append(
                        (
                            record_id,
                            page_id,
                            bundle_name,
                            *writer.add(record),
                            len(record),
                        )
                    )
                    if (bytes_written := bytes_written + len(record)) >= bundle_bytes:
                        break
                writer.finish()
            yield _to_record_batch(index_entries, index_schema)

    index_df = _mark_revisits(pages, min_revisit_bytes).mapInArrow(
        write_bundles, INDEX_SCHEMA
    )
    index_df.write.parquet(posixpath.join(archive_dir, "index"))
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archive index, which holds the location of each record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(posixpath.join(archive_dir, "index"))


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records in an archive, parsing each bundle one frame at a time."""
    bundle_uri = _resolve_bundle_uri(spark, archive_dir)
    schema = _ddl_to_arrow_schema(RECORD_SCHEMA)

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(bundle_uri)
        for (bundle_name,) in _rows(batches):
            with filesystem.open_input_file(
                posixpath.join(path, bundle_name)
            ) as source:
                for frame in FrameReader(source):
                    yield _to_record_batch(parse_records(frame), schema)

    # Each row is tiny but expensive to process, so AQE must not coalesce these partitions.
    bundles_df = (
        read_index(spark, archive_dir)
        .select("bundle")
        .distinct()
        .repartition(_get_shuffle_partitions(spark))
    )
    return bundles_df.mapInArrow(read_bundles, RECORD_SCHEMA)


def fetch_records(index_df: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records for the given index rows, reading only the frames that contain them."""
    spark = index_df.sparkSession
    bundle_uri = _resolve_bundle_uri(spark, archive_dir)
    schema = _ddl_to_arrow_schema(RECORD_SCHEMA)

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(bundle_uri)
        for bundle_name, bundle_rows in groupby(_rows(batches), itemgetter(0)):
            with filesystem.open_input_file(
                posixpath.join(path, bundle_name)
            ) as source:
                reader = FrameReader(source)
                for frame_idx, frame_rows in groupby(bundle_rows, itemgetter(1)):
                    frame = reader[frame_idx]
                    yield _to_record_batch(
                        (
                            next(parse_records(frame, offset))
                            for *_, offset in frame_rows
                        ),
                        schema,
                    )

    locations_df = index_df.select("bundle", "frame", "offset").repartition(
        _get_shuffle_partitions(spark), "bundle"
    )
    return locations_df.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_frames, RECORD_SCHEMA
    )


def find_records(
    keys_df: DataFrame, archive_dir: str, key_col: str = "record_id"
) -> DataFrame:
    """Look up the records whose `key_col` (`record_id` or `page_id`) appears in `keys_df`.

    Null and unknown keys match nothing, and duplicate keys are looked up once.
    """
    distinct_keys_df = hint_shuffle_hash(keys_df.select(key_col).distinct())
    index_df = read_index(keys_df.sparkSession, archive_dir)
    return fetch_records(
        index_df.join(distinct_keys_df, key_col, "left_semi"), archive_dir
    )


def restore_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return `page_id`, `url` and `html` for every record, resolving revisits to their responses.

    Only payloads referenced by a revisit are shuffled, and the join is salted to handle skew.
    """
    records = read_archive(spark, archive_dir)

    def build_join_key(page_id_col: str) -> Column:
        return concat_ws(":", page_id_col, "payload_digest").alias("original")

    revisits = records.where("record_type = 'revisit'")
    revisits = materialize(
        revisits.select("page_id", "url", "refers_to", build_join_key("refers_to"))
    )
    referenced_records = find_records(
        revisits.selectExpr("refers_to AS page_id"), archive_dir, "page_id"
    )
    payloads = referenced_records.select(
        build_join_key("page_id"), "payload"
    ).dropDuplicates(["original"])
    resolved = salted_join(revisits, payloads, "original")
    page_cols = ["page_id", "url", col("payload").cast("string").alias("html")]
    return (
        records.where("record_type = 'response'")
        .select(page_cols)
        .union(resolved.select(page_cols))
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Set `refers_to` on pages that duplicate the payload of a page with a larger id.

    Only hashes are aggregated. SHA-256 is used because different payloads can collide in SHA-1.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_df = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    marked_df = with_group_aggregates(
        hashed_df,
        "content",
        spread_by="page_id",
        values={"last": F.max("page_id"), "copies": count("*")},
        having=col("copies") > 1,
        how="left",
    )
    canonical_id = col("last")
    is_revisit = ~canonical_id.eqNullSafe(col("page_id")) & (
        length("payload") >= min_revisit_bytes
    )
    return marked_df.select(
        "page_id", "url", "payload", when(is_revisit, canonical_id).alias("refers_to")
    )


def _resolve_bundle_uri(spark: SparkSession, archive_dir: str) -> str:
    """Return the fully qualified bundle directory URI, so tasks use the same filesystem as Spark."""
    filesystem, path = get_file_system(spark, posixpath.join(archive_dir, "bundles"))
    uri = filesystem.makeQualified(path).toUri().toASCIIString()
    return "s3:" + uri.removeprefix("s3a:") if uri.startswith("s3a:") else uri


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
