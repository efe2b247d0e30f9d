"""Write pages to WARC archives, make whole-file gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
`normalize_archives` decompresses it once, rewrites each record as a separate gzip member and writes a sidecar index,
giving any task random access to any record.

Tasks write to unique file names or rename completed temporary files, so failed or duplicate task attempts are safe.
Folders must be on a mounted filesystem or one that PyArrow supports.
"""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from pathlib import PurePosixPath
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    regexp_extract,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_hexdigest

from tallyhouse.llm.arrays import split_batches_by_size
from tallyhouse.llm.storage import resolve_filesystem, save_result, workspace
from tallyhouse.llm.warc_records import (
    READ_BYTES,
    CorruptArchiveError,
    build_page_record,
    parse_record,
    stream_records,
)
from tallyhouse.operators.sizing import get_shuffle_partitions
from tallyhouse.sources.folders import Folder

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"

# Requested records that start in the same archive byte range of this size are read by one task.
READ_RANGE_BYTES = 2**22

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_WRITE_RESULT_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
_NORMALIZE_RESULT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(("record_id", "record_type", "url", "refers_to"), pa.string())
    | {
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to whole-file gzip archives in a new `folder`.

    Returns each archive's `path` and number of `records`; any unlisted files were left by failed task attempts.
    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a
    response record, and the others as revisit records that refer to it.

    Null HTML becomes an empty payload, and HTML is never truncated. A null or empty URL becomes `about:blank`. Duplicate
    rows produce duplicate records. A page with a null id is written as a response and excluded from deduplication.
    Extra columns are ignored, and empty input produces no archives.
    """
    output_dir = _create_folder(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            build_page_record(page, warc_date)
            for batch in split_batches_by_size(batches, "payload")
            for page in batch.to_pylist()
        )
        for first in records:
            result = _write_stream(
                chain([first], records),
                f"{output_dir}/pages-{uuid4().hex}.warc.gz",
                archive_bytes,
            )
            yield pa.RecordBatch.from_pylist([result], _WRITE_RESULT_SCHEMA)

    payload = coalesce("html", lit("")).cast("binary")
    metadata_cols = length(payload).alias("size"), unhex(sha1(payload)).alias("sha1")
    hashed_pages = pages.select(
        "page_id", "url", *metadata_cols, payload.alias("payload")
    )
    with workspace(pages.sparkSession) as save:
        eligible = hashed_pages.where(
            col("page_id").isNotNull() & (col("size") >= min_revisit_bytes)
        )
        digests = save(eligible.select("sha1", "page_id", "url"), "digests")
        original = F.min(struct("page_id", "url")).alias("original")
        groups = digests.groupBy("sha1").agg(original, F.count("*").alias("n"))
        revisits = digests.join(save(groups.where("n > 1"), "originals"), "sha1").where(
            "page_id > original.page_id"
        )
        revisits = save(
            revisits.groupBy(_page_key()).agg(F.first("original").alias("original")),
            "revisits",
        )
        annotated_pages = (
            hashed_pages.select("*", _page_key())
            .join(revisits, "page", "left")
            .drop("page")
        )
        return save_result(
            annotated_pages.mapInArrow(
                write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
            ),
            "archives",
        )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_archives`."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def normalize_archives(
    archives: DataFrame, folder: str, compression_level: int = 3
) -> DataFrame:
    """Rewrite the archive at each `path` into a new `folder`, with one gzip member per record and a sidecar index.

    Sources may be single-member gzip, multi-member gzip or uncompressed; record bytes and order are preserved. Returns
    each archive's `source`, new `path`, `records` and `damage`. For a corrupt archive, complete records before the error
    are kept and `damage` holds the error message. Empty archives stay empty. Null and duplicate paths are skipped.
    """
    output_dir = _create_folder(archives.sparkSession, folder)

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [_normalize(source, output_dir, compression_level)],
                _NORMALIZE_RESULT_SCHEMA,
            )

    paths = archives.select("path").where("path IS NOT NULL").distinct()
    repartitioned = paths.repartition(max(paths.count(), 1))
    return save_result(
        repartitioned.mapInArrow(
            normalize_partition, from_arrow_schema(_NORMALIZE_RESULT_SCHEMA)
        ),
        "normalized",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `archive`, `offset`, `length`, id, type and URL of each record in a folder of normalized archives."""
    location = Folder(spark, folder).path
    index = spark.read.schema(INDEX_SCHEMA).json(
        location, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index.withColumn("archive", concat(lit(f"{location}/"), "archive"))


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read and decompress only the records referenced by the given `read_index` rows."""
    schema = (
        _RECORD_SCHEMA
        if with_payload
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for (archive, _), range_entries in groupby(
            entries, lambda entry: (entry["archive"], entry["stretch"])
        ):
            filesystem, path = resolve_filesystem(archive)
            with filesystem.open_input_file(path) as file:
                source = io.BufferedReader(file, READ_BYTES)
                yield pa.RecordBatch.from_pylist(
                    [_read_member(source, entry) for entry in range_entries], schema
                )

    entries = index.select(
        "archive",
        "offset",
        "length",
        floor(col("offset") / READ_RANGE_BYTES).alias("stretch"),
    )
    # Set the partition count explicitly: AQE would size tasks by the small index rows, not the records they reference.
    repartitioned = entries.repartition(
        get_shuffle_partitions(index), "archive", "stretch"
    )
    return repartitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _page_key() -> Column:
    return struct("page_id", "sha1").alias("page")


def _create_folder(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty.")
    filesystem, location = resolve_filesystem(folder.path)
    filesystem.create_dir(location)
    return folder.path


def _write_stream(records: Iterable[bytes], archive: str, target_bytes: int) -> dict:
    """Write records to a single gzip stream, stopping once their uncompressed size reaches `target_bytes`."""
    filesystem, path = resolve_filesystem(archive)
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    count = 0
    size = 0
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=READ_BYTES
    ) as sink:
        for record in records:
            sink.write(compressor.compress(record))
            count, size = count + 1, size + len(record)
            if size >= target_bytes:
                break
        sink.write(compressor.flush())
    return {"path": archive, "records": count}


def _normalize(source: str, output_dir: str, compression_level: int) -> dict:
    stem = (
        PurePosixPath(source)
        .name.removesuffix(".gz")
        .removesuffix(".warc")
        .lstrip("._")
    )
    name = f"{stem}-{xxh3_64_hexdigest(source.encode())}.warc.gz"
    (source_fs, source_path), (output_fs, folder) = resolve_filesystem(
        source
    ), resolve_filesystem(output_dir)
    temp_path = f"{folder}/_{uuid4().hex}"
    count = 0
    error_message = None
    with (
        source_fs.open_input_file(source_path) as source_file,
        output_fs.open_output_stream(temp_path, buffer_size=READ_BYTES) as archive,
        output_fs.open_output_stream(
            temp_path + INDEX_SUFFIX, buffer_size=READ_BYTES
        ) as index,
    ):
        try:
            for entry in _copy_as_members(
                io.BufferedReader(source_file, READ_BYTES), archive, compression_level
            ):
                index.write(json.dumps({"archive": name} | entry).encode() + b"\n")
                count += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    # Rename the index last so that it never references a missing archive.
    for suffix in ("", INDEX_SUFFIX):
        output_fs.move(temp_path + suffix, f"{folder}/{name}{suffix}")
    return {
        "source": source,
        "path": f"{output_dir}/{name}",
        "records": count,
        "damage": error_message,
    }


def _copy_as_members(
    source: io.BufferedReader, archive: pa.NativeFile, compression_level: int
) -> Iterator[dict]:
    """Write each record as one gzip member, and yield its index entry."""
    stream = (
        gzip.GzipFile(fileobj=source, mode="rb")
        if source.peek(2).startswith(_GZIP_MAGIC)
        else source
    )
    for fields, chunks in stream_records(stream):
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        member = b"".join([*map(compressor.compress, chunks), compressor.flush()])
        yield {
            "offset": archive.tell(),
            "length": archive.write(member),
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
        }


def _read_member(source: BinaryIO, entry: dict) -> dict:
    source.seek(entry["offset"])
    return parse_record(zlib.decompress(source.read(entry["length"]), _GZIP_WBITS))
