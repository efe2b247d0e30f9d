import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from tallyhouse.llm.warc import (
    normalize_archives,
    extract_page_id,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows


def make_pages_df(rows):
    return with_conflicting_columns(
        make_df(rows, "page_id long, url string, html string").repartition(3)
    )


def digest(payload):
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(record_number, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_number}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def to_local_path(path):
    return Path(path.removeprefix("file:"))


def test_pages_round_trip_losslessly(spark, tmp_path, as_if_large):
    # Synthetic pages, including one that looks like a WARC record and one with line breaks in its URL.
    html_pages = [
        None,
        "",
        "<p>é🙂</p>",
        make_warc_record(1, b"inner").decode(),
        generate_text(1, 300_000),
        "\r\n\r\n",
        *["<p>hot</p>"] * 50,
    ]
    rows = [(i, f"https://site.example/{i}", html) for i, html in enumerate(html_pages)]
    rows += [
        (-7, None, "<p>hot</p>"),
        (None, "a b\r\nWARC-Type: x", "<p>hot</p>"),
        rows[2],
        rows[9],
    ]
    archives_df = write_archives(
        make_pages_df(rows), f"{tmp_path}/whole files", archive_bytes=4000
    )
    normalized_df = normalize_archives(archives_df, f"{tmp_path}/by record")
    assert (
        normalized_df.count() > 3
        and normalized_df.where("damage IS NOT NULL").isEmpty()
    )

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        record_fields = (
            ("revisit", original_id, None)
            if page_id is not None and page_id > original_id
            else ("response", None, payload)
        )
        expected.append((page_id, len(payload), digest(payload), *record_fields))
    records_df = read_records(read_index(spark, f"{tmp_path}/by record"))
    metadata_columns = "payload_bytes", "payload_digest", "record_type"
    assert_same_rows(
        records_df.select(
            extract_page_id("record_id"),
            *metadata_columns,
            extract_page_id("refers_to"),
            "payload",
        ),
        expected,
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, None, html) for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    normalize_archives(
        write_archives(make_pages_df(rows), f"{tmp_path}/in", min_revisit_bytes=3),
        f"{tmp_path}/out",
    )
    revisits_df = read_index(spark, f"{tmp_path}/out").where("record_type = 'revisit'")
    assert collect_rows(read_records(revisits_df).select("record_id", "refers_to")) == [
        ("<urn:page:3>", "<urn:page:2>")
    ]


def test_normalizing_external_archives_preserves_bytes_and_reports_corruption(
    spark, tmp_path
):
    records = [
        make_warc_record(i, generate_text(i, 3000 * i).encode()) for i in range(4)
    ]
    warc_bytes = b"".join(records)
    # The last three files are intentionally corrupted.
    files = {
        "whole.warc.gz": (gzip.compress(warc_bytes), 4),
        "halves.warc.gz": (
            gzip.compress(warc_bytes[:999]) + gzip.compress(warc_bytes[999:]),
            4,
        ),
        "plain.warc": (warc_bytes, 4),
        "empty.warc.gz": (b"", 0),
        "cut-stream.warc.gz": (gzip.compress(warc_bytes)[:-500], 3),
        "cut-record.warc": (warc_bytes[:-500], 3),
        "cut-by-junk.warc": (records[0] + b"junk\r\n" + records[1], 1),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    paths_df = make_df(
        [(None,), *[(str(tmp_path / name),) for name in files] * 2], "path string"
    )
    normalized_rows = normalize_archives(paths_df, f"{tmp_path}/out").collect()
    index = sorted(collect_rows(read_index(spark, f"{tmp_path}/out")))

    assert len(normalized_rows) == len(files) and len(
        list((tmp_path / "out").iterdir())
    ) == 2 * len(files)
    for source, path, record_count, error in normalized_rows:
        name, content = Path(source).name, to_local_path(path).read_bytes()
        assert record_count == files[name][1] and (
            error is not None
        ) == name.startswith("cut")
        entries = [entry[1:4] for entry in index if entry[0] == path]
        assert [
            zlib.decompress(content[offset : offset + size], 31)
            for offset, size, _ in entries
        ] == records[:record_count]
        assert [record_id for *_, record_id in entries] == [
            f"<urn:x:{i}>" for i in range(record_count)
        ]
        assert gzip.decompress(content) == b"".join(records[:record_count])


def test_empty_table(spark, tmp_path):
    assert normalize_archives(
        write_archives(make_pages_df([]), f"{tmp_path}/in"), f"{tmp_path}/out"
    ).isEmpty()
    assert read_records(read_index(spark, f"{tmp_path}/out")).isEmpty()


def test_rejects_non_empty_output_directory(tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df([]), str(tmp_path))
