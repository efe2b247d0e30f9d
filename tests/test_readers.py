"""Tests comparing the CSV and JSON Lines readers with Python's parsers. All malformed files are synthetic."""

from datetime import date

import pytest

from tallyhouse.queries import streams
from tallyhouse.schemas import ENTITIES
from tallyhouse.sources.tables import read_table
from tests.plain_readers import parse_records
from tests.support import (
    assert_same_rows,
    data_folder,
    collect_rows,
    run_duckdb,
    write_tables,
)

BOM = "\N{BYTE ORDER MARK}"

CSV_FILES = [
    "",
    BOM,
    "\n\r\n",
    "order_id,sku",
    f'{BOM}"sku",till,order_id\r\n\r\n" a,""b""\r\n\r\nc ",T1,0012\r\n"",,\r\nback\\slash\\,"\\",NA\r\n',
    '\norder_id,line_no,sku,quantity,unit_price,category\n1\n,\n \n""\n1,2,3,4,5,6,\n1,2,3,4,5,"6,7"\n#1,é,😀,nan,5,6',
    "Order_ID, sku\n1,2\n",
    "sku,category\n" + f'"{"x" * 100_000}",y\n' + 'a,"b"\n' * 50_000,
]

JSON_LINES = [
    '{"order_id": 9007199254740993, "total_amount": 1234567890.123456789012, "status": " \\u00e9\\n"}',
    '{"total_amount":125e-2,"order_id":"007","customer_id":12345678901234567.0,"currency":null}\r',
    '  {"extra": {"order_id": 5.5, "list": [1, {"a": "]"}]}, "Status": "x", "status": "a,\\"order_id\\": 1"} ',
    "{}",
    "",
    " \t",
    '{"order_id": 1',
    '{"order_id": 1} junk',
    '{"order_id": 1}{"order_id": 2}',
    '{"order_id": 1},{"order_id": 2}',
    '{"order_id": 1}]',
    '{"order_id": 1},',
    '{"order_id": 1,}',
    '[{"order_id": 1}]',
    "[]",
    "null",
    "12",
    '""',
    "{'order_id': 1}",
    '{"order_id": 007}',
    '{"total_amount": 1.}',
    '{"total_amount": NaN}',
    '{"extra": [NaN], "order_id": 1}',
    '{"status": "a\tb"}',
    '{"status": "a\t}',
]

ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}


@pytest.fixture(scope="module")
def files():
    """Return the sample landing files plus the edge-case files defined above."""
    contents = [("order_items", text) for text in CSV_FILES]
    contents += [("orders", BOM + "\n".join(JSON_LINES)), ("notes", "x")]
    edge_case_files = [
        (f"awkward/{n}", date(2025, 1, 1), *content)
        for n, content in enumerate(contents)
    ]
    return (
        collect_rows(run_duckdb(data_folder("sf0.01"), "FROM landing_files"))
        + edge_case_files
    )


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("landing"), landing_files=files)


def get_expected_records(files, entity):
    return [
        (path, *record)
        for path, _, name, text in files
        if name == entity.name
        for record in parse_records(entity, text)
    ]


def test_stream_landing_files_reports_record_counts_per_file(spark, files, folder):
    expected = []
    for path, delivery_date, name, text in files:
        if name in ENTITIES_BY_NAME:
            malformed = [
                record[-1] for record in parse_records(ENTITIES_BY_NAME[name], text)
            ]
            expected.append(
                (
                    path,
                    delivery_date,
                    name,
                    len(malformed),
                    sum(malformed),
                    0 if any(malformed) else len(malformed),
                )
            )
    assert_same_rows(streams.stream_landing_files(spark, folder), expected)
