"""Standard-library reference parsers for delivered files, used to verify the Spark readers."""

from __future__ import annotations

import csv
import io
import json

from tallyhouse.schemas import ORDERS, Entity


def parse_csv_rows(content: str) -> list[list[str]]:
    return [
        row
        for row in csv.reader(
            io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        )
        if row
    ]


def parse_records(entity: Entity, content: str) -> list[tuple]:
    """Return each record's six raw field values, followed by a flag indicating whether it is malformed."""
    if entity == ORDERS:
        records = [
            _parse_json_object(line)
            for line in content.removeprefix("\N{BYTE ORDER MARK}").split("\n")
            if line.strip()
        ]
    else:
        header, *rows = parse_csv_rows(content) or [[]]
        records = [
            (
                dict(zip(header, row + [""] * len(header)))
                if len(row) <= len(header)
                else None
            )
            for row in rows
        ]
    return [
        (*map((record or {}).get, entity.columns), record is None) for record in records
    ]


def _parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line, parse_int=str, parse_float=str, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None
