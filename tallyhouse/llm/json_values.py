"""Strict parsing, canonical serialization and schema validation for individual JSON values."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator
from decimal import Decimal
from typing import Any

MAX_DEPTH = 64

_TYPES = {
    "null": type(None),
    "boolean": bool,
    "string": str,
    "array": list,
    "object": dict,
}

# JSON Schema range and length keywords, mapped to (applicable type, measure function, comparison operator).
_BOUNDS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "exclusiveMinimum": ("number", operator.pos, operator.gt),
    "exclusiveMaximum": ("number", operator.pos, operator.lt),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "items",
    "required",
    "properties",
    "additionalProperties",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def parse(text: str) -> Any:
    """Parse a JSON string. Raise `ValueError` for duplicate keys or values with no canonical form."""

    def reject_duplicate_keys(pairs: list[tuple]) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("A key is repeated.")
        return members

    try:
        value = json.loads(text, object_pairs_hook=reject_duplicate_keys)
    except RecursionError:
        raise ValueError("The value is nested too deeply.") from None
    canonical(value).encode()
    return value


def canonical(value: Any, depth: int = MAX_DEPTH) -> str:
    """Serialize a value as canonical JSON (RFC 8785), except that integer literals keep their full precision."""
    if depth < 0:
        raise ValueError("The value is nested too deeply.")
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key], depth - 1)}" for key in keys
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(canonical(item, depth - 1) for item in value) + "]"
    return (
        _format_number(value)
        if isinstance(value, float)
        else json.dumps(value, ensure_ascii=False)
    )


def _format_number(value: float) -> str:
    if not math.isfinite(value):
        raise ValueError("JSON has no infinite or undefined numbers.")
    normalized = Decimal(repr(value + 0.0)).normalize()
    return format(normalized, "f" if -7 < normalized.adjusted() < 21 else "e")


def require_supported_schema(schema: dict | bool) -> None:
    """Raise `ValueError` if the schema has unsupported keywords, which `find_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _BOUNDS.keys()
        - _VALIDATION_KEYWORDS
        - _ANNOTATIONS
    ):
        raise ValueError(
            f"These schema keywords are not supported: {sorted(unsupported)}"
        )
    subschemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("anyOf", []),
    ]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        require_supported_schema(subschema)


def find_violations(value: Any, schema: dict | bool, path: str = "$") -> Iterator[str]:
    """Validate `value` against a JSON Schema, yielding the path and keyword of each violation."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}: not allowed",)
        return
    yield from (
        f"{path}: {keyword}"
        for keyword in sorted(schema)
        if not _satisfies_keyword(value, keyword, schema[keyword])
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", [])
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from find_violations(value[key], subschema, f"{path}.{key}")


def _satisfies_keyword(value: Any, keyword: str, constraint: Any) -> bool:
    if keyword in _BOUNDS:
        json_type, measure, compare = _BOUNDS[keyword]
        return not _is_json_type(value, json_type) or compare(
            measure(value), constraint
        )
    match keyword:
        case "type":
            return any(
                _is_json_type(value, json_type)
                for json_type in (
                    [constraint] if isinstance(constraint, str) else constraint
                )
            )
        case "enum":
            return canonical(value) in map(canonical, constraint)
        case "const":
            return canonical(value) == canonical(constraint)
        case "pattern":
            return not isinstance(value, str) or bool(re.search(constraint, value))
        case "anyOf":
            return any(
                not any(find_violations(value, subschema)) for subschema in constraint
            )
    return True


def _is_json_type(value: Any, json_type: str) -> bool:
    if json_type in ("number", "integer"):
        return type(value) in (int, float) and (
            json_type == "number" or value == int(value)
        )
    return type(value) is _TYPES[json_type]
