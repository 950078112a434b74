"""Reference GeoJSON parsing based on Python's standard JSON parser."""

import json
import re


def get_nested_value(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def number(value):
    return float(value) if type(value) in (int, float) else None


def text(value):
    return value if isinstance(value, str) else None


def _is_nested(value, depth):
    if depth == 0:
        return not isinstance(value, list)
    return isinstance(value, list) and all(
        _is_nested(item, depth - 1) for item in value
    )


def _contains_number(value):
    if isinstance(value, dict):
        return _contains_number([value.get("coordinates"), value.get("geometries")])
    return (
        any(map(_contains_number, value))
        if isinstance(value, list)
        else number(value) is not None
    )
