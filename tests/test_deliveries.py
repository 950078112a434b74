"""Tests for jobs on files with sender-specific CRSs, date formats, properties and directories."""

import re
from datetime import date

import pytest
from groundshift.operators.slots import parse_slot_dates, restate_slot_dates
from tests.odd_rows import make_feature_collection, make_feature
from tests.support import box, create_dataframe, make_site_row, write_table


def _parse_date(text, date_format):
    field_patterns = {
        "%d": "(?P<day>[0-9]{1,2})",
        "%m": "(?P<month>[0-9]{1,2})",
        "%Y": "(?P<year>[0-9]{4})",
    }
    if text is None or any(date_format.count(field) != 1 for field in field_patterns):
        return None
    pattern = "".join(
        field_patterns.get(part, re.escape(part))
        for part in re.split("(%[dmY])", date_format)
    )
    try:
        parsed_date = date(
            **{
                name: int(n)
                for name, n in re.fullmatch(pattern, text).groupdict().items()
            }
        )
    except (AttributeError, ValueError):
        return None
    return parsed_date if 1678 <= parsed_date.year <= 2261 else None


def test_declared_date_formats_are_matched_literally(spark):
    formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%d%m%Y",
        r"(%m)\E%d*$%Y\\",
        "%d-%d-%Y",
        "%d-%m-%y",
        "",
        "iso",
    ]
    texts = [
        "2020-2-29",
        "2021-02-29",
        "1.2.2020",
        "1x2x2020",
        "01022020",
        r"(3)\E4*$1999\\",
    ]
    texts += ["1.2.1677", "1.2.2020\n", "1-1-2020", "", None]
    pairs = [(text, date_format) for text in texts for date_format in formats]
    rows = [
        make_site_row(n, [text], urban_type=date_format)
        for n, (text, date_format) in enumerate(pairs)
    ]
    normalized_df = restate_slot_dates(
        create_dataframe(spark, "train_sites", rows), "urban_type"
    )
    parsed_df = parse_slot_dates(
        normalized_df.withColumnRenamed("unparsed_count", "lost")
    )
    expected = [
        (_parse_date(*pair), int(pair[0] is not None and not _parse_date(*pair)))
        for pair in pairs
    ]
    assert parsed_df.orderBy("site_id").select("date0", "lost").collect() == expected
    assert sum(parsed_date is not None for parsed_date, _ in expected) == 4


def _make_square_collection(sizes):
    polygons = (
        {"type": "Polygon", "coordinates": [box(2, 48, 2 + s, 48 + s)]} for s in sizes
    )
    labels = ("Industrial" if size > 0.005 else "Residential" for size in sizes)
    return make_feature_collection(
        *(make_feature(p, change_type=label) for p, label in zip(polygons, labels))
    )
