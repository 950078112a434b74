"""Edge-case rows appended to the sample tables. All values are synthetic test data."""

import json
from math import inf, nan

from groundshift.schema import DATE_COLUMNS
from tests.support import (
    NEW_YEAR,
    box,
    geom,
    make_observation_row,
    make_revision_row,
    make_site_row,
)

_DATES = ["01-01-2020", "11-01-2020", "21-01-2020", "31-01-2020", "10-02-2020"]
_SQUARE = box(-10.001, -5.001, -10.0, -5.0)


def _make_bands(slot, red, green, blue):
    return {
        f"img_red_mean_date{slot}": red,
        f"img_green_mean_date{slot}": green,
        f"img_blue_mean_date{slot}": blue,
    }


_SITES = [
    {"site_id": -1},
    make_site_row(
        -2,
        ["1-1-1678", "31-12-2261", "31-12-1677", "1-1-2262", "29-02-1900"],
        ["Greenland"],
    ),
    make_site_row(
        -3,
        ["07-03-2018\n", "٠٧-٠٣-٢٠١٨", "7-3-+018", "29-2-2000", "0-1-2020"],
        [None, "x"],
    ),
    make_site_row(
        -4,
        _DATES[:1] * 5,
        ["Land Cleared", "Prior Construction"] * 2,
        change_type="Road",
    ),
    make_site_row(
        -5, _DATES, ["Excavation", "Greenland"] * 2 + ["Excavation"], change_type="Road"
    ),
    make_site_row(
        -6,
        _DATES,
        [None, "", " ", "Unknown", "\x85Operational\N{EM SPACE}"],
        change_type="Road",
    ),
    make_site_row(
        -7, [None, None, _DATES[0]], ["Operational", None, None, "it's \\ odd"]
    ),
    make_site_row(
        -8,
        _DATES,
        **_make_bands(1, -1e-6, -1.0, -2.0),
        **_make_bands(5, inf, -inf, nan),
    ),
    make_site_row(-9, urban_type="\tN,A\N{NO-BREAK SPACE}", geography_type=",, ,"),
    make_site_row(
        -10,
        urban_type="N, A",
        geography_type=",".join(["Farms"] * 300),
        change_type="Road",
    ),
    make_site_row(-11, geom=geom(None, [], [None, []])),
    make_site_row(-12, geom=geom(None, [], [_SQUARE])),
    make_site_row(-13, geom=geom([_SQUARE, None])),
    make_site_row(-14, geom=geom([[], _SQUARE])),
    make_site_row(-15, geom=geom([[None]])),
    make_site_row(-16, geom=geom([_SQUARE[:1]])),
    make_site_row(-17, geom={"kind": None, "coordinates": None}),
    make_site_row(2**63 - 1, change_type="Mega Projects"),
]

_PROPERTIES = dict.fromkeys(
    [*DATE_COLUMNS, "urban_type", "geography_type", "change_type"]
)
_POLYGON = {"type": "Polygon", "coordinates": [_SQUARE]}


def make_feature(geometry=_POLYGON, **properties):
    return {
        "type": "Feature",
        "properties": _PROPERTIES | properties,
        "geometry": geometry,
    }


def make_feature_collection(*features, crs=None, **json_kwargs):
    crs_member = (
        {"crs": {"type": "name", "properties": {"name": crs}}}
        if crs is not None
        else {}
    )
    return json.dumps(
        {"type": "FeatureCollection", **crs_member, "features": features}, **json_kwargs
    )


def make_site_file(file_id, body, dataset="train"):
    metadata = {
        "file_id": file_id,
        "file_name": f"{file_id}.geojson",
        "dataset": dataset,
    }
    return {**metadata, "arrived_at": NEW_YEAR, "body": body}


_VALID_BODY = make_feature_collection(make_feature())
_EDGE_CASE_BODIES = [
    # Deliberately corrupted files.
    _VALID_BODY + " trailing",
    _VALID_BODY + _VALID_BODY,
    _VALID_BODY + ",1]",
    f"[{_VALID_BODY}]",
    _VALID_BODY.replace('"', "'"),
    _VALID_BODY.replace("null", "-NaN"),
    _VALID_BODY.replace("null", "1Infinity"),
    '{"features": {}}',
    '{"Features": []}',
    "NaN",
    # Parseable files.
    '\n {"features": []} \n',
    _VALID_BODY.replace('"date0": null', '"date0": "early", "date0": "01-01-2020"'),
    _VALID_BODY.replace("date0", "d\\u0061te0"),
    _VALID_BODY.replace("date0", "Date0"),
    make_feature_collection(
        None, 7, [], {"properties": None}, {"properties": [1]}, make_feature()
    ),
    make_feature_collection(
        make_feature(urban_type='NaN "Infinity" \\', img_red_mean_date1=nan, note=-inf)
    ),
    make_feature_collection(
        make_feature(img_red_mean_date1=inf),
        make_feature(img_red_mean_date1=nan),
        indent=2,
    ),
    make_feature_collection(
        make_feature(
            date0=5, date1=True, img_red_mean_date1="12", img_red_std_date1="NaN"
        )
    ),
    make_feature_collection(
        make_feature(img_red_mean_date1=10**30, img_red_std_date1=1e-7), sort_keys=True
    ),
    make_feature_collection(
        make_feature(
            **{"a.b `c`": 1, "geo_code": 2, "nested": {"x": [1]}, "flag": False}
        )
    ),
    make_feature_collection(
        make_feature({"type": "Point", "coordinates": [1, 2]}),
        make_feature({"type": "Point", "coordinates": []}),
        make_feature({"type": "Polygon", "coordinates": _SQUARE}),
        make_feature({"type": "Polygon", "coordinates": [[_SQUARE]]}),
        make_feature({"type": "MultiPolygon", "coordinates": [_SQUARE]}),
        make_feature({"type": "MultiPolygon", "coordinates": [[], [[], _SQUARE]]}),
        make_feature({"type": "Polygon", "coordinates": [[[1], ["2", 3], [nan, inf]]]}),
        make_feature({"type": "Polygon"}),
        make_feature({"type": 3, "coordinates": [_SQUARE]}),
        make_feature(
            {"type": "GeometryCollection", "geometries": [], "bbox": [0, 0, 1, 1]}
        ),
    ),
    *(
        make_feature_collection(make_feature(), crs=name)
        for name in (
            4326,
            "",
            "epsg:4326",
            "EPSG:4326\n",
            "EPSG:004326",
            "EPSG:1234567",
            "xCRS84",
        )
    ),
]


def _make_score(score_id, probabilities, run_name="odd/../run", fold=1, true_class=0):
    ids = {"score_id": score_id, "run_name": run_name, "fold": fold, "area_id": -1}
    return {**ids, "true_class": true_class, "probabilities": probabilities}


EDGE_CASE_ROWS = {
    "train_sites": _SITES,
    "test_sites": [
        make_site_row(-2, area_id=7001),
        make_site_row(-20, area_id=7001),
        {"site_id": -21},
    ],
    "site_files": [
        *(
            make_site_file(-n, body)
            for n, body in enumerate(_EDGE_CASE_BODIES, start=1)
        ),
        make_site_file(
            -100,
            make_feature_collection(
                make_feature(**{"a.b `c`": "x", "geo_code": 3, "flag": 1})
            ),
            "test",
        ),
        make_site_file(-101, _VALID_BODY, None),
    ],
    "site_revisions": [
        make_revision_row(-1, -2, 5, withdrawn=True),
        make_revision_row(-2, -2, 5, urban_type="Rural"),
        make_revision_row(-3, -3, 1, withdrawn=True),
        make_revision_row(-4, -3, 2, withdrawn=None),
        make_revision_row(-5, -4, 1, geom=None),
        make_revision_row(-6, -30, 1, withdrawn=True),
        *[make_revision_row(-7, -31, 1)] * 3,
    ],
    "observation_feed": [
        make_observation_row(-1, -2, 3, None),
        make_observation_row(-2, -2, 3, "Unknown"),
        make_observation_row(-3, -2, 3, None, band=255.0),
        make_observation_row(-4, -20, -400, "", band=0.0),
        make_observation_row(-5, -20, 900, "Greenland\t", band=nan),
        make_observation_row(-6, -21, 1, None),
        make_observation_row(-7, None, 1, "Greenland"),
        make_observation_row(-8, -21, None, "Greenland"),
        *[make_observation_row(-9, -20, 901, "Operational")] * 3,
    ],
    "class_scores": [
        _make_score(-1, [0.0] * 6),
        _make_score(-2, [-3.0, -1.0, -1.0, -2.0, -5.0, -9.0], true_class=5),
        _make_score(-3, [-inf, 1.0, 0.0, 0.0, 0.0, 0.0]),
        _make_score(-4, [None, 1.0, 0.0, 0.0, 0.0, 0.0]),
        _make_score(-5, []),
        _make_score(-6, [0.0, 0.0, 0.0, 0.0, 0.0, 7.0], fold=None),
        _make_score(-7, [-0.0, 0.0, -1.0, 0.0, 0.0, 0.0], run_name="", fold=None),
        _make_score(-8, [1.0] * 6, run_name="é" * 300, fold=None),
        _make_score(-9, [1.0] * 6, fold=-7, true_class=6),
    ],
}
