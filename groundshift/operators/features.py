"""The feature table: one flat row per site, with its ordered slots and all 279 features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from groundshift.functions.names import resolve_column_names
from groundshift.functions.sql import Columns, array, to_select_exprs, quote_identifier
from groundshift.operators import sequence, spectral, tags, timeline
from groundshift.operators.labels import encode_label
from groundshift.operators.measures import GEOMETRY_COLUMNS, measure_sites
from groundshift.operators.outlines import drop_empty_geometry
from groundshift.operators.slots import reorder_slot_families
from groundshift.schema import (
    BAND_COLUMNS,
    DATE_COLUMNS,
    LABEL,
    SITE_PROPERTIES,
    STATUS_COLUMNS,
    TAG_COLUMNS,
    TARGET,
    require_columns,
    get_key_columns,
)

_RUN_COUNT, _RUN_SPAN, *_RUN_STEPS = sequence.run_durations()
_SEQUENCE_COLUMNS = (
    _RUN_COUNT,
    _RUN_SPAN,
    *sequence.days_to_status(),
    *_RUN_STEPS,
    *sequence.phase_durations(),
    *sequence.prior_construction_flags(),
    *sequence.status_changes(),
    *sequence.transition_counts(),
)
_PROGRESS_COLUMNS = (*sequence.status_progress(), *sequence.observation_spread())

STATUS_FLAG_COLUMNS = tuple(sequence.status_flags())
TIME_COLUMNS = _SEQUENCE_COLUMNS + _PROGRESS_COLUMNS
SPECTRAL_COLUMNS = (*spectral.spectral_series(), *spectral.index_deltas())

FEATURE_COLUMNS = (
    *GEOMETRY_COLUMNS,
    *STATUS_FLAG_COLUMNS,
    *_SEQUENCE_COLUMNS,
    *spectral.spectral_series(),
    *_PROGRESS_COLUMNS,
    *spectral.index_deltas(),
    *tags.NEIGHBOURHOOD_COLUMNS,
    *tags.TAG_FLAG_COLUMNS,
)

# Groups of related columns, keyed by the array column that ``pack_features`` packs them into.
PACKED_COLUMNS = {
    "slot_dates": DATE_COLUMNS,
    "slot_statuses": STATUS_COLUMNS,
    "slot_bands": BAND_COLUMNS,
    "status_one_hot": STATUS_FLAG_COLUMNS,
    "days_to_status": tuple(sequence.days_to_status()),
    "delta_days": tuple(_RUN_STEPS),
    "phase_durations": tuple(sequence.phase_durations()),
    "prior_construction_flags": tuple(sequence.prior_construction_flags()),
    "status_changes": tuple(sequence.status_changes()),
    "transition_counts": tuple(sequence.transition_counts()),
    "spectral_series": tuple(spectral.spectral_series()),
    "spectral_deltas": tuple(spectral.index_deltas()),
    "multi_hot_tags": tags.TAG_FLAG_COLUMNS,
}

_SLOT_COLUMNS = (*TAG_COLUMNS, *DATE_COLUMNS, *STATUS_COLUMNS, *BAND_COLUMNS)

# Input columns excluded from the feature table, in addition to the geometry.
_EXCLUDED_COLUMNS = ("index", "area_id")


def _standard_columns(labelled: bool) -> tuple[str, ...]:
    return _SLOT_COLUMNS + ((LABEL, TARGET) if labelled else ()) + FEATURE_COLUMNS


STANDARD_NAMES = frozenset(_standard_columns(labelled=True))


def require_site_columns(sites: DataFrame, labelled: bool) -> DataFrame:
    """Validate that the geometry, date and tag columns exist, plus the label if ``labelled``."""
    label_cols = [LABEL] if labelled else []
    return require_columns(sites, ["geom", *DATE_COLUMNS, *TAG_COLUMNS, *label_cols])


def _passthrough_columns(
    sites: DataFrame, known_cols: Sequence[str], id_cols: Sequence[str]
) -> Columns:
    names = [
        name for name in sites.columns if name not in (*known_cols, *_EXCLUDED_COLUMNS)
    ]
    output_names = resolve_column_names(
        names, STANDARD_NAMES | {name.lower() for name in id_cols}
    )
    return {output_names[name]: quote_identifier(name) for name in names}


def site_features(
    sites: DataFrame,
    labelled: bool,
    epsg: int | None = None,
    extra_cols: Columns | None = None,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute unsanitized features for every site with non-empty geometry.

    IDs and ``keep_cols`` come first. Passthrough columns come last, sorted by name, with complete
    slot families reordered by date. If given, ``extra_cols`` replaces the passthrough columns and
    its slots are not reordered.

    The only cross-row dependency is the UTM zone, which is inferred from the data unless ``epsg``
    is set. With a fixed zone, the plan is a single pass with no shuffle and supports streaming.
    """
    id_cols = [
        *get_key_columns(require_site_columns(sites, labelled), required=False),
        *keep_cols,
    ]
    known_cols = [
        name
        for name in sites.columns
        if name in {"geom", LABEL, *id_cols, *SITE_PROPERTIES}
    ]
    extras_provided = extra_cols is not None
    extra_cols = (
        extra_cols
        if extras_provided
        else _passthrough_columns(sites, known_cols, id_cols)
    )
    # Temporarily prefix extra columns to avoid name collisions with intermediate columns.
    extra_cols = dict(sorted((f"+{name}", expr) for name, expr in extra_cols.items()))
    input_df = sites.selectExpr(*known_cols, *to_select_exprs(extra_cols))

    enriched_df = (
        timeline.pack_slots(encode_label(input_df) if labelled else input_df)
        .transform(measure_sites, epsg)
        .transform(timeline.order_slots)
        .transform(tags.add_tag_features)
    )
    derived_exprs = (
        timeline.ordered_slot_columns()
        | sequence.sequence_features()
        | spectral.spectral_series()
        | spectral.index_deltas()
        | reorder_slot_families([] if extras_provided else list(extra_cols), "_order")
    )
    output_exprs = {
        name.removeprefix("+"): derived_exprs.get(name, quote_identifier(name))
        for name in (*id_cols, *_standard_columns(labelled), *extra_cols)
    }
    return enriched_df.selectExpr(*to_select_exprs(output_exprs))


def class_codes(sites: DataFrame) -> DataFrame:
    """Return the IDs and class codes of labelled ``site_features``, skipping geometry cleaning."""
    labels_df = drop_empty_geometry(sites).select(*get_key_columns(sites), LABEL)
    return encode_label(labels_df).drop(LABEL)


def pack_features(features_df: DataFrame, *id_cols: str) -> DataFrame:
    """Select ``id_cols`` and the standard columns, packing related columns into arrays."""
    column_to_array = {
        column: name for name, columns in PACKED_COLUMNS.items() for column in columns
    }
    output_exprs = {}
    for column in (
        *id_cols,
        *_standard_columns(labelled=TARGET in features_df.columns),
    ):
        name = column_to_array.get(column, column)
        output_exprs[name] = (
            array(PACKED_COLUMNS[name])
            if column in column_to_array
            else quote_identifier(column)
        )
    return features_df.selectExpr(*to_select_exprs(output_exprs))
