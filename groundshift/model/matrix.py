"""Sanitizing, profiling and assembling feature columns into model input vectors."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from groundshift.functions.numbers import (
    FEATURE_LIMIT,
    INFINITY,
    all_finite,
    is_finite,
    sanitize,
)
from groundshift.functions.sql import (
    aggregate,
    append,
    array,
    let,
    literal,
    quote_identifier,
    replace,
    string_array,
    unpack,
)
from groundshift.model.feature_index import (
    FeatureIndex,
    has_other_properties,
    numeric_columns,
)
from groundshift.schema import (
    ID_COLUMNS,
    OTHER_PROPERTIES,
    TARGET,
    require_columns,
    get_key_columns,
)

# KLL quantile sketch size. This value keeps the rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

# Spark keeps sketches in memory for this many groups per task, then uses sort-based aggregation.
_SKETCH_GROUPS = 127


def align_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Make ``columns`` numeric. Missing columns become 0 and unparseable values become null."""
    existing_cols = set(df.columns)
    numeric_cols = set(numeric_columns(df))
    replacements = {
        name: (
            f"try_cast(string({quote_identifier(name)}) AS DOUBLE)"
            if name in existing_cols
            else "0D"
        )
        for name in columns
        if name not in numeric_cols
    }
    return replace(df, replacements) if replacements else df


def require_finite(values: str, columns: Sequence[str]) -> str:
    """Build SQL that returns the array ``values`` or fails the job, naming non-finite columns."""
    invalid_cols = f"filter({string_array(columns)}, (name, at) -> NOT {is_finite(f'{values}[at]')})"
    error_expr = f"raise_error(concat('Non-finite values remain in: ', array_join({invalid_cols}, ', ')))"
    return f"if({all_finite(values)}, {values}, {error_expr})"


def with_value_array(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_row``, the values of ``columns`` as an array of doubles."""
    return append(
        df, {"_row": f"CAST({array(map(quote_identifier, columns))} AS ARRAY<DOUBLE>)"}
    )


def _with_sanitized_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_values``, the sanitized values of ``columns``.

    Most rows are already valid and take a fast path that uses only compiled array functions.
    """
    max_abs = "greatest(array_max(_row), -array_min(_row))"
    is_valid = f"{all_finite('_row')} AND {max_abs} <= {literal(FEATURE_LIMIT)}"
    sanitized = f"transform(_row, value -> {sanitize('value')})"
    validated = let(require_finite("fixed", columns), fixed=sanitized)
    return append(
        with_value_array(df, columns), {"_values": f"if({is_valid}, _row, {validated})"}
    )


def sanitize_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing and infinite values in ``columns`` with 0 and clip to ``FEATURE_LIMIT``."""
    sanitized_df = _with_sanitized_values(df, columns)
    return replace(sanitized_df, unpack("_values", columns), drop=["_row", "_values"])


def _with_mapped_values(df: DataFrame, index: FeatureIndex) -> DataFrame:
    """Add ``_mapped``, the position and sanitized value of each feature in the row's map."""
    if not has_other_properties(df):
        return append(df, {"_mapped": "NULL"})
    join_keys = get_key_columns(df)
    entries_df = df.selectExpr(
        *join_keys, f"explode({OTHER_PROPERTIES}) AS (column_name, entry)"
    )
    numeric_df = append(
        entries_df, {"number": "coalesce(entry.number, try_cast(entry.text AS DOUBLE))"}
    )
    aggs = {
        "_mapped": f"collect_list(struct(column_pos AS at, {sanitize('number')} AS value))"
    }
    return df.join(
        aggregate(numeric_df.join(index.rows, "column_name"), join_keys, aggs),
        join_keys,
        "left",
    )


def _with_indexed_values(df: DataFrame, index: FeatureIndex) -> DataFrame:
    """Add ``_values`` from top-level columns and map entries, filling missing features with 0."""
    flat_df = df.drop(OTHER_PROPERTIES) if has_other_properties(df) else df
    positions = index.places(flat_df.columns)
    if len(positions) == len(index):
        return _with_sanitized_values(
            align_features(df, list(positions)), list(positions)
        )
    aligned_df = align_features(_with_mapped_values(df, index), list(positions))
    flat_entries = f"""zip_with(CAST({array(map(str, positions.values()))} AS ARRAY<INT>), _values,
        (at, value) -> named_struct('at', at, 'value', value))"""
    sentinel = f"array(named_struct('at', {len(index)}, 'value', 0D))"
    zero_padding = (
        "array_repeat(0D, entry.at - coalesce(get(entries, n - 1).at, -1) - 1)"
    )
    dense_values = let(
        f"flatten(transform(entries, (entry, n) -> array_append({zero_padding}, entry.value)))",
        entries=f"sort_array(concat({flat_entries}, coalesce(_mapped, array()), {sentinel}))",
    )
    sanitized_df = _with_sanitized_values(aligned_df, list(positions))
    return replace(sanitized_df, {"_values": f"slice({dense_values}, 1, {len(index)})"})


def assemble_features(
    df: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Select the IDs, ``extra_exprs`` and ``features``, a float array of sanitized ``columns``."""
    id_cols = [name for name in df.columns if name in ID_COLUMNS]
    if isinstance(columns, FeatureIndex):
        sanitized_df = _with_indexed_values(df, columns)
    else:
        sanitized_df = _with_sanitized_values(align_features(df, columns), columns)
    return sanitized_df.selectExpr(
        *id_cols, *extra_exprs, "CAST(_values AS ARRAY<FLOAT>) AS features"
    )


def assemble_labelled_features(
    train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Assemble features for rows with a non-null class code, which is returned as ``label``."""
    labelled_df = require_columns(train_df, [TARGET]).filter(f"{TARGET} IS NOT NULL")
    return assemble_features(labelled_df, columns, f"int({TARGET}) AS label")


def count_invalid_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values in each of ``columns`` that are missing, infinite or over the clip limit."""
    values_df = with_value_array(df, columns).selectExpr(
        "posexplode_outer(_row) AS (place, value)"
    )
    invalid_df = values_df.filter(
        f"NOT coalesce(abs(value) <= {literal(FEATURE_LIMIT)}, false)"
    )
    # Add one valid placeholder per column so columns without invalid values stay in the result.
    placeholder_df = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id)", "0D"
    )
    count_aggs = {
        "missing_count": "count_if(value IS NULL OR isnan(value))",
        "infinite_count": f"count_if(abs(value) = {INFINITY})",
        "oversized_count": f"count_if(value != 0 AND abs(value) < {INFINITY})",
    }
    return aggregate(
        invalid_df.union(placeholder_df), ["place"], count_aggs
    ).selectExpr(
        f"{string_array(columns)}[place] AS column_name",
        *count_aggs,
        "missing_count + infinite_count = 0 AS all_finite",
    )


def approx_feature_quantiles(
    df: DataFrame, num_features: int, probabilities: Sequence[float]
) -> DataFrame:
    """Compute approximate quantiles of each feature in the output of ``with_value_array``.

    Returns a ``cut_value`` per feature position (``place``) and probability index (``pos``).
    Values are sanitized first. Features are grouped into few enough blocks to avoid sort-based
    aggregation, and the blocks' sketches are merged in parallel.
    """
    block_size = math.ceil(num_features / _SKETCH_GROUPS)
    blocks_df = df.selectExpr(
        "_row", f"explode(sequence(0, {num_features - 1}, {block_size})) AS block"
    )
    value_exprs = {
        f"value{k}": sanitize(f"get(_row, block + {k})") for k in range(block_size)
    }
    sketches = array(
        f"kll_sketch_agg_double({name}, {QUANTILE_SKETCH_SIZE})" for name in value_exprs
    )
    quantiles_expr = f"posexplode(kll_sketch_get_quantile_double(sketch, {array(map(literal, probabilities))}))"
    return (
        aggregate(append(blocks_df, value_exprs), ["block"], {"sketches": sketches})
        .selectExpr("block", "posexplode(sketches) AS (k, sketch)")
        .selectExpr("block + k AS place", quantiles_expr)
        .filter(f"place < {num_features}")
        .withColumnRenamed("col", "cut_value")
    )


def feature_deciles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate deciles of the sanitized values in each of ``columns``."""
    probabilities = [decile / 10 for decile in range(1, 10)]
    return approx_feature_quantiles(
        with_value_array(df, columns), len(columns), probabilities
    ).selectExpr(
        f"{string_array(columns)}[place] AS column_name",
        "pos + 1 AS decile",
        "cut_value",
    )
