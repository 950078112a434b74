"""Label encoding with a fixed mapping from class names to codes."""

from pyspark.sql import DataFrame

from groundshift.functions.sql import append, array, is_in
from groundshift.functions.text import class_code, class_name
from groundshift.schema import LABEL, TARGET, require_columns
from groundshift.vocabulary import CLASS_COUNT, CLASSES


def encode_label(sites: DataFrame) -> DataFrame:
    """Add the class code as ``target_change_type``; null unless the name matches exactly."""
    return append(
        require_columns(sites, [LABEL]), {TARGET: f"bigint({class_code(LABEL)})"}
    )


def filter_known_classes(sites: DataFrame) -> DataFrame:
    """Keep the sites whose ``change_type`` is one of the six class names."""
    return require_columns(sites, [LABEL]).filter(is_in(LABEL, CLASSES))


def count_classes(encoded: DataFrame) -> DataFrame:
    """Return counts and shares for all six classes, with ``num_classes`` (max code present + 1)."""
    counts = array(f"count_if({TARGET} = {code})" for code in range(CLASS_COUNT))
    totals = require_columns(encoded, [TARGET]).selectExpr(
        f"{counts} AS counts",
        f"count({TARGET}) AS total",
        f"int(max({TARGET})) + 1 AS num_classes",
    )
    return totals.selectExpr(
        "*", "posexplode(counts) AS (class_code, site_count)"
    ).selectExpr(
        "class_code",
        f"{class_name('class_code')} AS class_name",
        "site_count",
        "coalesce(try_divide(site_count, total), 0D) AS share",
        "num_classes",
    )
