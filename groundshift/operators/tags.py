"""Neighbourhood features derived from a site's urban and geography tag lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from groundshift.functions.sql import (
    Columns,
    append,
    array,
    literal,
    lookup,
    quote_identifier,
    struct,
)
from groundshift.functions.text import split_tags
from groundshift.schema import TAG_COLUMNS, require_columns
from groundshift.vocabulary import (
    DEFAULT_DENSITY,
    GEOGRAPHY_TAGS,
    KEYWORD_FLAGS,
    NOT_AVAILABLE_TAG,
    URBAN_DENSITY,
    URBAN_TAGS,
    slug,
)


def _neighbourhood_features() -> Columns:
    def count_tags(tags: str) -> str:
        return f"if(get({tags}, 0) = {literal(NOT_AVAILABLE_TAG)}, 0, size({tags}))"

    def contains_any(column: str, words: tuple[str, ...]) -> str:
        condition = " OR ".join(
            f"contains({column}, {literal(word)})" for word in words
        )
        return f"if({condition}, 1Y, 0Y)"

    scores = f"transform(_urban_tags, tag -> {lookup('tag', URBAN_DENSITY, str(DEFAULT_DENSITY))})"
    return {
        "urban_density_score": f"tinyint(coalesce(array_max({scores}), {DEFAULT_DENSITY}))",
        "n_urban_tags": count_tags("_urban_tags"),
        "n_geo_tags": count_tags("_geo_tags"),
        **{
            flag: contains_any(column, words)
            for flag, (column, words) in KEYWORD_FLAGS.items()
        },
    }


def _build_tag_flags(tag_array: str, tags: Sequence[str], prefix: str) -> Columns:
    return {
        f"{prefix}_{slug(tag)}": f"if(array_contains({tag_array}, {literal(tag)}), 1Y, 0Y)"
        for tag in tags
    }


_TAG_FLAGS = _build_tag_flags("_urban_tags", URBAN_TAGS, "urban") | _build_tag_flags(
    "_geo_tags", GEOGRAPHY_TAGS, "geo"
)

NEIGHBOURHOOD_COLUMNS = tuple(_neighbourhood_features())
TAG_FLAG_COLUMNS = tuple(_TAG_FLAGS)


def add_tag_flags(
    sites: DataFrame, column: str, tags: Sequence[str], prefix: str
) -> DataFrame:
    """Add a flag ``<prefix>_<tag>`` for each of ``tags``, from any comma-separated ``column``."""
    with_tags = append(
        require_columns(sites, [column]),
        {"_tags": split_tags(quote_identifier(column))},
    )
    return append(with_tags, _build_tag_flags("_tags", tags, prefix)).drop("_tags")


def add_tag_features(sites: DataFrame) -> DataFrame:
    """Add the density score, tag counts, keyword flags and one flag per known tag.

    Tag flags match whole tags, while keyword flags match substrings: ``Riverside`` sets
    ``has_water`` but not ``geo_river``.
    """
    require_columns(sites, TAG_COLUMNS)
    arrays = {
        "_urban_tags": split_tags("urban_type"),
        "_geo_tags": split_tags("geography_type"),
    }
    return append(append(sites, arrays), _neighbourhood_features() | _TAG_FLAGS).drop(
        *arrays
    )


def explode_tags(
    sites: DataFrame, *keep_cols: str, distinct: bool = False
) -> DataFrame:
    """Explode both tag lists, retaining ``keep_cols``. ``distinct`` deduplicates each list."""
    require_columns(sites, TAG_COLUMNS)
    quoted_cols = [quote_identifier(name) for name in keep_cols]
    tag_sources = array(
        struct(tag_source=literal(name), text=name) for name in TAG_COLUMNS
    )
    tags = f"array_distinct({split_tags('text')})" if distinct else split_tags("text")
    return sites.selectExpr(*quoted_cols, f"inline({tag_sources})").selectExpr(
        *quoted_cols, "tag_source", f"posexplode({tags}) AS (tag_pos, tag)"
    )
