"""Spectral features of site imagery, derived from the intermediate columns of ``build_timeline``.

The suffixes ``_t1`` to ``_t5`` refer to the first to fifth observations in the timeline.
"""

from pyspark.sql import DataFrame

from groundshift.functions.colour import colour_indices
from groundshift.functions.sql import Columns, append
from groundshift.vocabulary import BANDS, SLOTS


def _bands_at(pos: int) -> Columns:
    offset = pos * len(BANDS)
    return {
        f"img_{band}": f"get(_known_bands, {i})" for i, band in enumerate(BANDS, offset)
    }


def _indices_at(pos: int) -> Columns:
    return colour_indices(list(_bands_at(pos).values()))


def _by_position(columns_by_pos: list[Columns]) -> Columns:
    return {
        f"{name}_t{pos + 1}": sql
        for pos in SLOTS
        for name, sql in columns_by_pos[pos].items()
    }


def band_series() -> Columns:
    """Return band statistics by timeline position. Missing values and positions default to 0."""
    return _by_position([_bands_at(pos) for pos in SLOTS])


def index_series() -> Columns:
    """Compute the five colour indices from the band series at each timeline position."""
    return _by_position([_indices_at(pos) for pos in SLOTS])


def spectral_series() -> Columns:
    """Return the band statistics and colour indices, ordered by timeline position."""
    return _by_position([_bands_at(pos) | _indices_at(pos) for pos in SLOTS])


def index_deltas() -> Columns:
    """Compute each index's change from the first observation to the last; 0 with fewer than two."""
    n_bands = len(BANDS)
    offset = f"(_entries - 1) * {n_bands}"
    last = colour_indices(
        [f"get(_known_bands, {offset} + {n})" for n in range(n_bands)]
    )
    return {
        f"delta_{index}": f"if(_entries < 2, 0D, ({last[index]}) - ({first}))"
        for index, first in _indices_at(0).items()
    }


def add_spectral_features(timeline: DataFrame) -> DataFrame:
    """Add band series, colour indices and their deltas to the output of ``build_timeline``."""
    return append(timeline, spectral_series() | index_deltas())
