"""Colour indices derived from an observation's six band statistics."""

from collections.abc import Sequence

from groundshift.functions.sql import Columns
from groundshift.vocabulary import BANDS


def colour_indices(bands: Sequence[str] = BANDS) -> Columns:
    """Compute brightness (Rec. 601 luma), texture, excess green, saturation and excess red.

    ``bands`` are expressions for the six statistics, in the order of ``BANDS``.
    """
    red, green, blue, *stddevs = bands
    max_channel = f"greatest({red}, {green}, {blue})"
    min_channel = f"least({red}, {green}, {blue})"
    return {
        "brightness": f"0.299D * {red} + 0.587D * {green} + 0.114D * {blue}",
        "texture": f"({' + '.join(stddevs)}) / 3D",
        "exg": f"2D * {green} - {red} - {blue}",
        "saturation": f"try_divide({max_channel} - {min_channel}, {max_channel} + 1e-6D)",
        "exr": f"1.4D * {red} - {green}",
    }


def has_plausible_bands(bands: Sequence[str] = BANDS) -> str:
    """Check that all six statistics are in the 8-bit range, which rules out NoData and NaN."""
    return " AND ".join(f"{band} >= 0 AND {band} <= 255" for band in bands)
