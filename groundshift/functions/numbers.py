"""Numeric expressions that handle null, NaN and infinite values.

Spark orders NaN above infinity, so one comparison rules out both.
"""

from groundshift.functions.sql import let, literal

INFINITY = "double('Infinity')"

# Maximum absolute value of a model feature.
FEATURE_LIMIT = 1e12


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite. Never null."""
    return f"coalesce(abs({value}) < {INFINITY}, false)"


def all_finite(values: str) -> str:
    """Check whether all array elements are finite; a null element gives null rather than false."""
    return f"(NOT array_contains({values}, -{INFINITY}) AND array_max({values}) < {INFINITY})"


def zero_if_missing(value: str) -> str:
    """Replace null and NaN with 0. Other values, including infinities, are unchanged."""
    return f"nanvl(coalesce({value}, 0D), 0D)"


def sanitize(value: str, limit: float = FEATURE_LIMIT) -> str:
    """Replace null, NaN and infinities with 0, and clip other values to ``[-limit, limit]``."""
    clipped = f"greatest({literal(-limit)}, least({value}, {literal(limit)}))"
    return f"if(abs({value}) < {INFINITY}, {clipped}, 0D)"


def argmax(values: str) -> str:
    """Return the zero-based index of an array's maximum. Ties resolve to the lowest index."""
    return f"int(array_position({values}, array_max({values}))) - 1"


def softmax(scores: str) -> str:
    """Convert an array of scores to probabilities that sum to 1."""
    return let(
        "transform(odds, own -> own / total)",
        top=f"array_max({scores})",
        odds=f"transform({scores}, score -> exp(score - top))",
        total="aggregate(odds, 0D, (so_far, own) -> so_far + own)",
    )
