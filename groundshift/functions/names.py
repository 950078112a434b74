"""Feature table column naming for extra input columns and properties."""

import re
from collections.abc import Iterable, Set
from decimal import Context, Decimal

from groundshift.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

COLLISION_PREFIX = "property_"

_IMAGE_COLUMN = re.compile(r"(img_.*_date)([0-9]+)")


def renumber_image_column(name: str) -> str:
    """Decrement an image column's index to match the date columns; leave other names unchanged."""
    match = _IMAGE_COLUMN.fullmatch(name)
    return (
        f"{match[1]}{Context(len(name)).subtract(Decimal(match[2]), 1)}"
        if match
        else name
    )


def name_stem(name: str) -> str:
    """Return the normalized stem shared by all names that could collide with ``name``."""
    return re.sub(f"^(?:{COLLISION_PREFIX})*", "", renumber_image_column(name).lower())


def resolve_column_names(names: Iterable[str], reserved: Set[str]) -> dict[str, str]:
    """Map each of ``names`` to a unique column name, renumbering image columns from 0.

    Matching is case-insensitive, and ``reserved`` must be lowercase. Names are processed in code
    point order. A reserved or already assigned name is prefixed with ``property_`` until unique.
    """
    used, mapping = {""}, {}
    for name in sorted(names):
        candidate = renumber_image_column(name)
        while candidate.lower() in used or candidate.lower() in reserved:
            candidate = COLLISION_PREFIX + candidate
        used.add(candidate.lower())
        mapping[name] = candidate
    return mapping
