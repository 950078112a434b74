"""Categorical values and scoring constants for land-change data."""

SLOT_COUNT = 5
SLOTS = range(SLOT_COUNT)

# Land-change classes. Each class is encoded as its index.
CLASSES = (
    "Demolition",
    "Road",
    "Residential",
    "Commercial",
    "Industrial",
    "Mega Projects",
)
CLASS_COUNT = len(CLASSES)

# Construction statuses, in the order of their feature columns.
STATUSES = (
    "Greenland",
    "Land Cleared",
    "Prior Construction",
    "Excavation",
    "Materials Dumped",
    "Materials Introduced",
    "Construction Started",
    "Construction Midway",
    "Construction Done",
    "Operational",
)

# Fallback for an observation with no status and no earlier status to forward-fill from.
UNKNOWN_STATUS = "Unknown"

# The statuses that make up each construction phase.
PHASES = {
    "pre": ("Greenland", "Prior Construction"),
    "site_prep": ("Land Cleared", "Excavation"),
    "materials": ("Materials Dumped", "Materials Introduced"),
    "construction": (
        "Construction Started",
        "Construction Midway",
        "Construction Done",
    ),
    "post": ("Operational",),
}

# Construction progress for each status, from 0 to 100. Any other status ranks 0.
STATUS_RANKS = {
    "Greenland": 0,
    "Land Cleared": 10,
    "Demolition": 10,
    "Materials Introduced": 20,
    "Materials Dumped": 20,
    "Prior Construction": 30,
    "Excavation": 30,
    "Construction Started": 40,
    "Construction Midway": 60,
    "Construction Done": 90,
    "Operational": 100,
}

# The ranks at which a site is considered under active construction.
ACTIVE_WORK_RANKS = range(30, 90)

# The image statistics included in every observation.
BANDS = ("red_mean", "green_mean", "blue_mean", "red_std", "green_std", "blue_std")

# Neighbourhood tags that get a flag column, and the sentinel for "not available".
URBAN_TAGS = ("Dense Urban", "Sparse Urban", "Industrial", "Rural", "Urban Slum")
GEOGRAPHY_TAGS = (
    "Sparse Forest",
    "Grass Land",
    "Dense Forest",
    "Farms",
    "Barren Land",
    "Lakes",
    "River",
    "Coastal",
    "Desert",
    "Hills",
    "Snow",
)
NOT_AVAILABLE_TAG = "N,A"

# Building density score per urban tag, and the default for unknown or missing tags.
URBAN_DENSITY = {
    "Rural": 0,
    "Urban Slum": 2,
    "Sparse Urban": 3,
    "Dense Urban": 4,
    "Industrial": 4,
}
DEFAULT_DENSITY = 1

# Flags that are set when a tag column's raw text contains one of the keywords.
KEYWORD_FLAGS = {
    "has_water": ("geography_type", ("River", "Lakes", "Coastal")),
    "has_dense_forest": ("geography_type", ("Dense Forest",)),
    "has_farms": ("geography_type", ("Farms",)),
    "is_rural": ("urban_type", ("Rural",)),
}


def slug(label: str) -> str:
    """Convert a status or tag to snake_case for use in column names."""
    return label.lower().replace(" ", "_")
