"""Land-change analytics on Spark: feature engineering, classification and scoring of sites."""

__version__ = "0.1.0"
