"""Item-by-outlet sales regression on Spark: features, validation, models and calibration."""

__version__ = "0.1.0"
