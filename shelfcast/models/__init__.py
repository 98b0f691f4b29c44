"""Regression models, model validation and prediction calibration."""
