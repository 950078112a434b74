"""Classifier training and cross-validation on feature tables."""
