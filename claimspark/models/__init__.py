"""Estimators and models. All work that scales with the claims or providers runs in Spark."""
