"""Spark ML models."""
