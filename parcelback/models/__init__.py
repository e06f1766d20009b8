"""Distributed model training on Spark, with utilities for persistence and scoring."""
