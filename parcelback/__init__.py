"""Point-in-time features, return models and their evaluation for marketplace order logs, on Spark."""

from parcelback.config import Calendar, Smoothing
from parcelback.session import build_session

__all__ = ["Calendar", "Smoothing", "build_session"]
