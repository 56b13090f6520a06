"""PySpark client, billing and usage analytics for a telecom operator."""

from linetally.session import build_session
from linetally.sources.tables import Tables

__all__ = ["Tables", "build_session"]
