"""Student-record extracts, data quality checks and reports on Apache Spark."""

from rollbook.plans.extract.record import build_extract
from rollbook.rules import Rules
from rollbook.session import build_session
from rollbook.sources.tables import Location, SourceError, bindings

__all__ = [
    "Location",
    "Rules",
    "SourceError",
    "bindings",
    "build_extract",
    "build_session",
]
