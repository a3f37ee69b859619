"""Partner reports and store analytics for a delivery marketplace, built on Apache Spark."""

from tallyhaul.settings import STANDARD_REPORT, ReportSettings
from tallyhaul.sources.tables import Sources

__all__ = ["STANDARD_REPORT", "ReportSettings", "Sources"]
