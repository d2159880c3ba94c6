"""Weekly labor cost per shipped case, for every warehouse, on Apache Spark."""

from percase.config import GoalPolicy, ReportConfig
from percase.sources.tables import Tables

__all__ = ["GoalPolicy", "ReportConfig", "Tables"]
