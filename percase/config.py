"""Business rules for the weekly report, in a single config object accepted by every job."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from enum import StrEnum


class GoalPolicy(StrEnum):
    """Source of a fiscal year's goals."""

    PLANNED = "planned"
    PRIOR_YEAR = "prior_year"


# Per-site multipliers that convert wages to labor cost including paid time off (PTO).
PTO_FACTORS = {"LX": 1.08, "WA": 1.11, "JA": 1.09, "ML": 1.10, "SP": 1.06}
# Maps source system site codes to the codes displayed in reports.
SITE_ALIASES = {"SP": "HA"}
# First day of each fiscal year.
YEAR_STARTS = {
    2025: date(2024, 12, 29),
    2026: date(2025, 12, 28),
    2027: date(2026, 12, 27),
}
GOAL_POLICIES = {2025: GoalPolicy.PLANNED, 2026: GoalPolicy.PRIOR_YEAR}


@dataclass(frozen=True)
class ReportConfig:
    """Report scope and labor costing rules.

    Attributes:
        as_of: Report run date. The week containing it is still open and is excluded.
        first_week: First week included in the report.
        sites: Main sites, in the column order of the transfer extract.
        site_aliases: Mapping of source site code to report display code.
        excluded_accounts: Bookkeeping accounts, whose lines are not real sales.
        excluded_commodities: Commodities whose transfers do not count toward workload.
        excluded_product_classes: Product classes whose transfers do not count toward workload.
        pto_factors: Mapping of site to the wage multiplier that adds PTO.
        load_factor: Multiplier that converts cost with PTO to fully loaded cost.
        year_starts: Mapping of fiscal year to start date.
        goal_policies: Mapping of fiscal year to goal source. Unlisted years have no goals.
        legacy_skipped_weeks: Weeks excluded from the legacy KPI job.
    """

    as_of: date = date(2027, 1, 20)
    first_week: date = date(2024, 12, 29)
    sites: tuple[str, ...] = ("SP", "JA", "ML", "LX", "WA")
    site_aliases: Mapping[str, str] = field(default_factory=SITE_ALIASES.copy)
    excluded_accounts: tuple[str, ...] = ("STOCK CORRECTIONS", "DOCK PASSTHROUGH")
    excluded_commodities: tuple[str, ...] = ("SUPPLIES/SEL", "SUPPLY", "GMP", "HERBS")
    excluded_product_classes: tuple[str, ...] = ("OG",)
    pto_factors: Mapping[str, float] = field(default_factory=PTO_FACTORS.copy)
    load_factor: float = 1.45
    year_starts: Mapping[int, date] = field(default_factory=YEAR_STARTS.copy)
    goal_policies: Mapping[int, GoalPolicy] = field(default_factory=GOAL_POLICIES.copy)
    legacy_skipped_weeks: tuple[date, ...] = (date(2025, 12, 28),)

    def __post_init__(self) -> None:
        labels = [self.label(site) for site in self.sites]
        if not labels or len(set(labels)) != len(labels):
            raise ValueError(f"sites must be one or more distinct codes, got {labels}")
        missing_years = sorted(set(self.goal_policies) - set(self.year_starts))
        if missing_years:
            raise ValueError(
                f"fiscal years with a goal policy but no start date: {missing_years}"
            )

    @property
    def last_closed_day(self) -> date:
        """The last Saturday before the as-of date."""
        return self.as_of - timedelta(days=self.as_of.isoweekday() % 7 + 1)

    @property
    def last_closed_week(self) -> date:
        """The Sunday that starts the last complete week."""
        return self.last_closed_day - timedelta(days=6)

    def label(self, site: str) -> str:
        """Return the site's display code for reports."""
        return self.site_aliases.get(site, site)

    def years_with(self, policy: GoalPolicy) -> list[int]:
        """Return the fiscal years that use ``policy``, in ascending order."""
        return sorted(
            year for year, value in self.goal_policies.items() if value == policy
        )

    def updated_from_toml(self, text: str) -> ReportConfig:
        """Return a copy of this config with overrides from a TOML document."""
        overrides = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in tomllib.loads(text).items()
        }
        if "year_starts" in overrides:
            overrides["year_starts"] = {
                int(year): start for year, start in overrides["year_starts"].items()
            }
        if "goal_policies" in overrides:
            overrides["goal_policies"] = {
                int(year): GoalPolicy(name)
                for year, name in overrides["goal_policies"].items()
            }
        return replace(self, **overrides)


DEFAULT_CONFIG = ReportConfig()
