"""Column names and labels shared across jobs."""

from collections.abc import Iterable

WEEK = "week_start"
SITE = "warehouse"
YEAR = "acc_year"
SITE_WEEK = [WEEK, SITE]
# Row number within each week and site of an edited file.
COPY = "copy_no"

# Site label for rows aggregated across sites.
TOTAL = "TOTAL"

# Count columns, which remain integers when summed. All other summed columns are measures.
COUNTS = {"line_count", "file_count", "entry_count", "on_time_lines", "late_lines"}

PAYROLL_MEASURES = ["raw_labor_cost", "raw_labor_hours"]

# Labor cost has three levels. Each has a cost, a cost per case, a goal and a status.
COSTS = ["raw_labor_cost", "labor_cost_with_pto", "loaded_labor_cost"]
COSTS_PER_CASE = [f"{cost}_per_case" for cost in COSTS]
GOALS = [f"{cost}_per_case_goal" for cost in COSTS]
STATUSES = ["raw_status", "pto_status", "loaded_status"]
RAW_GOAL = GOALS[0]

LABOR_MEASURES = [
    "raw_labor_hours",
    "cases_per_hr",
    "raw_labor_cost",
    "raw_labor_cost_per_case",
    "labor_cost_with_pto",
    "labor_cost_with_pto_per_case",
    "loaded_labor_cost",
    "loaded_labor_cost_per_case",
]


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema fragment declaring the given columns as doubles."""
    return ", ".join(f"`{name}` double" for name in names)
