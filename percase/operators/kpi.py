"""Calculate labor costs and the report's KPI rates."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from percase.columns import COSTS, COSTS_PER_CASE, SITE
from percase.config import ReportConfig
from percase.functions.numbers import safe_divide
from percase.functions.text import map_lookup

# Decimal places in published KPIs. Goals and summaries are computed from the rounded values.
KPI_DECIMAL_PLACES = 6


def cost_with_pto(config: ReportConfig) -> Column:
    """Return labor cost including paid time off, or null for a site without a PTO factor."""
    return F.col("raw_labor_cost") * map_lookup(SITE, config.pto_factors)


def loaded_cost(config: ReportConfig) -> Column:
    """Return the fully loaded cost: labor cost including paid time off times the load factor."""
    return F.col("labor_cost_with_pto") * config.load_factor


def labor_rates(
    columns: Collection[str], cases_col: str, sales_rate_col: str
) -> dict[str, Column]:
    """Return the five rate expressions by name, omitting any whose inputs are not in ``columns``.

    Args:
        columns: The available column names.
        cases_col: The column holding the case volume.
        sales_rate_col: The output column name for sales per case.
    """
    rate_inputs = {
        sales_rate_col: ("sales", cases_col),
        "cases_per_hr": (cases_col, "raw_labor_hours"),
        **{
            rate: (cost, cases_col)
            for rate, cost in zip(COSTS_PER_CASE, COSTS, strict=True)
        },
    }
    return {
        rate: safe_divide(numerator, denominator)
        for rate, (numerator, denominator) in rate_inputs.items()
        if numerator in columns and denominator in columns
    }
