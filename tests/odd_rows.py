"""Synthetic edge-case rows for the sample tables. No source system should produce these."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from percase.sources.tables import SCHEMAS
from tests.building import (
    arrow_table,
    document_row,
    time_export_row,
    goal_file,
    payroll_file,
    week_start_date,
)

EDGE_CASE_BASE_KEY = 10**12
PADDED_DEPOT = "\N{NO-BREAK SPACE}odd\t"


def write_with_edge_cases(sample_dir: Path, output_dir: Path) -> str:
    """Copy the sample tables to ``output_dir`` with the edge-case rows appended."""
    tables = {name: pq.read_table(sample_dir / f"{name}.parquet") for name in SCHEMAS}
    time_keys = {
        row["cal_date"]: row["time_key"] for row in tables["dim_time"].to_pylist()
    }
    edge_case_rows = _build_edge_case_rows(time_keys)
    for name, table in tables.items():
        edge_case_table = arrow_table(SCHEMAS[name], edge_case_rows.get(name, [])).cast(
            table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _build_edge_case_rows(time_keys: dict[date, int]) -> dict[str, list[tuple]]:
    customer_names = [
        'two\r\nlines, "quoted" \\',
        "",
        " DOCK PASSTHROUGH",
        "DOCK PASSTHROUGH",
        None,
        "食",
    ]
    sites = ["LX", PADDED_DEPOT, " total", "HA", " "]
    measures = [
        (math.nan, 2.0),
        (5.0, math.inf),
        (-math.inf, math.nan),
        (None, None),
        (8.0, 0.5),
    ]
    # Wednesday at 00:00 is both the weekly close and a batch cutoff.
    week_close = datetime(2025, 1, 8)
    load_times = [
        week_close,
        week_close - timedelta(microseconds=1),
        datetime(2027, 1, 13),
    ]
    sales_rows = [
        (
            time_keys[week_start_date(0)],
            EDGE_CASE_BASE_KEY + customer_index,
            EDGE_CASE_BASE_KEY,
            EDGE_CASE_BASE_KEY + site_index,
            *amounts,
            math.nan,
            loaded_at,
        )
        for customer_index in range(len(customer_names))
        for site_index in range(len(sites))
        for amounts, loaded_at in zip(measures, load_times * 2, strict=False)
    ]
    late_save_kwargs = {"saved": datetime(2027, 1, 1)}
    pay_csv = "Date,Hours,Pay\n8/3/2025,1.5,\n\n8/9/2025,--,2\nnever,1,1\n"
    return {
        "fact_sales": sales_rows + sales_rows[::2] + sales_rows[-1:] * 30,
        "dim_customers": [
            (EDGE_CASE_BASE_KEY + n, name, " total")
            for n, name in enumerate(customer_names)
        ],
        "dim_warehouses": [
            (EDGE_CASE_BASE_KEY + n, site) for n, site in enumerate(sites)
        ],
        "dim_products": [(EDGE_CASE_BASE_KEY, EDGE_CASE_BASE_KEY)],
        "dim_commodities": [(EDGE_CASE_BASE_KEY, "\t")],
        "product_master": [("odd", " HERBS", "og"), ("odd ", "HERBS\t", "OG ")],
        "transfer_header": [
            (EDGE_CASE_BASE_KEY, 20241229, "SP", "SP "),
            (EDGE_CASE_BASE_KEY + 1, 20270116, "LX", PADDED_DEPOT),
            (EDGE_CASE_BASE_KEY + 2, 20250230, "ML", "JA"),
            (EDGE_CASE_BASE_KEY + 3, 20250301, "SP ", "JA"),
            (-EDGE_CASE_BASE_KEY, None, None, None),
        ],
        "transfer_detail": [
            (EDGE_CASE_BASE_KEY + shipment_index, product, quantity)
            for shipment_index in range(5)
            for product in ("odd", "odd ", "odd  ", None)
            for quantity in (math.nan, -math.inf, None, 3.0)
        ],
        "labor_documents": [
            payroll_file(
                -1,
                (week_start_date(0), PADDED_DEPOT, 5, 0),
                (week_start_date(0), "HA", 7, 1),
                **late_save_kwargs,
            ),
            payroll_file(
                -2,
                (week_start_date(0), "odd", 6, 1),
                (week_start_date(3), "LX", None, None),
                **late_save_kwargs,
            ),
            goal_file(
                -3,
                {week_start_date(0): {"HA": 9, "odd": 0.1}, 2025: {"odd": 0}},
                **late_save_kwargs,
            ),
            document_row(-4, '{"2025-01-05": {"JA": "{}"}}', **late_save_kwargs),
            document_row(-5, "{}", kind="minutes"),
        ],
        "time_exports": [
            time_export_row(-1, "daily_pay", pay_csv, site=PADDED_DEPOT),
            time_export_row(-2, "daily_pay", pay_csv, site="ODD"),
            time_export_row(-3, "daily_pay", pay_csv, site=None),
            time_export_row(
                -4,
                "timecard",
                "Report\n,Picker,,\n,1/2/2025,2,9\n,1/2/2025,-2,1",
                site="odd",
            ),
            time_export_row(-5, "timecard", None),
        ],
    }
