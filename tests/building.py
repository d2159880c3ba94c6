"""Helpers for building small source tables. All names and figures in the tests are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from percase.sources.tables import SCHEMAS

FIRST_WEEK = date(2024, 12, 29)
SITE_KEYS = {"SP": 1, "ML": 2, "JA": 3, "WA": 4, "LX": 5, "DPT": 6}
CUSTOMER_KEYS = {
    "CORNER SHOP": 1,
    "STOCK CORRECTIONS": 2,
    "DOCK PASSTHROUGH": 3,
    None: 4,
}
_DAYS = range(-7, 3 * 364)

DEFAULT_TABLES = {
    "dim_time": [
        (n, FIRST_WEEK + timedelta(n), FIRST_WEEK + timedelta(n - n % 7)) for n in _DAYS
    ],
    "fiscal_calendar": [
        (
            2025 + n // 364,
            FIRST_WEEK + timedelta(n - n % 7),
            n % 364 // 7 + 1,
            n % 7 + 1,
        )
        for n in _DAYS
    ],
    "dim_warehouses": [(key, site) for site, key in SITE_KEYS.items()],
    "dim_customers": [(key, name, "RETAIL") for name, key in CUSTOMER_KEYS.items()],
    "dim_products": [(1, 1)],
    "dim_commodities": [(1, "APPLES")],
    "product_master": [("001", "APPLES      ", "CV")],
}


def week_start_date(week_index: int) -> date:
    """Return a week's start date, where index 0 is the first week of fiscal 2025."""
    return FIRST_WEEK + timedelta(weeks=week_index)


def sale_row(
    sale_date, site, sales, cases, *, customer="CORNER SHOP", product=1, loaded=None
) -> tuple:
    """Build a ``fact_sales`` row. The load time defaults to 20:00 on the sale date."""
    keys = (
        (sale_date - FIRST_WEEK).days,
        CUSTOMER_KEYS[customer],
        product,
        SITE_KEYS[site],
    )
    return (*keys, sales, cases, 1.0, loaded or datetime.combine(sale_date, time(20)))


def document_row(
    file_id, content, *, kind="payroll", saved=datetime(2025, 1, 1)
) -> tuple:
    """Build a ``labor_documents`` row. Content other than a string or None is JSON-encoded."""
    text = (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
    return file_id, saved, kind, f"file_{file_id}", text


def payroll_file(file_id, *entries, **kwargs) -> tuple:
    """Build a payroll document from ``(week, site, cost, hours)`` entries."""
    fields = "week", "site", "labor_cost", "labor_hours"
    records = [
        dict(zip(fields, (str(week), *rest), strict=True)) for week, *rest in entries
    ]
    return document_row(file_id, records, **kwargs)


def goal_file(file_id, raw_goals, **kwargs) -> tuple:
    """Build a goal document from ``{period: {site: raw goal}}``."""
    content = {
        str(period): {
            site: {"raw_labor_cost/case_goal": goal}
            for site, goal in site_goals.items()
        }
        for period, site_goals in raw_goals.items()
    }
    return document_row(file_id, content, kind="goals", **kwargs)


def time_export_row(file_id, kind, text, *, site="ML", encoding="ISO-8859-1") -> tuple:
    """Build a ``time_exports`` row."""
    content = None if text is None else text.encode(encoding)
    return file_id, datetime(2025, 1, 1), kind, f"file_{file_id}", site, content


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the given Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def write_source_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all source tables. Omitted tables get their default rows, if any, or are left empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, DEFAULT_TABLES.get(name, []))
        pq.write_table(arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def add_file(folder: str, table: str, rows: Iterable[tuple]) -> Path:
    """Add a part file to a source table, replacing an empty single-file table with a directory."""
    table_path = Path(folder, f"{table}.parquet")
    if table_path.is_file():
        assert pq.read_metadata(table_path).num_rows == 0
        table_path.unlink()
    table_path.mkdir(exist_ok=True)
    part_path = table_path / f"part {len(list(table_path.iterdir()))}.parquet"
    pq.write_table(arrow_table(SCHEMAS[table], rows), part_path)
    return part_path


def corrupt_file(path: Path) -> None:
    """Zero out a file but keep its size and mtime, so a job fails only if it opens the file."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def data_files(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.parquet")
    }


def read_csv_lines(folder: str | Path) -> list[str]:
    """Read the lines of all CSV files in a directory, in filename order."""
    files = sorted(Path(folder).glob("*.csv"))
    return [
        line for path in files for line in path.read_text(encoding="utf-8").splitlines()
    ]


# A dataset small enough to verify by hand.
WORKED_CASE = {
    "fact_sales": [
        sale_row(week_start_date(0), "JA", 20_000, 1_000),
        sale_row(week_start_date(0), "SP", 120_000, 4_000),
        sale_row(week_start_date(0), "SP", 1, 1, customer="STOCK CORRECTIONS"),
        sale_row(week_start_date(0), "DPT", 1, 1),
        sale_row(week_start_date(1), "JA", 30_000, 1_500),
        sale_row(week_start_date(52), "JA", 1, 2_000),
        sale_row(week_start_date(52), "SP", 1, 2_000),
        sale_row(week_start_date(52), "LX", 1, 1_000),
    ],
    "labor_documents": [
        payroll_file(
            1,
            (week_start_date(0), "JA", 500, 20),
            (week_start_date(0), "SP", 3_200, 100),
        ),
        payroll_file(2, (week_start_date(1), "SP", 1_000, 40)),
        goal_file(3, {week_start_date(0): {"JA": 0.5, "SP": 0.75, "TOTAL": 9}}),
    ],
    "transfer_header": [(1, 20241230, "SP", "JA")],
    "transfer_detail": [(1, "001", 1_000.0)],
}
