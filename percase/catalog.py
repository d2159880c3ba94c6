"""Registry of source table jobs, grouped by topic, and of stages that run on stored files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from percase.plans import (
    audits,
    backfill,
    close,
    drilldown,
    estimates,
    extract,
    goals,
    incremental,
    kpis,
    labor_analysis,
    legacy,
    payroll,
    planning,
    publishing,
    report,
    sale_lines,
    sales_analysis,
    shipment_store,
    stages,
    time_clock,
    transfer_network,
)
from percase.streaming import labor as labor_streams
from percase.streaming import sales as sales_streams
from percase.streaming import transfers as transfer_streams
from percase.streaming import week_close

Job = Callable[..., DataFrame]

TOPICS: dict[str, list[Job]] = {
    "The weekly close": [
        close.weekly_close_run,
        extract.weekly_sales_extract,
        extract.fiscal_weeks_extract,
        extract.weekly_transfers_extract,
        payroll.payroll_load,
        goals.goals_load,
        kpis.weekly_kpis,
        kpis.kpis_with_transfers,
        report.annual_report,
        report.total_case_report,
        report.report_display_export,
        report.report_readback_profile,
    ],
    "Goals": [
        goals.weekly_goals,
        goals.goal_metrics_long,
        goals.goal_period_labels,
        report.planned_goals,
        report.prior_year_goals,
        report.rebased_goals,
    ],
    "Payroll files": [
        payroll.payroll_nested_read,
        payroll.payroll_records_read,
        payroll.payroll_text_read,
        payroll.payroll_burden_totals,
        payroll.fiscal_week_numbering,
        payroll.payroll_revision_history,
        payroll.payroll_outliers,
    ],
    "Time clocks": [
        time_clock.timecards_clean,
        time_clock.daily_pay_read,
        time_clock.labor_entries_union,
        time_clock.pay_range_totals,
        time_clock.timecard_payroll_reconciliation,
        time_clock.job_title_labor_mix,
        time_clock.daily_productivity,
    ],
    "The legacy report": [
        sale_lines.sales_lines_extract,
        sale_lines.customer_drilldown,
        sale_lines.sales_window_profile,
        sale_lines.sales_lines_head_tail,
        legacy.sales_grid_extract,
        legacy.sales_summary_report,
        legacy.kpis_totals_first,
        legacy.all_period_report,
        legacy.generation_differences,
    ],
    "Audits": [
        audits.document_quarantine,
        audits.sales_exclusion_audit,
        audits.transfer_exclusion_audit,
        audits.repeated_sale_lines,
        audits.payroll_coverage_gaps,
        audits.goal_coverage_gaps,
        audits.fiscal_calendar_audit,
        audits.site_code_audit,
        audits.late_sales_restatement,
        audits.kpi_restatements,
        estimates.sales_audit_sample,
    ],
    "Labor across the network": [
        kpis.site_week_sums,
        kpis.all_site_kpis,
        labor_analysis.network_loaded_cost,
        labor_analysis.running_ytd_labor,
        labor_analysis.fiscal_period_kpis,
        labor_analysis.annual_goal_attainment,
        labor_analysis.goal_miss_streaks,
        labor_analysis.labor_cost_variance,
    ],
    "Customers and products": [
        sales_analysis.customer_cost_to_serve,
        sales_analysis.division_commodity_rollup,
        sales_analysis.top_customers_by_site,
        sales_analysis.product_year_over_year,
        estimates.approx_active_customers,
        estimates.approx_sales_per_case_quantiles,
        estimates.approx_most_picked_products,
    ],
    "The transfer network": [
        transfer_network.transfer_lanes,
        transfer_network.transfer_net_balance,
        transfer_network.transfer_supply_depth,
        transfer_network.transfer_cost_allocation,
    ],
    "Planning": [
        planning.labor_hours_model,
        planning.payroll_gap_fill,
        planning.site_week_effects,
        planning.weekly_cases_forecast,
        planning.goal_miss_risk,
        planning.customer_handling_segments,
        planning.next_year_goal_proposal,
    ],
    "Incremental tables": [
        incremental.weekly_sales_incremental,
        incremental.payroll_history_upsert,
        incremental.goal_schedule_upsert,
    ],
    "From lines stored for their readers": [
        drilldown.worst_week_drilldown,
        shipment_store.bucketed_transfers_extract,
    ],
    "Streams": [
        sales_streams.stream_weekly_sales,
        week_close.stream_week_close,
        sales_streams.stream_late_line_routing,
        sales_streams.stream_daily_sales_deduped,
        labor_streams.stream_payroll_latest,
        labor_streams.stream_clock_payroll,
        labor_streams.stream_goal_status,
        transfer_streams.stream_transfer_match,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}

STAGES: dict[str, Job] = {
    stage.__name__: stage
    for stage in (
        stages.kpi_stage,
        stages.report_stage,
        stages.legacy_report_stage,
        stages.republish,
    )
}

MAINTENANCE_JOBS: dict[str, Job] = {
    command.__name__: command
    for command in (
        incremental.sync_weekly_sales,
        backfill.load_labor_archives,
        publishing.publish_changed_parts,
        publishing.published_report,
        publishing.publication_record,
    )
}

COMMANDS = JOBS | STAGES | MAINTENANCE_JOBS
