"""Inter-site transfer lines and the filters that determine which count toward case volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.columns import SITE, WEEK
from percase.config import ReportConfig
from percase.functions.dates import date_key, date_key_of
from percase.functions.numbers import finite, sum_columns, sum_columns_or_zero
from percase.functions.text import not_null_and_not_in, normalize_code
from percase.operators.joins import Dimension, star_join
from percase.operators.network import RECEIVER, SENDER
from percase.sources.tables import Tables

SHIPMENT_KEY = "reference_number"
TRANSFER_AMOUNTS = ["line_count", "transfer_cases"]


def transfer_amounts(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the shipment key, ``extra_columns``, ``line_count`` and ``transfer_cases``."""
    return lines.select(
        SHIPMENT_KEY,
        *extra_columns,
        F.lit(1).cast("long").alias("line_count"),
        finite("receive_quantity").alias("transfer_cases"),
    )


def ship_date_calendar(tables: Tables) -> DataFrame:
    """Return the calendar keyed by ``ship_date``, the transfer system's yyyymmdd integer.

    The join key is derived on the calendar side, so invalid ship dates simply don't match.
    """
    calendar = tables["dim_time"].select("cal_date", WEEK).distinct()
    return calendar.withColumn("ship_date", date_key("cal_date"))


def ships_in_closed_week(config: ReportConfig) -> Column:
    """Check whether the ship date is between the report's first day and the last closed day."""
    start_key = date_key_of(config.first_week)
    end_key = date_key_of(config.last_closed_day)
    return F.col("ship_date").between(start_key, end_key)


def is_from_main_site(config: ReportConfig) -> Column:
    """Check whether the sender exactly matches a main site code."""
    return F.col(SENDER).isin(*config.sites)


def is_inter_site_transfer() -> Column:
    """Check whether the receiver differs from the sender."""
    return F.col(RECEIVER) != F.col(SENDER)


def is_included_commodity(config: ReportConfig) -> Column:
    """Check whether the commodity, which is stored space-padded, is non-null and not excluded."""
    return not_null_and_not_in(F.rtrim("commodity"), config.excluded_commodities)


def is_included_product_class(config: ReportConfig) -> Column:
    """Check whether the product class is non-null and not excluded."""
    return not_null_and_not_in("product_class", config.excluded_product_classes)


def outbound_amounts(tables: Tables, config: ReportConfig) -> DataFrame:
    """Return the transfer amounts credited to the sending site, with their ship week."""
    headers = _filter_outbound_headers(tables["transfer_header"], config).select(
        SHIPMENT_KEY, "ship_date", SITE
    )
    dimensions = [
        _product_dimension(tables, config),
        Dimension(headers, SHIPMENT_KEY),
        _ship_week_dimension(tables),
    ]
    lines = transfer_amounts(tables["transfer_detail"], "product")
    return star_join(lines, dimensions, additive=TRANSFER_AMOUNTS)


def outbound_amounts_from_joined(
    lines: DataFrame, tables: Tables, config: ReportConfig
) -> DataFrame:
    """Compute :func:`outbound_amounts` from lines already joined to their headers."""
    amounts = transfer_amounts(
        _filter_outbound_headers(lines, config), "product", "ship_date", SITE
    )
    dimensions = [_ship_week_dimension(tables), _product_dimension(tables, config)]
    return star_join(
        amounts.drop(SHIPMENT_KEY), dimensions, TRANSFER_AMOUNTS, few_values=[SITE]
    )


def build_network_shipments(tables: Tables) -> DataFrame:
    """Return one row per inter-site shipment that has lines, with normalized site codes.

    Lines are pre-aggregated, so the join is one-to-one regardless of shipment size.
    """
    lines = transfer_amounts(tables["transfer_detail"])
    headers = tables["transfer_header"].withColumns(
        {site_column: normalize_code(site_column) for site_column in (SENDER, RECEIVER)}
    )
    shipment_totals = lines.groupBy(SHIPMENT_KEY).agg(*sum_columns(*TRANSFER_AMOUNTS))
    return shipment_totals.join(headers.filter(is_inter_site_transfer()), SHIPMENT_KEY)


def aggregate_lanes(tables: Tables) -> DataFrame:
    """Aggregate shipment, line and case counts per (sender, receiver) pair."""
    return (
        build_network_shipments(tables)
        .groupBy(SENDER, RECEIVER)
        .agg(
            F.count("*").alias("shipment_count"),
            *sum_columns_or_zero(*TRANSFER_AMOUNTS),
        )
    )


def _filter_outbound_headers(headers: DataFrame, config: ReportConfig) -> DataFrame:
    is_reportable = (
        ships_in_closed_week(config)
        & is_from_main_site(config)
        & is_inter_site_transfer()
    )
    return headers.filter(is_reportable).withColumnRenamed(SENDER, SITE)


def _product_dimension(tables: Tables, config: ReportConfig) -> Dimension:
    products = tables["product_master"].filter(
        is_included_commodity(config) & is_included_product_class(config)
    )
    return Dimension(products.select("product"), "product")


def _ship_week_dimension(tables: Tables) -> Dimension:
    return Dimension(
        ship_date_calendar(tables).select("ship_date", WEEK), "ship_date", bounded=True
    )
