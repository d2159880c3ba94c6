"""Parsers for hand-edited JSON goal files of the form ``{period: {site: {metric: value}}}``.

A period label is either the first week of a four- or five-week period, or a year. Other labels,
such as ``YTD``, are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.columns import GOALS, SITE
from percase.functions import json_text
from percase.functions.arrays import bind, first_non_null, deduplicate_keep_last, record
from percase.functions.building import built_once
from percase.functions.dates import parse_date
from percase.functions.numbers import parse_decimal
from percase.functions.text import normalize_code, strip
from percase.sources.parsed_files import parse_files, build_parse_result

# JSON keys of the three cost-per-case goals.
GOAL_METRICS = [
    "raw_labor_cost/case_goal",
    "labor_cost_with_pto/case_goal",
    "loaded_labor_cost/case_goal",
]


def period_kind(label: Column) -> Column:
    """Classify a trimmed label as ``year`` (four digits), ``date`` (a valid date) or ``other``."""
    return (
        F.when(strip(label).rlike(r"^\d{4}\z"), "year")
        .when(parse_date(label).isNotNull(), "date")
        .otherwise("other")
    )


def classify_period_strict(label: Column) -> Column:
    """Classify a label by the legacy rule: ``year`` (any four chars), ``date`` or ``error``."""
    return (
        F.when(F.length(label) == 4, "year")
        .when(parse_date(label).isNotNull(), "date")
        .otherwise("error")
    )


def extract_period_keys(documents: DataFrame) -> DataFrame:
    """Return distinct top-level keys (``raw_label``) for each goal file that is a JSON object."""
    keys = F.array_distinct(F.json_object_keys(json_text.document(F.col("file_text"))))
    return _goal_files(documents).select("file_id", F.explode(keys).alias("raw_label"))


def parse_goal_files(
    documents: DataFrame, *, strict_periods: bool = False
) -> DataFrame:
    """Parse the goal files in ``labor_documents``.

    Returns parsed files (see :mod:`percase.sources.parsed_files`), each deduplicated to the last
    entry per period and site. Entries keep all their ``metrics`` as JSON, regardless of name. With
    ``strict_periods``, the job fails if :func:`classify_period_strict` marks a label as ``error``.
    """
    return parse_files(_goal_files(documents), _parse_goal_file(strict_periods))


def with_goal_columns(entries: DataFrame) -> DataFrame:
    """Replace ``metrics`` with the three goal columns. Missing or unparseable goals are null."""
    goal_columns = {
        goal: parse_decimal(F.col("metrics")[metric])
        for goal, metric in zip(GOALS, GOAL_METRICS, strict=True)
    }
    extracted = entries.withColumn(
        "metrics", json_text.extract_fields(F.col("metrics"), GOAL_METRICS)
    )
    return extracted.withColumns(goal_columns).drop("metrics")


def explode_metrics(entries: DataFrame, *id_columns: str) -> DataFrame:
    """Explode entries into one row per metric, with ``metric_name`` and ``metric_value``."""
    return entries.select(
        *id_columns, F.inline(json_text.parse_unique_members(F.col("metrics")))
    ).select(
        *id_columns,
        F.col("key").alias("metric_name"),
        parse_decimal("value").alias("metric_value"),
    )


def _goal_files(documents: DataFrame) -> DataFrame:
    return documents.filter(F.col("file_kind") == "goals")


@built_once
def _parse_goal_file(strict_periods: bool) -> Column:
    def parse_document(document: Column) -> Column:
        all_periods = F.transform(
            json_text.parse_unique_members(document),
            lambda member: _parse_period(member, strict_periods),
        )
        periods = F.filter(
            all_periods,
            lambda period: (period["kind"] != "other") & period["sites"].isNotNull(),
        )
        raw_entries = F.when(
            json_text.is_object(document), F.flatten(F.transform(periods, _entries))
        )
        return bind(raw_entries, lambda entries: build_result(entries, document))

    def build_result(raw_entries: Column, document: Column) -> Column:
        reason = (
            F.when(document.isNull(), "not valid JSON")
            .when(~json_text.is_object(document), "not a JSON object")
            .otherwise(first_non_null(F.transform(raw_entries, get_schema_error)))
        )
        site_entries = F.filter(raw_entries, lambda entry: entry[SITE].isNotNull())
        entries = deduplicate_keep_last(
            site_entries,
            lambda entry: record(period=entry["period_label"], site=entry[SITE]),
        )
        return build_parse_result("file_text", reason, entries, layout=F.lit("goals"))

    def get_schema_error(entry: Column) -> Column:
        message = F.format_string(
            "period %s is not an object of objects", entry["period_label"]
        )
        return F.when(~json_text.is_object(entry["metrics"]), message)

    return bind(json_text.document(F.col("file_text")), parse_document)


def _parse_period(member: Column, strict: bool) -> Column:
    key = member["key"]
    if strict:
        error = F.raise_error(
            F.format_string("goal period '%s' is no year and no date", key)
        )
        kind = classify_period_strict(key)
        kind = F.when(kind == "error", error).otherwise(kind)
    else:
        kind = period_kind(key)
    label = F.coalesce(parse_date(key).cast("string"), strip(key))
    return record(kind=kind, label=label, sites=member["value"])


def _entries(period: Column) -> Column:
    """Return a period's entries, or one placeholder with null metrics if it is not an object."""

    def build_entry(site: Column, metrics: Column) -> Column:
        label, kind = period["label"], period["kind"]
        return record(
            period_label=label, period_kind=kind, warehouse=site, metrics=metrics
        )

    null_string = F.lit(None).cast("string")
    site_entries = F.transform(
        json_text.parse_unique_members(period["sites"]),
        lambda member: build_entry(normalize_code(member["key"]), member["value"]),
    )
    return F.when(json_text.is_object(period["sites"]), site_entries).otherwise(
        F.array(build_entry(null_string, null_string))
    )
