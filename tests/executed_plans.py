"""Helpers for inspecting Spark's executed physical plans."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def get_executed_plan(df: DataFrame) -> JavaObject:
    """Execute the DataFrame and return the root node of its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def find_plan_nodes(node: JavaObject, class_name: str) -> Iterator[JavaObject]:
    """Yield the nodes of the given class at or below ``node``, including in AQE query stages."""
    node_class = node.getClass().getSimpleName()
    if node_class == class_name:
        yield node
    if node_class == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_class.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from find_plan_nodes(child, class_name)


def get_scan_metric(plan: JavaObject, column: str, metric: str) -> int:
    """Return a metric from the file scan that reads ``column``. Exactly one scan must match."""
    scans = find_plan_nodes(plan, "FileSourceScanExec")
    (scan,) = (node for node in scans if column in node.requiredSchema().fieldNames())
    return scan.metrics().apply(metric).value()
