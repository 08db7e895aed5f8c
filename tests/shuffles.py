"""Helpers for reading scan and shuffle metrics from a query's executed plan."""

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows written by its shuffles."""
    return _sum_plan_metric(df, "ShuffleExchangeExec", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows read by its file scans."""
    return _sum_plan_metric(df, "FileSourceScanExec", "numOutputRows")


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node_type == operator else 0
        )
        children = node.children()
        return node_value + sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
