"""How many rows the steps of an executed plan made."""

from __future__ import annotations

from pyspark.sql import DataFrame


def rows_made(df: DataFrame, kind: str) -> int:
    """Rows that all steps of this kind made to compute ``df``; what was stored before is not counted."""
    df.collect()
    made, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            made += node.metrics().apply("numOutputRows").value() if name == kind else 0
            children = node.children()
            nodes += [children.apply(i) for i in range(children.size())]
    return made
