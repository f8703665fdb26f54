"""DataFrame size estimates from query plan statistics, without running a Spark job."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from cratecast.session import clamp_task_count

SOURCE_BYTES_PER_TASK = 2 * 1024 * 1024
NARROW_PLAN_NODES = {"Project", "Filter", "Generate", "Union", "SubqueryAlias"}


def _plan_size_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file-backed table is the size of its files."""
    return _plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def source_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the source tables that a DataFrame reads."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def is_plain_scan(rows: DataFrame) -> bool:
    """Check whether the plan has only scans and narrow transformations, so sampling it recomputes nothing expensive."""
    stack = [rows._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        children = node.children()
        if children.size() and node.nodeName() not in NARROW_PLAN_NODES:
            return False
        stack += [children.apply(index) for index in range(children.size())]
    return True


def estimate_task_count(*inputs: DataFrame) -> int:
    """Estimate the task count for a stage that fans out its input, which Spark would otherwise under-parallelize."""
    return clamp_task_count(
        inputs[0].sparkSession, sum(map(source_bytes, inputs)) // SOURCE_BYTES_PER_TASK
    )
