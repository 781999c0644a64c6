"""DataFrame size estimates from query plan statistics, used to choose execution strategies.

A DataFrame is within a size limit if either its input files or Spark's estimate of its output are.
No Spark job is triggered. Sources of unknown size, such as database tables, exceed every limit.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_NARROW_PLAN_NODES = {"Project", "Filter", "SubqueryAlias", "View"}

# Sorting rows costs several times as much as reading them.
_TASKS_PER_SPLIT = 4


def is_broadcastable(df: DataFrame, parts: int = 1) -> bool:
    """Whether the frame is within `spark.sql.autoBroadcastJoinThreshold`, and may be broadcast.

    With `parts`, the question is asked of each of that many even parts of the frame.
    """
    return _is_within_size_limit(
        df, _get_sql_conf(df).autoBroadcastJoinThreshold() * parts
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether `df` is broadcastable and small enough for Spark to read in a single task.

    The single-task limit is `spark.sql.files.openCostInBytes`, below which a scan is never split.
    """
    return _is_within_size_limit(df, _single_task_max_bytes(df))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for a sort: one per shuffle partition, or fewer for small input."""
    task_count = (
        _TASKS_PER_SPLIT
        * _estimate_scan_bytes(df)
        // max(_single_task_max_bytes(df), 1)
    )
    return max(1, min(task_count, get_shuffle_partitions(df.sparkSession)))


def estimate_split_count(df: DataFrame) -> int:
    """Estimate the number of full input splits in `df`, or return 0 if its size is unknown."""
    scan_bytes = _estimate_scan_bytes(df)
    conf = _get_sql_conf(df)
    return (
        scan_bytes // conf.filesMaxPartitionBytes()
        if scan_bytes < conf.defaultSizeInBytes()
        else 0
    )


def saturates_cluster(df: DataFrame) -> bool:
    """Return whether `df` is large enough to give every core a full input split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return not _is_within_size_limit(
        df, cores * _get_sql_conf(df).filesMaxPartitionBytes()
    )


def is_simple_scan(df: DataFrame) -> bool:
    """Return whether `df` only projects and filters one table, making it cheap to recompute."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in _NARROW_PLAN_NODES:
        node = node.child()
    # A micro-batch appears as a leaf node, but hides the computation of its streaming query.
    return node.children().isEmpty() and node.nodeName() != "LogicalRDD"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _is_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    if _estimate_scan_bytes(df) <= max_bytes:
        return True
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes


def _estimate_scan_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def _single_task_max_bytes(df: DataFrame) -> int:
    conf = _get_sql_conf(df)
    return min(conf.autoBroadcastJoinThreshold(), conf.filesOpenCostInBytes())


def _get_sql_conf(df: DataFrame) -> JavaObject:
    """Return the session's SQLConf, which parses sizes such as '10MB' into bytes."""
    return df.sparkSession._jsparkSession.sessionState().conf()
