"""SparkSession and query plan helpers for tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session in a time zone far from UTC.

    Codegen fallback is disabled so that generated code that fails to compile raises an error.
    """
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.codegen.fallback", "false")
        .config("spark.checkpoint.dir", str(base_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of `df.explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def sum_operator_metric(df: DataFrame, operator: str, metric: str) -> int:
    """Execute `df` and sum `metric` over all physical plan nodes named `operator`."""

    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == operator else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
