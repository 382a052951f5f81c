"""Helpers for inspecting physical plans and overriding the Spark session configuration."""

import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as untruncated text."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def get_shuffled_columns(plan):
    """Return the set of input column names for each shuffle in a plan."""
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@contextmanager
def plans_written():
    """Capture the plans of all batch and streaming writes in the block, from any thread.

    A job's result is just a read of its output table, so that plan omits the job's transformations.
    """
    plans = []

    def patch_writer(writer_cls):
        original_init = writer_cls.__init__

        def capture_plan(self, df):
            analyzed_plan = df._jdf.queryExecution().analyzed()
            plans.append(
                analyzed_plan.toString() if df.isStreaming else get_physical_plan(df)
            )
            original_init(self, df)

        return patch.object(writer_cls, "__init__", capture_plan)

    with patch_writer(DataFrameWriter), patch_writer(DataStreamWriter):
        yield plans


def assert_scalable(plan, *, calls_python=False):
    """Assert that a plan has no cross joins, nested loop joins or row-at-a-time Python UDFs.

    The plan must contain Python operators if and only if ``calls_python`` is true.
    """
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "Join Cross" not in plan
    assert bool(re.search("Python|InArrow|InPandas", plan)) == calls_python
    assert "BatchEvalPython" not in plan


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
