"""Plan shape: no Python UDF, one JSON parse per row, pruned partitions."""

from eventlake.plans import messages
from oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_routing_has_one_parse_and_no_python(spark):
    plan = _plan(messages.routed(spark, data_dir("sf0.001")).select("route", "error_code"))
    assert plan.count("parseJson") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
