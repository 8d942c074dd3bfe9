"""Plan shapes the jobs rely on at scale: one parse per row, partial top-1, no products, no Python."""

from fleetwx.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_chain_stays_in_the_jvm_without_products(spark, sf001):
    plan = _plan(jobs.charging_signals_view(spark, sf001))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython"):
        assert operator not in plan


def test_clean_weather_parses_each_payload_once_and_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.stage_weather(spark, sf001))
    assert plan.count("parseJson(") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_checks_and_reports_parse_each_payload_once(spark, sf001):
    for name in ("run_checks", "failing_weather_rows", "check_weather_temperature", "parse_weather",
                 "reject_error_payloads", "fleet_batch_rejections", "read_fleet_json"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert plan.count("parseJson(") == 1, name
