from __future__ import annotations

import pytest

from bintally.session import run_concurrently, enable_skew_join_splitting
from tests.support import session_settings

FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def test_run_concurrently_returns_results_in_order(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_skew_join_splitting_is_enabled_unless_already_configured(spark):
    with session_settings(spark, {FORCE_SKEW_JOIN_CONF: "false"}):
        enable_skew_join_splitting(spark)
        assert spark.conf.get(FORCE_SKEW_JOIN_CONF) == "false"

        spark.conf.unset(FORCE_SKEW_JOIN_CONF)
        enable_skew_join_splitting(spark)
        assert spark.conf.get(FORCE_SKEW_JOIN_CONF) == "true"
