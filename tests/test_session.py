"""Test the SparkSession helpers."""

import pytest

from claimspark.session import build_session, run_concurrently, temporary_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_existing_session_config_overrides_library_defaults(spark):
    with temporary_settings(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        assert build_session().conf.get(BROADCAST_THRESHOLD_KEY) == "1k"


def test_temporary_settings_restores_config_on_error(spark):
    keys = (BROADCAST_THRESHOLD_KEY, "spark.sql.files.maxRecordsPerFile")
    original_values = [spark.conf.get(key, None) for key in keys]
    with pytest.raises(OSError), temporary_settings(spark, dict.fromkeys(keys, "7")):
        raise OSError
    assert [spark.conf.get(key, None) for key in keys] == original_values


def test_run_concurrently_preserves_order_and_finishes_all_actions_before_raising(
    spark,
):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(spark.range(5).count())]
        )
    assert completed == [5]
