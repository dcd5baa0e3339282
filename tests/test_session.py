"""Tests for temporary Spark configuration overrides."""

from casechatter.session import settings

NAME = "spark.sql.files.maxRecordsPerFile"


def test_config_overrides_can_exit_in_any_order(spark):
    first_override = settings(spark, {NAME: 1})
    second_override = settings(spark, {NAME: 2})
    first_override.__enter__()
    second_override.__enter__()
    first_override.__exit__(None, None, None)
    assert spark.conf.get(NAME) == "2"
    second_override.__exit__(None, None, None)
    assert spark.conf.get(NAME, None) is None
