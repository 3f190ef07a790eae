"""Cluster configuration takes precedence over the library's session defaults."""

import pytest

from ledgerwing.session import DEFAULT_SETTINGS, build_session, settings

TIME_ZONE_KEY = "spark.sql.session.timeZone"


def test_defaults_apply_only_to_unset_keys(spark):
    assert {key: spark.conf.get(key) for key in DEFAULT_SETTINGS} == DEFAULT_SETTINGS
    with settings(spark, {TIME_ZONE_KEY: "Asia/Tokyo"}):
        assert build_session().conf.get(TIME_ZONE_KEY) == "Asia/Tokyo"


def test_overridden_settings_are_restored_after_exception(spark):
    overrides = {TIME_ZONE_KEY: "Asia/Tokyo", "spark.sql.pivotMaxValues": "5"}
    with pytest.raises(ZeroDivisionError), settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["UTC", None]
