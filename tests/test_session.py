"""Tests for Spark settings applied temporarily by a context manager."""

from contextlib import ExitStack

from casesift.session import SKEW_JOIN_SETTINGS, default_settings

(SETTING,) = SKEW_JOIN_SETTINGS


def test_setting_persists_until_last_overlapping_context_exits(spark):
    session = spark.newSession()
    with ExitStack() as first_context:
        first_context.enter_context(default_settings(session, SKEW_JOIN_SETTINGS))
        with default_settings(session, SKEW_JOIN_SETTINGS):
            first_context.close()
            assert session.conf.get(SETTING, None) == "true"
    assert session.conf.get(SETTING, None) is None


def test_explicit_session_setting_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(SETTING, "false")
    with default_settings(session, SKEW_JOIN_SETTINGS):
        assert session.conf.get(SETTING, None) == "false"
    assert session.conf.get(SETTING, None) == "false"
