"""Tests for the session settings used to rewrite corrected months without buffering rows. Test data is synthetic."""

from __future__ import annotations
from gatecast.session import with_settings
from tests.building import session_settings
from tests.comparing import assert_rows_equal


def test_with_settings_inherits_config_without_mutating_session(spark):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    inherited_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.gatecast.broadcastBytes": "5",
    }
    with session_settings(spark, inherited_conf):
        df = with_settings(spark.range(2), {max_writers_key: "3"})
    assert {
        **inherited_conf,
        max_writers_key: "3",
    }.items() <= df.sparkSession.conf.getAll.items()
    assert spark.conf.get(max_writers_key) == "0"
    assert_rows_equal(df, [(0,), (1,)])
