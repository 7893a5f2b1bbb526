"""User configuration takes precedence over library defaults."""

from girowatch.session import SQL_DEFAULTS, set_if_unset

TIME_ZONE_SETTING = "spark.sql.session.timeZone"


def test_defaults_apply_only_to_unset_config_keys(spark):
    session = spark.newSession()
    set_if_unset(session, SQL_DEFAULTS)
    assert {key: session.conf.get(key) for key in SQL_DEFAULTS} == {
        **SQL_DEFAULTS,
        TIME_ZONE_SETTING: spark.conf.get(TIME_ZONE_SETTING),
    }
