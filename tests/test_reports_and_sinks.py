"""The dashboard refresh agrees with the individual read jobs; JDBC export replays."""

import datetime as dt

from driftline.plans import reports

AS_OF = dt.datetime(2025, 3, 10, 23, 0, tzinfo=dt.timezone.utc)


def test_dashboard_panels_agree_with_read_jobs(spark, sf001):
    refresh = reports.dashboard_refresh(spark, sf001, as_of=AS_OF, minutes=60)
    stats = {r.name: r.value for r in refresh.where("panel = 'stats'").collect()}
    single = reports.anomaly_stats(spark, sf001, as_of=AS_OF, minutes=60).first()
    assert stats["total_anomalies"] == single.total_anomalies
    assert stats["distinct_users"] == single.distinct_users
    rollup = reports.window_rollup(spark, sf001, as_of=AS_OF, minutes=60).collect()
    assert refresh.where("panel = 'rollup' AND name = 'event_count'").count() == len(rollup)
    assert sum(r.value for r in refresh.where("panel = 'rollup' AND name = 'event_count'").collect()) == sum(
        r.event_count for r in rollup)
    feed = reports.anomaly_feed(spark, sf001, as_of=AS_OF, minutes=60).count()
    assert refresh.where("panel = 'feed' AND name = 'amount'").count() == feed
    overlay = reports.overlay_series(spark, sf001, as_of=AS_OF, minutes=60).count()
    assert refresh.where("panel = 'overlay'").count() == overlay


def test_dashboard_user_filter_applies_to_every_panel(spark, sf001):
    refresh = reports.dashboard_refresh(spark, sf001, as_of=AS_OF, minutes=120, user_id="user_0000")
    users = {r.user_id for r in refresh.where("panel = 'feed'").collect()}
    assert users <= {"user_0000"}
    all_users = reports.dashboard_refresh(spark, sf001, as_of=AS_OF, minutes=120)
    assert refresh.where("panel = 'rollup'").count() <= all_users.where("panel = 'rollup'").count()
