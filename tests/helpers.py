import datetime as dt

from driftline.schemas import LANDED_EVENT

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """An aware UTC instant from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def events_df(spark, rows):
    """Landed events from (event_id, user_id, 'time', amount) tuples; other columns filled."""
    full = [
        (eid, user, at(t) if t else None, amount, "NYC", "dev_00000000", False, at("2024-01-02 00:00:00"))
        for eid, user, t, amount in rows
    ]
    return spark.createDataFrame(full, LANDED_EVENT)


def metric_log_df(spark, rows):
    """Metric log rows from (user, 'start', count, mean, stddev, max, 'inserted', batch)."""
    schema = ("window_start timestamp, window_end timestamp, user_id string, event_count int, "
              "mean_amount double, stddev_amount double, max_amount double, inserted_at timestamp, batch_id long")
    full = [
        (at(s), at(s) + dt.timedelta(minutes=5), u, c, m, sd, mx, at(ins), b)
        for u, s, c, m, sd, mx, ins, b in rows
    ]
    return spark.createDataFrame(full, schema)


def anomaly_log_df(spark, rows):
    """Anomaly rows from ('time', user, amount, z, mean, stddev, 'inserted', batch)."""
    schema = ("event_time timestamp, user_id string, amount double, z_score double, window_mean double, "
              "window_stddev double, location string, device_id string, inserted_at timestamp, batch_id long")
    full = [(at(t), u, a, z, m, sd, None, None, at(ins), b) for t, u, a, z, m, sd, ins, b in rows]
    return spark.createDataFrame(full, schema)


def aware(value: dt.datetime) -> dt.datetime:
    """A collected timestamp (naive, in the local zone) as an aware UTC instant."""
    return value.astimezone(UTC) if value is not None else None
