"""Building small event and journey tables inside tests."""

from __future__ import annotations

import datetime as dt
import math

from trailcredit.schema import EVENTS, PATH_EXPORTS

UTC = dt.timezone.utc


def micros(text: str) -> int:
    t = dt.datetime.fromisoformat(text).replace(tzinfo=UTC)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def event(visitor, gsid, time, name, source=None, medium=None, campaign=None,
          ignore_referrer=None, revenue=None, extra_params=None, shard=None, user_id=None):
    """One event row in the export's nested layout (made up for tests)."""
    params = []
    if gsid is not None:
        params.append(("ga_session_id", (None, gsid, None, None)))
    for key, value in (("source", source), ("medium", medium), ("campaign", campaign)):
        if value is not None:
            params.append((key, (value, None, None, None)))
    if ignore_referrer is not None:
        params.append(("ignore_referrer", (None, ignore_referrer, None, None)))
    params.extend(extra_params or [])
    ts = micros(time)
    date = shard or time[:10].replace("-", "")
    ecommerce = (revenue, None, None) if revenue is not None else None
    return (date, ts, name, params, None, visitor, user_id, ecommerce, None, 1, None, None, "WEB")


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


def exports_df(spark, rows):
    """Rows of (journey_id, channels, hours, conversion, conversions, value)."""
    full = [
        (jid, dt.date(2026, 11, 1), dt.datetime(2026, 11, 1, tzinfo=UTC), ch, hr, conv, n, v)
        for jid, ch, hr, conv, n, v in rows
    ]
    return spark.createDataFrame(full, PATH_EXPORTS)


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
