"""DuckDB SQL that states what some queries return, for tests.

Each query's SQL is its own file named for what it computes. Files that
start with ``,`` or ``SELECT`` are bodies that follow shared prefixes of
common table expressions: ``valid_journeys.sql`` for reports over exported
journeys, ``session_summary.sql`` for reports over sessions, and
``journey_pairs.sql`` after it for reports over the lookback pairs of
converting sessions. The SQL reads tables registered under their own names
(``web_events``, ``path_exports``, ``channel_rules``) and uses the queries'
default parameters.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

HERE = Path(__file__).parent

JOURNEY_REPORTS = (
    "path_exports_validation_report",
    "top_conversion_paths",
    "path_length_distribution",
    "time_to_conversion_distribution",
    "conversion_lag_by_channel",
    "assisted_conversions",
    "channel_cooccurrence",
    "markov_transitions",
    "attr_shapley",
)
PATH_STARTS = (
    ",\n       string_agg(strftime(make_timestamp(step_start), '%Y-%m-%d %H:%M:%S.%f'), ' > '\n"
    "                  ORDER BY step_start, is_journey, step_id NULLS FIRST) AS path_starts"
)
NO_CAMPAIGN = "CAST(NULL AS VARCHAR)"
PATHS = {"lookback": 30, "extra_columns": ""}
SESSION_REPORTS = {
    # name: (days scanned, rule set, campaign used by the rules, other format values)
    "traffic_acquisition": (30, "default", "ft.campaign", {}),
    "channel_report": (30, "default", "ft.campaign", {}),
    "channel_report_by_day": (30, "default", "ft.campaign", {}),
    "top_sources_per_channel": (30, "default", "ft.campaign", {}),
    "session_first_touch": (30, "default", "ft.campaign", {}),
    "report_reconciliation": (30, "default", "ft.campaign", {}),
    "session_channels": (90, "with_direct", NO_CAMPAIGN, {}),
    "conversion_paths": (90, "with_direct", NO_CAMPAIGN, PATHS),
    "conversion_paths_check": (90, "with_direct", NO_CAMPAIGN, {**PATHS, "extra_columns": PATH_STARTS}),
    "conversion_paths_with_lookback": (120, "with_direct", NO_CAMPAIGN, {**PATHS, "period": 90}),
    "conversion_paths_by_customer": (90, "with_direct", NO_CAMPAIGN, {**PATHS, "visitor": "user_id"}),
    "conversion_paths_custom_conversion": (
        90, "with_direct", NO_CAMPAIGN, {**PATHS, "conversion_event": "add_to_cart"}
    ),
    "conversion_paths_with_campaign": (90, "with_direct", "ft.campaign", PATHS),
    "journey_steps": (90, "with_direct", NO_CAMPAIGN, {"lookback": 30}),
}
# Bodies that render the path table from the lookback pairs.
PATH_BODIES = {
    "conversion_paths_check": "conversion_paths",
    "conversion_paths_with_lookback": "conversion_paths",
    "conversion_paths_by_customer": "conversion_paths",
    "conversion_paths_custom_conversion": "conversion_paths",
    "conversion_paths_with_campaign": "conversion_paths",
}
# Reports over the lookback pairs, which follow the session prefix.
PAIR_REPORTS = ("conversion_paths", "journey_steps", *PATH_BODIES)
# Statements of their own over the shards of a trailing window: name -> days.
WINDOW_QUERIES = {
    "session_touches": 30,
}
# Statements of their own over every shard, with no parameters.
WHOLE_TABLE_QUERIES = (
    "classify_traffic",
)
AS_OF = dt.date(2026, 12, 1)


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def reference_sql(as_of: dt.date = AS_OF) -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    out = {name: _read("valid_journeys") + _read(name) for name in JOURNEY_REPORTS}
    for name, (days, rule_set, campaign, extra) in SESSION_REPORTS.items():
        lo, hi = _window(as_of, days)
        extra = dict(extra)
        period_lo, _ = _window(as_of, extra.pop("period", days))
        values = {
            "lo": lo,
            "hi": hi,
            "period_lo": period_lo,
            "rule_set": rule_set,
            "campaign": campaign,
            "visitor": "user_pseudo_id",
            "conversion_event": "purchase",
            **extra,
        }
        pairs = _read("journey_pairs") if name in PAIR_REPORTS else ""
        body = _read(PATH_BODIES.get(name, name))
        out[name] = (_read("session_summary") + pairs + body).format(**values)
    for name, days in WINDOW_QUERIES.items():
        lo, hi = _window(as_of, days)
        out[name] = _read(name).format(lo=lo, hi=hi)
    for name in WHOLE_TABLE_QUERIES:
        out[name] = _read(name)
    return out


def _window(as_of: dt.date, days: int) -> tuple[str, str]:
    """First and last shard day of a trailing window that excludes ``as_of``."""
    return (as_of - dt.timedelta(days=days)).isoformat(), (as_of - dt.timedelta(days=1)).isoformat()
