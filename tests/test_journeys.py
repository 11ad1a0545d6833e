"""Checking exported path strings, on made-up rows with every defect."""

from helpers import exports_df
from trailcredit.operators import journeys as J


def test_reasons_in_order(spark):
    rows = [
        ("ok", "a > b", "5 > 0", True, 1, 1.0),
        (None, "a", "0", True, 1, 1.0),
        ("count", "a > b", "0", True, 1, 1.0),
        ("upper", "Email > b", "1 > 0", True, 1, 1.0),
        ("space", "a  >  b", "1 > 0", True, 1, 1.0),
        ("empty", "", "0", True, 1, 1.0),
        ("rising", "a > b", "0 > 3", True, 1, 1.0),
        ("lastnz", "a > b", "5 > 2", True, 1, 1.0),
        ("text", "a > b", "x > 0", True, 1, 1.0),
        ("dup", "a", "0", True, 1, 1.0),
        ("dup", "a", "0", True, 1, 1.0),
        ("conf", "a", "0", True, 1, 1.0),
        ("conf", "b", "0", True, 1, 2.0),
        ("conf", "B", "0", True, 1, 3.0),
    ]
    parsed = J.parse_path_exports(exports_df(spark, rows)).collect()
    reasons = sorted((r.journey_id or "", r.reason or "ok") for r in parsed)
    assert reasons == sorted([
        ("ok", "ok"), ("", "null_id"), ("count", "count_mismatch"), ("upper", "bad_channel"),
        ("space", "bad_channel"), ("empty", "bad_channel"), ("rising", "bad_hours"),
        ("lastnz", "bad_hours"), ("text", "bad_hours"), ("dup", "ok"),
        ("conf", "conflict"), ("conf", "conflict"), ("conf", "bad_channel"),
    ])
    ok = [r for r in parsed if r.journey_id == "ok"][0]
    assert ok.path_channels == ["a", "b"] and ok.path_hours == [5, 0]
    bad = [r for r in parsed if r.journey_id == "upper"][0]
    assert bad.path_channels is None and bad.path_hours is None


def test_a_placeholder_id_on_many_rows_is_one_conflict_and_never_a_window(spark):
    # Made-up export where an empty placeholder id sits on many differing rows,
    # each also exported twice, next to ordinary journeys.
    hot = [("", "a", "0", True, 1, float(i)) for i in range(300)]
    rows = hot + hot + [(f"j{i}", "a > b", "1 > 0", True, 1, 1.0) for i in range(50)]
    parsed = J.parse_path_exports(exports_df(spark, rows))
    got = parsed.groupBy("journey_id", "reason").count().collect()
    by_id = {(r.journey_id if r.journey_id == "" else "j", r.reason or "ok"): 0 for r in got}
    for r in got:
        by_id[(r.journey_id if r.journey_id == "" else "j", r.reason or "ok")] += r["count"]
    assert by_id == {("", "conflict"): 300, ("j", "ok"): 50}
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
