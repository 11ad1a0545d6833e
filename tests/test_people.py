"""Persons and what starts with a visitor's first session, against brute force.

All ids and events are made up for the tests.
"""

import datetime as dt
import itertools
import random

from helpers import close, event, events_df, micros
from trailcredit.operators import identities as I
from trailcredit.operators import visitors as V
from trailcredit.operators.sequences import frequent_sequences

HOUR = 3_600_000_000


def day_of(us):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)).date()


def brute_force_persons(pairs):
    group = {}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for device, customer in pairs:
        nodes = [(kind, x) for kind, x in (("device", device), ("customer", customer)) if x is not None and x.strip()]
        for node in nodes:
            group.setdefault(node, node)
        if len(nodes) == 2:
            group[top(nodes[0])] = top(nodes[1])
    members = {}
    for node in group:
        members.setdefault(top(node), []).append(node)
    return {(kind, x): ":".join(min(members[top((kind, x))])) for kind, x in group}


def persons_of(spark, pairs):
    rows = [event(device, 1, "2026-11-01 10:00:00", "page_view", user_id=customer) for device, customer in pairs]
    found = I.persons(I.seen_together(events_df(spark, rows))).collect()
    assert len({(r[0], r[1]) for r in found}) == len(found)
    return {(r["kind"], r["identifier"]): r["person_id"] for r in found}


def test_persons_match_brute_force(spark):
    rng = random.Random(4)
    pairs = [(rng.choice([None, "", " \t", " ", *map(str, range(60))]), rng.choice([None, "  ", *map(str, range(40, 90))])) for _ in range(45)]
    chain = [pair for k in range(70) for pair in ((f"link{k}", f"id{k}"), (f"link{k + 1}", f"id{k}"))]
    hot = [("shared device", f"user{k}") for k in range(50)]
    pairs += chain + hot + [("same", "other"), ("else", "same"), ("É", None), (None, "z"), ("\U0001f600", "￮"), ("\U0001f600", "\U0001f601")]
    assert persons_of(spark, pairs + pairs[:20]) == brute_force_persons(pairs)


def test_persons_without_links(spark):
    assert persons_of(spark, []) == {}
    assert persons_of(spark, [("a", None), (None, "a")]) == {("device", "a"): "device:a", ("customer", "a"): "customer:a"}


def made_up_sessions(spark, n=300):
    """Rows ``person_id, ga_client_id, session_id, start_us, channel, conversions, value`` with ties and NULL session ids."""
    rng = random.Random(9)
    start = micros("2026-08-31 00:00:00")
    rows = []
    for k in range(n):
        visitor = rng.randrange(40)
        session = None if rng.random() < 0.1 else f"s{k}"
        at = start + rng.choice([rng.randrange(80 * 24) * HOUR, 5 * HOUR, rng.randrange(80 * 24 * HOUR)])
        rows.append((f"p{visitor // 2}", f"v{visitor}", session, at, rng.choice(["ads", "mail", "direct"]), int(rng.random() < 0.15), float(rng.randrange(9))))
    return rows, spark.createDataFrame(rows, "person_id string, ga_client_id string, session_id string, start_us long, channel string, conversions long, value double")


def firsts(rows, key, *ties):
    """Each key's earliest row; rows that tie in everything may differ in their channel."""
    out = {}
    for row in rows:
        place = (row[3], *[(row[i] is None, row[i] or "") for i in ties], row[4])
        if row[key] not in out or place < out[row[key]][0]:
            out[row[key]] = (place, row)
    return {k: row for k, (_, row) in out.items()}


def test_value_by_cohort(spark):
    rows, df = made_up_sessions(spark)
    expected = {}
    for person, first in firsts(rows, 0, 1, 2).items():
        own = [r for r in rows if r[0] == person]
        month = day_of(first[3]).replace(day=1)
        e = expected.setdefault((month, first[4]), [0, 0, 0.0, 0.0])
        e[0], e[1] = e[0] + 1, e[1] + any(r[5] for r in own)
        for k, days in ((2, 30), (3, 90)):
            e[k] += sum(r[6] for r in own if r[3] - first[3] < days * 24 * HOUR)
    for (month, _), e in expected.items():
        after = (month + dt.timedelta(days=32)).replace(day=1)
        for k, days in ((2, 30), (3, 90)):
            e[k] = e[k] if after + dt.timedelta(days=days) <= dt.date(2026, 10, 31) else None
    found = {(r[0], r[1]): list(r)[2:] for r in V.value_by_cohort(df, dt.date(2026, 10, 31)).collect()}
    assert found == expected and {e[2] is None for e in found.values()} == {True, False}


def test_conversion_curve_of_a_hand_worked_table(spark):
    # hours watched: 1 (bought), 2 (not), 2 (bought), 5 (not), 5 (bought)
    rows = []
    for who, hours, bought in (("a", 1, 1), ("b", 2, 0), ("c", 2, 1), ("d", 5, 0), ("e", 5, 1)):
        first = 10 * HOUR - (0 if bought else hours * HOUR)
        rows.append((who, "1", first, "ads", 0))
        if bought:
            rows += [(who, "2", first + hours * HOUR + 5, "mail", 1), (who, "3", first + 9 * HOUR, "mail", 1)]
    df = spark.createDataFrame(rows, "ga_client_id string, session_id string, start_us long, channel string, conversions long")
    found = sorted(map(tuple, V.time_to_first_conversion(df, 10 * HOUR).collect()))
    assert [r[:4] for r in found] == [("ads", 1, 5, 1), ("ads", 2, 4, 1), ("ads", 5, 2, 1)]
    assert all(close(r[4], share) for r, share in zip(found, (0.2, 0.4, 0.7)))


def test_weekly_returns(spark):
    rows, df = made_up_sessions(spark)
    as_of = dt.date(2026, 11, 15)
    monday = lambda us: day_of(us) - dt.timedelta(days=day_of(us).weekday())
    first = firsts(rows, 1, 2)
    cohorts = {}
    for who, row in first.items():
        cohorts.setdefault((monday(row[3]), row[4]), []).append(who)
    expected = {}
    for (week, channel), who in cohorts.items():
        later = 0
        while week + dt.timedelta(days=7 * later + 6) < as_of:
            back = {r[1] for r in rows if r[1] in who and monday(r[3]) == week + dt.timedelta(days=7 * later)}
            expected[week, channel, later] = (len(who), len(back), len(back) / len(who))
            later += 1
    assert {tuple(r)[:3]: tuple(r)[3:] for r in V.weekly_returns(df, as_of).collect()} == expected


def test_sequences_match_enumeration(spark):
    rng = random.Random(3)
    rows = [([rng.choice("aabbcd") for _ in range(rng.randrange(1, 7))], rng.random() < 0.3) for _ in range(150)]
    counts = {}
    for path, conversion in rows:
        for found in {x for k in range(2, len(path) + 1) for x in itertools.combinations(path, k)}:
            n, c = counts.get(found, (0, 0))
            counts[found] = (n + 1, c + conversion)
    share = sum(c for _, c in rows) / len(rows)
    expected = {" > ".join(s): (len(s), n, c) for s, (n, c) in counts.items() if n >= 12}
    df = spark.createDataFrame(rows, "path_channels array<string>, conversion boolean")
    found = {r["sequence"]: r for r in frequent_sequences(df, 0.08, 10).collect()}
    assert {k: (r["length"], r["journeys"], r["converting"]) for k, r in found.items()} == expected and len(expected) > 10
    assert all(close(r["lift"], r["converting"] / r["journeys"] / share) for r in found.values())
    never = frequent_sequences(df.withColumn("conversion", df.conversion & False), 0.08, 10)
    assert {r["lift"] for r in never.collect()} == {None} and frequent_sequences(df.where("false")).collect() == []
