"""Channel rules read from the rule table, on a row per precedence trap."""

import pytest
from pyspark.sql import functions as F

from trailcredit.functions.rules import classifier, load_rules
from trailcredit.sources.tables import read_channel_rules, table_path

# source, medium, campaign (already lower-cased where the rules see them),
# expected default channel, expected with_direct channel with NULL campaign.
CASES = [
    ("google", "cpc", "winter_shop", "shopping_paid", "search_paid"),
    ("google", "cpc", "brand", "search_paid", "search_paid"),
    ("bing", "cpm", None, "search_paid", "search_paid"),
    ("fb", "social_paid", None, "social_paid", "social_paid"),
    ("youtube", "paid_video", None, "video_paid", "video_paid"),
    ("adnet", "cpm", None, "display", "display"),
    ("adnet", "ppc", None, "other_paid", "other_paid"),
    ("google", "shopping", None, "shopping_organic", "shopping_organic"),
    ("reddit.com", "referral", None, "social_organic", "social_organic"),
    ("forum", "sm", None, "social_organic", "social_organic"),
    ("vimeo", "video", None, "video_organic", "video_organic"),
    ("youtube", "organic", None, "search_organic", "search_organic"),
    ("google", "email", None, "search_organic", "search_organic"),
    ("newsletter", "e-mail", "winter_shop", "email", "email"),
    ("mail.google.com", "referral", None, "email", "email"),
    ("partner", "affiliates", None, "affiliate", "affiliate"),
    ("fb", "referral", None, "referral", "referral"),
    ("radio", "audio", None, "audio", "audio"),
    ("crm", "sms", None, "sms", "sms"),
    ("app", "web_push", None, "mobile_push", "mobile_push"),
    ("app", "notification", None, "mobile_push", "mobile_push"),
    ("(direct)", "(none)", None, "(other)", "direct"),
    (None, None, None, "(other)", "direct"),
    ("adnet", "social_paid", None, "(other)", "(other)"),
    ("yahoo", None, None, "search_organic", "search_organic"),
]


@pytest.fixture(scope="module")
def rules(spark, sf001):
    return read_channel_rules(spark, table_path(sf001, "channel_rules"))


def test_every_rule_and_trap(spark, rules):
    df = spark.createDataFrame([c[:3] for c in CASES], "source string, medium string, campaign string")
    default = classifier(rules, "default")
    direct = classifier(rules, "with_direct")
    s, m, c = F.col("source"), F.col("medium"), F.col("campaign")
    got = df.select(
        default(s, m, c).alias("d"), direct(s, m, F.lit(None).cast("string")).alias("w")
    ).collect()
    assert [(r.d, r.w) for r in got] == [(c[3], c[4]) for c in CASES]


def test_rule_sets_end_with_a_catch_all(rules):
    for name in ("default", "with_direct", "custom"):
        loaded = load_rules(rules, name)
        assert loaded[-1].clauses == {}
        assert [r.order for r in loaded] == sorted(r.order for r in loaded)


def test_unknown_rule_set_is_an_error(rules):
    with pytest.raises(ValueError):
        load_rules(rules, "no_such_set")


def test_unusable_tests_never_hold(spark):
    # Made-up rule rows with the defects a hand-edited rule table can have.
    rows = [
        (1, "s", 1, "broken_op", 1, "medium", None, "cpc"),
        (2, "s", 2, "broken_field", 1, None, "equals", "cpc"),
        (3, "s", 3, "no_value", 1, "medium", "equals", None),
        (4, "s", 4, "loose", None, "medium", "equals", "never"),
        (5, "s", 4, "loose", 1, "medium", "equals", "cpc"),
        (6, "s", 5, "(other)", None, None, None, None),
    ]
    from trailcredit.schema import CHANNEL_RULES

    table = spark.createDataFrame(rows, CHANNEL_RULES)
    classify = classifier(table, "s")
    df = spark.createDataFrame([("x", "cpc", None), ("x", "cpm", None)], "s string, m string, c string")
    got = [r.ch for r in df.select(classify(F.col("s"), F.col("m"), F.col("c")).alias("ch")).collect()]
    assert got == ["loose", "(other)"]
