"""Jobs over single orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcredit.functions.rules import classifier
from trailcredit.operators import acquisition as acq
from trailcredit.operators import orders as O
from trailcredit.plans.web import events, rules, session_summary
from trailcredit.sources.sinks import run_target, stored_step, write_table


def order_ledger(spark: SparkSession, root: str, unnamed: str | None = None) -> DataFrame:
    """Every order once, with its revenue and the channel of the session that placed it.

    Purchases without a usable transaction id can't be told apart. They are
    stored in the table ``unnamed``, so that their revenue can be followed up.
    """
    rows = stored_step(O.purchases(events(spark, root)))
    nameless = rows.where(F.col("transaction_id").isNull()).drop("transaction_id")
    write_table(nameless, unnamed or run_target(spark, "trailcredit/purchases_without_order", root))
    ledger = O.orders(rows)
    summary = session_summary(spark, root, days=None).where(F.col("session_id").isNotNull())
    channels = acq.with_channel(summary, classifier(rules(spark, root), "default")).select("ga_client_id", "session_id", "channel")
    return ledger.join(channels, ["ga_client_id", "session_id"], "left").select(
        "transaction_id", "ordered_at", "ga_client_id", "session_id", "channel", "revenue", "copies", "conflict"
    )
