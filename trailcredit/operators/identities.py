"""Joining identifiers that were seen together into persons.

Devices and customer ids are the nodes of a link table, and persons are its
connected components. Following links one by one would take as many turns as the
longest chain has links. Instead every node picks the lowest node among itself and its
neighbours in an order that is drawn anew each turn, nodes that picked the same one
become one node, and what is left of the links goes on. Each turn takes away a
fixed share of the nodes on average, whatever the graph looks like, so the turns grow with the
logarithm of the table.

A turn is an aggregation and two joins on distinct links. A shared device with a third of all
links combines before the shuffle, and adaptive execution splits it in the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcredit.sources.sinks import stored_step


def known(identifier: Column) -> Column:
    """The identifier, or NULL where it is empty or only white space."""
    return F.when(identifier.rlike(r"(?U)\S"), identifier)


def seen_together(events: DataFrame) -> DataFrame:
    """The distinct pairs of ``device`` and ``customer`` on event rows; one of the two may be NULL."""
    pairs = events.select(known(F.col("user_pseudo_id")).alias("device"), known(F.col("user_id")).alias("customer"))
    return pairs.where("device is not null or customer is not null").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``.

    ``component`` is one of the component's nodes, the same for all of them.
    Links of a node with itself and repeated links are fine.
    """
    turns: list[DataFrame] = []
    links = stored_step(links.select("a", "b").distinct())
    while not links.isEmpty():
        def place(node: Column) -> Column:
            return F.struct(F.xxhash64(node, F.lit(len(turns))).alias("place"), node.alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(place(F.col("b"))).alias("lowest"))
        picked = stored_step(lowest.select(F.col("a").alias("node"), F.least(place(F.col("a")), F.col("lowest"))["node"].alias("into")))
        turns.append(picked)
        left = picked.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        right = picked.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        moved = links.join(left, "a").join(right, "b").where("new_a <> new_b")
        links = stored_step(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    if not turns:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = turns.pop()
    while turns:  # backwards, so each join is as small as its turn was
        later = found.select(F.col("node").alias("into"), F.col("into").alias("last"))
        found = turns.pop().join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    return found.withColumnRenamed("into", "component")


def persons(pairs: DataFrame) -> DataFrame:
    """``(kind, identifier, person_id)`` for every identifier in ``(device, customer)`` rows.

    A person is named after their smallest customer id, or their smallest device if they never logged in.
    """
    device, customer = (F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("identifier")) for kind in ("device", "customer"))
    links = pairs.where("device is not null and customer is not null")
    # one text per node; the kind's letter keeps equal texts of both kinds apart
    grouped = components(links.select(F.concat(F.lit("d"), "device").alias("a"), F.concat(F.lit("c"), "customer").alias("b")))
    linked = grouped.select(
        F.when(F.startswith("node", F.lit("c")), "customer").otherwise("device").alias("kind"), F.substring("node", 2, 2**31 - 1).alias("identifier"), "component"
    )
    names = linked.groupBy("component").agg(F.min(F.when(F.col("kind") == "customer", F.col("identifier"))).alias("name"))
    named = linked.join(names, "component").select("kind", "identifier", F.concat(F.lit("customer:"), "name").alias("person_id"))
    single = pairs.select(F.explode(F.array(device, customer)).alias("x")).select("x.*").where("identifier is not null").distinct().join(named, ["kind", "identifier"], "left_anti")
    return named.unionByName(single.select("kind", "identifier", F.concat("kind", F.lit(":"), "identifier").alias("person_id")))
