"""Looking up values in an event's parameter bag.

A bag is an ``array<struct<key, value>>`` in collection order. The value of
a parameter is the slot of the *first* entry whose key equals the name
exactly; a NULL or empty bag, or a missing key, gives NULL. Later duplicate
keys are ignored. Integer parameters read only ``int_value``: text sent in
the string slot does not count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_PARAMS = ("source", "medium", "campaign", "name")
INT_PARAMS = ("ga_session_id", "entrances", "ignore_referrer")


def param_keys(params: Column) -> Column:
    """The keys of a bag, in order; compute once per row and reuse."""
    return F.transform(params, lambda p: p["key"])


def param_entry(params: Column, keys: Column, key: str) -> Column:
    """First entry of ``params`` with ``key``; NULL when there is none."""
    # array_position is 1-based and 0 when absent; get() is NULL out of range.
    return F.get(params, F.array_position(keys, F.lit(key)) - F.lit(1))


def param_string(params: Column, keys: Column, key: str) -> Column:
    return param_entry(params, keys, key)["value"]["string_value"]


def param_int(params: Column, keys: Column, key: str) -> Column:
    return param_entry(params, keys, key)["value"]["int_value"]


def session_key(visitor: Column, ga_session_id: Column) -> Column:
    """``visitor.ga_session_id``; NULL if either part is NULL."""
    return F.concat(visitor, F.lit("."), ga_session_id.cast("string"))
