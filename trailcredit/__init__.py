"""Web analytics and marketing attribution as Spark DataFrame jobs.

The package turns a nested clickstream export into sessions, assigns each
session a marketing channel with ordered rules kept in a table, reports
traffic by source and channel, builds the conversion path behind every
converting session and shares out the credit with rule-based, Markov and
Shapley attribution models.

Layout:

* ``sources``   readers for the event export, exported paths and rule tables,
                plus the partitioned sinks the jobs write to.
* ``functions`` Column-level building blocks (parameter lookup, rules,
                per-journey weight arrays).
* ``operators`` DataFrame -> DataFrame transformations.
* ``plans``     end-to-end jobs that read a table folder and return a result.
* ``streaming`` Structured Streaming versions of the session, channel report,
                path and attribution jobs.
"""

__all__ = ["schema"]
