"""Transit analytics on Spark.

Turns raw bus GPS readings, turnstile taps, bike telemetry, trip extracts and
weather readings into validated Silver tables, Gold marts, reports and
data-quality results.  Every job is a composition of DataFrame operations so
Catalyst plans it as a whole and the same code runs on a laptop or a cluster.

Layout:

- ``functions``: Column expressions (time parsing, calendar, rounding, hashing).
- ``operators``: DataFrame -> DataFrame transforms (cleaning, facts, marts).
- ``sources``: reading and writing Bronze, Silver and Gold data.
- ``plans``: runnable jobs taking ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the cleaning and demand jobs.
"""

__version__ = "0.1.0"
