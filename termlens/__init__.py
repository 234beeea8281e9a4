"""termlens: term-by-term analytics over personal-activity exports, on Spark.

The package turns raw exports (calendars, mailboxes, transcripts, location
history, bank ledgers, campus-card statements and viewing histories) of many
people into typed tables, aligns them with interval and geofence joins, and
computes per-term measures, weekday patterns, trends and correlations.

Layout:
    sources/    readers for the stored input tables and parsers for export files
    functions/  column expressions (time, geography, text)
    operators/  reusable DataFrame operators (interval join, geofence labels,
                recurrence expansion, statistics, keep-first dedup)
    plans/      the analytic and load jobs, each a DataFrame-returning function
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["__version__"]
__version__ = "0.2.0"
