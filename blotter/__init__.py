"""blotter: batch and streaming analytics over incident reports on Apache Spark.

Reports arrive as comma-separated lines, either as records of an input topic
(landed as a table of topic records) or as lines of CSV files dropped into an
incoming folder.  The library parses them, enriches them from an offence-code
lookup, and keeps two families of results:

* monthly statistics per (month, offence category, district), and
* district statistics per tumbling event-time window, with alerts when the
  share of index (serious) offences in a window passes a threshold.

Every result is a DataFrame built from the DataFrame API, so Catalyst plans it;
the streaming jobs in :mod:`blotter.streaming` reuse the same operators under
Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
