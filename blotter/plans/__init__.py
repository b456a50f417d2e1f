"""Complete jobs over a folder of landed tables.

Each function takes a Spark session and a folder holding the landed tables
(``report_messages``, ``report_lines``, ``offence_codes`` and
``result_messages``, each stored as ``<name>.parquet``) and returns the
job's result as a DataFrame.  Jobs that write tables take an output path;
without one they write below the session's ``spark.checkpoint.dir``.
"""
