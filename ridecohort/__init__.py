"""ridecohort: rider retention and usage analytics on Spark.

Tracks when each rider was first seen, averages trip durations per day and
route, flags riders who come back after 1, 3 or 7 days, and reports retention
rates, user flow, growth, data quality and station usage. Operators are
DataFrame-to-DataFrame functions; jobs run one day or a whole date range in one
plan, with Structured Streaming variants for incremental updates.
"""

__version__ = "0.1.0"
