"""farebox: daily transit ridership on Apache Spark.

Feeds of daily passenger counts arrive in differently shaped forms (a wide
JSON feed with one column per mode, a CSV feed of terminal counts, and a
station-level report stream).  farebox lands them, conforms them into one
long daily table, loads that table idempotently with change detection and a
yearly rollup, and answers the dashboard's analytical questions over it.

Every operator is a plain function from DataFrames to a DataFrame, so that
Catalyst sees one declarative plan per query.
"""

__version__ = "0.1.0"
