"""relayline: batch and streaming data integration on Spark DataFrames.

The package loads delimited text, JSON lines, JDBC and catalog tables; types and
projects their columns; delivers one source to several sinks (JDBC, catalog
tables, timestamped text snapshots); audits how many rows each run moved; and
archives, counts and applies event feeds with Structured Streaming.

Everything is expressed with the DataFrame API so Catalyst can prune, push
down and plan the work; no step gathers table data on the driver.
"""

__version__ = "0.1.0"
