"""meterline: a Spark-native trip-record analytics engine.

Raw taxi-trip CSV rows are mapped to one canonical record, published as JSON
messages to a message log, decoded, cleaned and stored as a trip table and an
hourly statistics table, which then serve hourly, daily and recent-trip
lookups.  Every step is a DataFrame -> DataFrame function built from Spark's
own expressions, so Catalyst can prune, push down and pipeline the work.
"""

__version__ = "0.1.0"
