"""taxilake: taxi-trip analytics on Apache Spark.

Loads delivered trip files into a typed Parquet table (each file accepted or
rejected whole), computes the dashboard views (trips per day, duration by hour,
tip changes by month and quarter, pickup density), keeps them as refreshable
stored views, and snapshots and restores the tables.  Everything runs as
DataFrame jobs; see README.md.
"""

__version__ = "0.1.0"
