"""Geotagged event analytics on Spark.

The library turns a log of geotagged messages, reactions and subscriptions into
analytical marts: where each user is and has been (``operators.mobility``), how
busy each city zone is (``operators.zones``), and which nearby users share a
channel but have never talked (``operators.social``).  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles.
"""

__version__ = "0.1.0"
