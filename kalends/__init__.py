"""Calendar analytics on Spark.

Builds calendar (date) dimensions for any range of days, adds the same calendar
attributes to large tables and streams, applies holiday rules and site
closures, and does business-day arithmetic, all as DataFrame transformations of
built-in Spark expressions.
"""

__version__ = "0.1.0"
