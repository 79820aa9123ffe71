"""roomcast: hotel demand, pricing and revenue analytics on Spark.

Operators are lazy ``DataFrame -> DataFrame`` functions keyed by property (or
market), so one job serves a single hotel or a whole portfolio.
"""

__version__ = "0.1.0"
