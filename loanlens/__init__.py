"""loanlens: retail credit-application analytics on Apache Spark.

The library cleans landed credit applications, adds each customer's
history as of every application, derives risk features into a
date-partitioned fact table, checks data quality and reports portfolio
KPIs.  Every transformation is a DataFrame -> DataFrame function built
from native Spark expressions, so Catalyst can prune, push down and
pipeline the whole chain.
"""

__version__ = "0.1.0"
