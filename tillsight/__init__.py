"""tillsight: retail sales analytics on Apache Spark.

Invoice lines from shop tills and a sales API are cleaned and turned into a
sales report: revenue by product, month and country, customer recency /
frequency / monetary segments, market-basket rules, a linear revenue forecast
and outlier lines.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions so that Catalyst can prune, push down and
partially aggregate; jobs in :mod:`tillsight.plans` and
:mod:`tillsight.streaming` read and publish tables.
"""

__version__ = "0.1.0"
