"""Retail sales analytics on Spark.

The package turns order lines, campaign traffic, ad spend and uploaded sales
exports into the tables a shop's analysts read: headline KPIs, funnels, return
on ad spend, customer segments, product profitability, trends, loss alerts and
data-quality reports. Every operator is a function from DataFrames to a
DataFrame, so results stay lazy Catalyst plans until a sink or an action runs
them.

Layout:

- ``bazaar.sources``: reading tables and uploaded export files.
- ``bazaar.functions``: column expressions shared by the operators (profit,
  rounding, dates, scalable ranking).
- ``bazaar.operators``: the analyses and conforming steps.
- ``bazaar.plans``: jobs that read a folder of tables and run an operator,
  plus the report job that runs every analysis and writes the results.
- ``bazaar.streaming``: incremental versions of the jobs for tables that grow.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python workers (pandas UDFs) are
# shipped by value, so executors need only PySpark, not an installed copy of
# the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
