"""Retail catalogue, price and inventory analytics on Spark.

The package turns raw listing responses, a poll feed and a document-store
export into daily sales, stock and price histories, cleans and merges them
into relational and nested tables, and answers the sales dashboard's
questions.  Every job is a DataFrame-to-DataFrame function so Catalyst plans
the whole chain; the job functions in :mod:`shelfwise.plans` and
:mod:`shelfwise.streaming` read the tables from a folder and return results.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python that runs on executors (pandas UDFs, the streaming state function) is
# shipped with the job, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
