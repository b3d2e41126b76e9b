"""sluice: service-request analytics on Apache Spark.

Takes the landed text extract of a city's citizen service requests, with its
reference data, budget workbooks, holiday feed and a retail basket log, through
cleaning, a star-schema warehouse, data-quality checks, statistics, market
basket analysis and SLA models. Every operation is a DataFrame, Spark SQL or
MLlib job, so the same code runs on a laptop and on a cluster.

Layout:

* ``sluice.sources``   readers, writers, spines, workbook and feed ingestion
* ``sluice.functions`` column expressions (cleaning, calendar, SLA, URLs, keys)
* ``sluice.operators`` DataFrame operators (relational, reshaping, statistics,
  data-quality checks, baskets, machine learning)
* ``sluice.plans``     the warehouse models and the jobs built on them
* ``sluice.streaming`` incremental landing and streaming marts
"""

__version__ = "0.1.0"
