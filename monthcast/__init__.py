"""monthcast: monthly sales profiles of vehicle components on Spark.

Given a product catalogue, product-to-vehicle approvals ("homologations") and a
feed of sale transactions, the library answers one central question -- for
every product approved for a vehicle brand, what did it sell in each month of
the year in a market up to a cutoff date -- plus the reports, quality checks,
streaming upkeep and forecasts that a data team runs around that job.

Everything is expressed as DataFrame plans: parsing, filtering, joins,
aggregation and ranking all run inside Spark's optimizer and code generator.

Layout:

* ``monthcast.functions``  column expressions (parsing, calendar, ranking)
* ``monthcast.sources``    readers and writers (Parquet inputs, CSV export,
  quarantine tables, output folders)
* ``monthcast.operators``  DataFrame -> DataFrame building blocks
* ``monthcast.plans``      whole jobs composed from the operators
* ``monthcast.streaming``  Structured Streaming versions of the ingest and
  the profiles
"""

__version__ = "0.1.0"
