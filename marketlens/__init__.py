"""marketlens: short-term rental market analytics on Apache Spark.

The library turns raw listing snapshots, nightly calendars and guest reviews of
any number of markets into cleaned tables, occupancy and revenue rollups,
profiles and data-quality reports, leakage audits, model-ready feature tables,
price and rating models, and batch similarity search. Everything is expressed
as DataFrame plans so Catalyst and adaptive execution choose the physical
strategy; market (``city``) is a grouping column, never a driver-side loop over
data.

Sub-packages:

* ``functions``  Column expressions: money and flag parsing, strict dates, text.
* ``sources``    Table loading with declared schemas, CSV and Parquet I/O, ingest.
* ``operators``  DataFrame -> DataFrame operators (cleaning, rollups, profiles,
  features, neighbours, splits, exact quantiles and top-k).
* ``ml``         ``pyspark.ml`` based model training, selection and evaluation.
* ``streaming``  Structured Streaming versions of the incremental rollups.
* ``plans``      Jobs of ``(spark, tables_dir)`` that read the raw tables and
  return one result DataFrame each.
"""

__version__ = "0.1.0"
