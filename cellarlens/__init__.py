"""cellarlens: vendor, inventory and profitability analytics on Apache Spark.

The package turns raw purchase, price-list, sales and invoice lines of a
wine and spirits retailer into a vendor x brand profitability summary and
answers business, profiling, scoring and modelling questions on it.  Every
job is a Spark DataFrame plan; Python runs only inside Arrow-batched tasks
where MLlib or Spark SQL lack the numerics (isolation forest, Shapley values,
Student's t tail probabilities).

Layout
------
``sources``    declared raw schemas, folder ingest, single-file text export
``functions``  column expressions and distributed ranking / quantile helpers
``operators``  DataFrame -> DataFrame building blocks (summary, profiling,
               business questions, tiers, scorecard, risk rules)
``ml``         model training, evaluation, bundles, isolation forest,
               k-means segments and tree Shapley values
``streaming``  Structured Streaming ingest, keyed totals and invoice upserts
``plans``      end-to-end jobs ``job(spark, data_dir) -> DataFrame`` that read
               the raw tables from a folder and wire the operators together
"""

__version__ = "0.1.0"
