"""quarry: a PySpark library for the applied data-science workflow.

Ingest and clean tables, profile them, test hypotheses, engineer features,
train and evaluate models, recommend items and monitor predictions, all as
DataFrame-to-DataFrame operators and ``pyspark.ml`` stages that run on Spark.

Sub-packages:

``sources``    declared schemas, table readers, HTML and JSON extraction
``functions``  column expressions: hashing, dates, strings, distributions
``operators``  reusable DataFrame operators (cleaning, profiling, statistics,
               sampling, features, text, models, evaluation, recommenders,
               images, monitoring, geography)
``plans``      the analysis jobs built from the operators, one function per job
``streaming``  Structured Streaming versions of the ingestion, scoring and
               monitoring jobs
"""

__version__ = "0.1.0"
