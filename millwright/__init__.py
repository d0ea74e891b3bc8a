"""Shop-floor job-log analytics on Apache Spark.

The package turns a machine shop's raw job log into a clean warehouse and
reports on it: cleaning and conforming source rows, merging them into the
fact and dimension tables, maintenance and efficiency reports, model
features, a random-forest maintenance model and an isolation-forest anomaly
detector. Every operator is a function from DataFrames to a DataFrame, so it
composes with ``DataFrame.transform`` and runs wherever Spark runs.

Layout:

* ``functions`` - column expressions (cleaning, conversion, rounding).
* ``sources``   - reading tables, relational sources, scans and catalog jobs.
* ``operators`` - DataFrame-to-DataFrame operators (reports, features, merge).
* ``plans``     - whole jobs over a table store, taking ``(spark, root)``.
* ``streaming`` - Structured Streaming ingest and live alerts.
"""

__version__ = "0.1.0"
