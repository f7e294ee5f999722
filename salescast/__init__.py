"""salescast: retail sales analytics and monthly demand forecasting on Apache Spark.

The package is organised by role:

* ``sources``   - reading the raw tables with declared schemas, ingest with quarantine,
                  and publishing forecast files.
* ``functions`` - Column-level helpers (name cleaning, keyword classes, clipping).
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, profiling, exact and
                  approximate quantiles, encoding, features, folds, linear models,
                  boosting, ensembles, the sequence model).
* ``plans``     - end-to-end jobs that bind the operators to a folder of input tables.
* ``streaming`` - Structured Streaming versions of the running totals and reports.
"""

__version__ = "0.1.0"
