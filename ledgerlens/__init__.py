"""ledgerlens: mobile-money transaction analytics on Apache Spark.

The package turns raw transaction logs, consumer complaint exports and macro
economic series into a validated dimensional warehouse on Parquet and offers the
analyses a fraud and risk team runs on it (daily activity, fraud rates, tail risk,
amount distributions, complaint trends, macro correlations, account graphs and a
fraud model) as plain ``DataFrame -> DataFrame`` functions.

Layout:

* ``ledgerlens.functions`` - column expressions (renaming, lenient parsing,
  simulated-time arithmetic).
* ``ledgerlens.sources`` - readers and writers for landed files and the
  processed datasets, including versioned publication.
* ``ledgerlens.operators`` - reusable distributed building blocks: dense
  surrogate keys, exact and approximate percentiles, densities, ranks,
  correlation, band joins and graph algorithms.
* ``ledgerlens.plans`` - the warehouse model and the analyses built on it.
* ``ledgerlens.streaming`` - Structured Streaming ingestion and monitors.
* ``ledgerlens.jobs`` - one ready-to-run job per analysis taking a Spark
  session and the folder that holds the input tables.
"""

__version__ = "0.1.0"
