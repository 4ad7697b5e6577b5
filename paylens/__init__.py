"""paylens: payment-transaction analytics on Spark DataFrames.

Batch and streaming jobs over a versioned transaction export, a customer
dimension and the landed transaction topic: validation with reject tables,
latest-version reduction, customer enrichment that keeps unmatched rows,
customer summaries and rankings, skew diagnosis and relief, partitioned
Parquet layout with read-back verification, and checkpointed running totals.

Subpackages:
  functions  column expressions (validation rules, exact money sums, salts)
  sources    schemas, table readers, file writers, message encoding, generators
  operators  DataFrame -> DataFrame operators
  plans      end-to-end jobs that read a folder of tables
  streaming  Structured Streaming sources, sinks and jobs
"""

__version__ = "0.1.0"
