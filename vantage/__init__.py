"""vantage: classification experiments and text counting on Spark DataFrames.

The package is organised by role:

* ``vantage.functions`` - Column expressions shared by every job (labels,
  keyed splits, whitespace and case rules).
* ``vantage.sources``   - readers and writers (text, CSV, LIBSVM, skip
  patterns, keyed counts, CSV reports).
* ``vantage.operators`` - DataFrame-to-DataFrame operators (tokenizers, word
  counts, profiling, splits, feature encoding, models, metrics, experiments).
* ``vantage.plans``     - complete jobs that read named tables from a folder
  and return a result DataFrame.
* ``vantage.streaming`` - Structured Streaming versions of the counting,
  ingest and scoring jobs.
"""

__version__ = "0.1.0"
