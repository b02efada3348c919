"""tessera: batch and streaming analytics for text, record and link data on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` operators
(``tessera.operators``), column expressions (``tessera.functions``), readers and
writers (``tessera.sources``), ready-made jobs over the standard tables
(``tessera.plans``) and Structured Streaming jobs (``tessera.streaming``).
Everything runs as built-in Spark SQL expressions so that Catalyst can push
filters into the scan, prune columns and use partial aggregation.
"""

__version__ = "0.1.0"
