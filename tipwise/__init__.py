"""tipwise: grocery-order and tipping analytics as Spark DataFrame jobs.

Layers:

- ``sources``   read and conform the four inputs, build and audit the warehouse tables
- ``functions`` column expressions (calendar parts, cyclic encodings, period starts)
- ``operators`` DataFrame -> DataFrame building blocks (features, rates, series, models)
- ``plans``     named jobs that read a data folder and return a result DataFrame
- ``streaming`` Structured Streaming ingest and hourly aggregation
"""

__version__ = "0.1.0"
