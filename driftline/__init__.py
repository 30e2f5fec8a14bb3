"""driftline: per-key sliding-window baselines and Z-score anomaly detection on Spark.

The library is a set of DataFrame -> DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), Structured Streaming
jobs (``streaming``) and ready-made jobs over a folder of tables (``plans``).
The same operators run in batch and inside streaming micro-batches.
"""

from driftline.config import DetectorConfig

__all__ = ["DetectorConfig"]
