"""Predictive maintenance for truck fleets on Apache Spark.

Subpackages: ``sources`` (table readers and file helpers), ``functions``
(column expressions), ``operators`` (DataFrame operators), ``ml`` (fitted
preprocessing and models), ``plans`` (runnable jobs) and ``streaming``
(Structured Streaming jobs).
"""

__version__ = "0.2.0"
