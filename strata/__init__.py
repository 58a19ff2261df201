"""strata: layered loading and reporting on Spark.

Raw exports and landed files go to a stage layer, are typed into a core layer
with audit columns, and feed aggregate reports in an analysis layer. Every step
is a DataFrame transformation, so batch jobs and Structured Streaming share it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
