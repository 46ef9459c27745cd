"""meterseries: Spark-native analytics for per-entity meter time series and workflow documents.

Operators are plain functions over DataFrames and Columns; Catalyst plans
their composition.  See the README for the module map.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
