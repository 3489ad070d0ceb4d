"""Generic DataFrame operators; they know column names, not ads or songs."""

from spark_marts.operators import aggregates, checks, compare, ranking, temporal

__all__ = ["aggregates", "checks", "compare", "ranking", "temporal"]
