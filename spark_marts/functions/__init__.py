"""Column-expression helpers built from Spark built-ins."""

from spark_marts.functions import metrics, text, timefn

__all__ = ["metrics", "text", "timefn"]
