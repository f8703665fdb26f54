"""Weekly forecasts of which outlet will buy which product, built on Apache Spark."""

__version__ = "0.1.0"
