"""Basketball play-by-play analytics on Apache Spark: a data lake, a live feed and models."""

__version__ = "0.1.0"
