"""K-means clustering, graph partitioning and sparse matrix algebra as Spark jobs."""

__version__ = "0.1.0"
