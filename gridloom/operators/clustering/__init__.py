"""K-means and related clustering algorithms for 2D points, dense vectors and sparse rows."""
