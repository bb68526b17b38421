"""Table and stream jobs assembled from sources, operators and sinks."""
