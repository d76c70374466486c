"""Graph algorithms implemented as DataFrame joins and aggregations over (src, dst) edge tables."""
