"""Machine learning models trained on the graph and on product documents."""
