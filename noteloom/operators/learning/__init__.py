"""Models trained on a vault: k-means cells, projections, suggestions and a text embedder."""
