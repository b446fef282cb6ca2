"""DataFrame transformations that implement the core logic of the jobs."""
