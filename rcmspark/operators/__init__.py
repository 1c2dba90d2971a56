"""DataFrame-to-DataFrame building blocks of the revenue-cycle jobs."""
