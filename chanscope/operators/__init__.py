"""DataFrame-to-DataFrame building blocks of the collector jobs."""
