"""DataFrame-to-DataFrame building blocks the jobs are made of."""
