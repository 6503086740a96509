"""DataFrame -> DataFrame building blocks, composed by the jobs in plans/."""
