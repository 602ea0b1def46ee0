"""DataFrame -> DataFrame building blocks shared by the named jobs."""
