"""DataFrame -> DataFrame building blocks of the order-lifecycle jobs."""
