"""DataFrame-to-DataFrame operators of the price workload."""
