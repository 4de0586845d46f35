"""DataFrame-in, DataFrame-out operators: staging, costs, marts, checks,
monitoring, metrics and incremental merges."""
