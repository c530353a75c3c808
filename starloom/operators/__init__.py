"""DataFrame operators: staging, dimensions and fact, history, lookups, windows, checks, loads."""
