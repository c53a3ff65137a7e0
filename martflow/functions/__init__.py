"""Column expressions shared by the jobs: calendar buckets, exact money math, CSV text parsing."""
