"""DataFrame-to-DataFrame operators: snapshots, clickstream rollups, staging, marts,
dashboard metrics and data tests."""
