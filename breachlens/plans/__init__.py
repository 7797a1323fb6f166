"""Multi-step jobs that persist tables: release merges and dashboard refreshes."""
