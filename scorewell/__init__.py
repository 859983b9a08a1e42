"""Batch scoring of a customer-response model on Spark.

Subpackages: `sources` (readers and sinks), `functions` (column expressions and the tree
compiler), `operators` (DataFrame operators), `plans` (jobs, replays and reports) and
`streaming` (Structured Streaming jobs).
"""
