"""Structured Streaming jobs that keep funnel results current as input rows arrive.

Each job reads one or two input tables as append-only file streams and keeps
an exact result: late, out-of-order and re-delivered rows are all absorbed,
nothing is dropped for lateness.  Per-key state lives in Spark's state store
(checkpointed with the query), and results are committed to versioned tables
whose commit records the micro-batch id, so a micro-batch replayed after a
failure or restart changes nothing.
"""
