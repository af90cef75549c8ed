"""Iterative algorithms on product and account graphs.

Each iteration runs a few joins and aggregations and is checkpointed to shared storage. This keeps
query plans short and limits recomputation after an executor failure to one iteration.
"""
