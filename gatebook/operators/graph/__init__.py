"""Graph algorithms on DataFrames of 64-bit node IDs.

Each algorithm is a series of joins and aggregations. High-degree nodes are salted in every join.
State is checkpointed to shared storage at least every few steps, which keeps query plans short and
limits recomputation after an executor failure to those steps.
"""
