"""Generic DataFrame transformations that are independent of the data lake.

Each operator returns exact results and bounds the work per task, even under heavy key skew.
"""
