"""Fault zone analysis: shared storage dependencies between the two zones, and cluster compliance.

A cluster is *zoned* if it has exactly one of the two zone tags. A *link* is a cluster-array pair where the
cluster has storage on the array in the latest snapshot.
"""
