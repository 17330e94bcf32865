"""Lineage graph algorithms. None has a depth limit, and each pass is checkpointed to shared storage."""
