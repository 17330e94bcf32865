"""Sessions, checkpoints, committed output folders and skew-proof building blocks."""
