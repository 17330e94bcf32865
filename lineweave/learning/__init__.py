"""Learning from steward reviews and from existing catalog lineage."""
