"""Predefined queries over a directory of input tables, each with the signature ``(spark, sf_dir)``.

The queries run the library's operators and jobs on :class:`lineweave.sources.tables.Tables` with fixed
timestamps, so results are reproducible. Output is written to a new subdirectory of the session's shared
checkpoint directory. Queries that can be expressed in plain SQL have an equivalent ``.sql`` file in this package.
"""
