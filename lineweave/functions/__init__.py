"""Column-level expression helpers.

Most functions here take and return Spark SQL expression strings, so they can be composed inside
``selectExpr``, ``where`` and SQL lambdas.
"""
