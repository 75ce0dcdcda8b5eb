"""Row-level rules as Spark SQL expressions.

Every function here takes and returns SQL strings for use with ``selectExpr``, ``where`` or ``functions.expr``.
This keeps formulas close to mathematical notation, and a projection of fifty features needs a single JVM call
instead of one per operator.
"""
