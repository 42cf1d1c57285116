"""Row-level transformations, written as Spark SQL expressions.

Every function takes SQL expressions, usually column names, and returns one. Use the result with
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. All of them run inside the JVM.

Expressions are strings rather than ``Column`` objects because every ``Column`` operation is a call
into the JVM. The fact table has over a hundred columns, so building its plan that way takes
seconds.
"""
