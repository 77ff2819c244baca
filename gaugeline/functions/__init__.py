"""Expressions for text, numbers, timestamps, CSV and JSON.

Apart from the JSON helpers, each function takes column names or SQL expressions and returns a SQL
expression, ready for ``selectExpr``, ``where`` or ``expr``. PySpark makes about ten calls into the JVM
for every ``Column`` operation, and one for a whole expression given as text.
"""
