"""Spark SQL expression builders for column-level transformations.

Each function takes SQL expressions, usually column names, and returns a SQL expression for use in ``selectExpr``,
``where``, ``expr`` or ``spark.sql``::

    feed.selectExpr("row_id", f"{clean_id('permit_id')} AS permit_id")

The expressions use only built-in functions, so they run inside the JVM, and invalid input yields null instead of
an error regardless of ANSI mode. They are strings rather than ``Column`` trees because a permit has 49
columns: a string reaches the JVM in one Py4J call, whereas a tree needs one call per node.
"""
