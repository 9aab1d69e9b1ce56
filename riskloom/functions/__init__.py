"""Column expressions that use only Spark built-in functions and run in the JVM.

Expressions applied to dozens of columns at a time are written in Spark SQL: building them
through the Column API adds seconds of Py4J round trips to every plan.
"""
