"""Column expressions. All use built-in Spark functions and run in the JVM.

Expressions used by every job are written as SQL strings, which take a single Py4J call instead
of one call per operator.
"""
