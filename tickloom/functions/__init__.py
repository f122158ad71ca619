"""Column-level expression helpers.

Expressions are Spark SQL fragments: each function takes SQL strings and returns one that is safe to
embed in a larger expression. This builds wide plans many times faster than using ``Column``
objects, each of which requires several JVM calls.
"""
