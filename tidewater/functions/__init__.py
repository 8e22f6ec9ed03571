"""Column functions built only from Spark's built-in expressions.

Each function takes and returns ``Column`` objects, so it runs inside
whole-stage code generation on the executors and works on batch and streaming
DataFrames alike.
"""
