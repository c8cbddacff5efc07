"""Column expressions that normalise dirty source values.

Everything here builds native Spark expressions, so it runs inside
whole-stage code generation; nothing evaluates Python per row.
"""
