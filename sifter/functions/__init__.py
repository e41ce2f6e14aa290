"""Column-expression helpers: reply JSON, number printing and text tokens.

Everything here builds Catalyst expressions, so callers stay inside
whole-stage code generation; nothing runs as a Python UDF.
"""
