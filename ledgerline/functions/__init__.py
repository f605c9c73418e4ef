"""Column-level helpers: cleansing rules and calendar arithmetic.

Each helper returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""
