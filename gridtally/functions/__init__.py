"""Column expressions shared by every job: parsing, pricing and encodings.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the data path.
"""
