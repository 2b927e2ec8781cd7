"""Column-level building blocks: time arithmetic, text cleanup, hashing and JSON codecs.

All of them return Spark Column expressions, so they run inside whole-stage code generation.
"""
