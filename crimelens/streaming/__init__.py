"""Structured Streaming jobs over incident records and raw extract lines.

Each job reads a file stream, keeps its running state in Spark's checkpointed state
store or in versioned tables written per micro-batch, and can be stopped and resumed
from its checkpoint without losing or double-applying a batch.
"""
