"""Operators that prepare text for training language models, each a job over whole tables."""
