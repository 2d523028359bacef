"""Preparation of training data for language models, as Spark jobs."""
