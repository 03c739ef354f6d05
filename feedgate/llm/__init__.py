"""Preparation of language-model training text: scoring, filtering,
deduplication, archives and mixing, as Spark jobs over document tables."""
