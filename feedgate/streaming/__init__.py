"""The feed jobs as checkpointed Structured Streaming queries, and their
sources (live Kafka topics, landed log folders)."""
