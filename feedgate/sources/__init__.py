"""Topic-log sources: stored Kafka-shaped logs and live Kafka topics."""

from feedgate.sources.logs import (
    IDENTITY,
    LOG_SCHEMA,
    decode_text,
    decoded_log,
    distinct_messages,
    read_log,
    read_table,
)

__all__ = ["IDENTITY", "LOG_SCHEMA", "decode_text", "decoded_log",
           "distinct_messages", "read_log", "read_table"]
