"""feedgate: validate and deliver JSON record feeds with Spark.

Messages arrive as Kafka-shaped topic logs (live from Kafka or landed as
tables).  Each message carries a JSON envelope whose record sits under a
key path, usually ``payload``.  feedgate checks each record against a
Draft-04 JSON Schema contract, separates valid records from rejects and
delivers normalised JSON to message queues and HTTP endpoints, record by
record or in time-windowed batches.  Every step is a DataFrame
transformation, so the same code serves batch jobs over stored logs and
Structured Streaming jobs over live topics.

Subpackages:

* ``sources``    -- topic logs: declared schema, byte decoding, start
  positions, replays, consumer lag.
* ``functions``  -- column expressions: JSON parsing, node types, contract
  compilation.
* ``operators``  -- DataFrame -> DataFrame steps: validation, records,
  batching, metrics and feed-health profiles.
* ``sinks``      -- queue and HTTP delivery through Spark's Python data
  source API, console echo and fan-out.
* ``streaming``  -- checkpointed streaming versions of the feed jobs.
* ``plans``      -- the end-to-end feed jobs (group, item, related item)
  and the queries built on them.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
