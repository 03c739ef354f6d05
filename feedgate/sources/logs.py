"""Stored topic logs: one row per Kafka message as landed from a topic.

A message is identified by ``(topic, kafka_partition, kafka_offset)``.  The
landing process sometimes writes a message twice; the two rows are
identical, so any function of a row is the same for both copies.  Jobs
therefore derive what they need first (narrow, no shuffle) and collapse
copies afterwards on the identity, so the shuffle carries only the derived
columns instead of whole message bodies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that identify one Kafka message.
IDENTITY = ["topic", "kafka_partition", "kafka_offset"]

# Declared schema of a landed topic log, as the Kafka source delivers it.
LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("kafka_partition", T.IntegerType(), True),
    T.StructField("kafka_offset", T.LongType(), True),
    T.StructField("log_ts", T.TimestampType(), True),
    T.StructField("ts_type", T.IntegerType(), True),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("msg_value", T.BinaryType(), True),
])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read a landed topic log with its declared schema (no inference).

    Parquet splits by row group, so a small log written as one row group
    scans in a single task however many cores there are.  ``partitions``, or
    the session setting ``feedgate.log.partitions``, spreads the rows of such
    logs; without either a log is read as it is, with no shuffle.
    """
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    wanted = partitions or spark.conf.get("feedgate.log.partitions", None)
    return df.repartition(int(wanted)) if wanted else df


def path_fingerprint(path: str) -> tuple | None:
    """Files under a local path with their modification time and size, or
    None for a path on another file system."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local or not os.path.exists(local):
        return None
    files = [local] if os.path.isfile(local) else sorted(
        os.path.join(root, f) for root, _, names in os.walk(local) for f in names)
    return tuple((f, os.stat(f).st_mtime_ns, os.stat(f).st_size) for f in files)


def decode_text(col: Column | str) -> Column:
    """Bytes to text as UTF-8, each invalid byte sequence becoming U+FFFD.

    NULL stays NULL and empty bytes give an empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def has_bad_bytes(col: Column | str) -> Column:
    """True when the bytes are not valid UTF-8 (false for NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(~F.is_valid_utf8(c.cast("string")), F.lit(False))


def decoded_log(log: DataFrame) -> DataFrame:
    """Identity, log_ts and the key and value decoded to text.

    ``bad_bytes`` is true when any byte of the key or value had to be
    replaced.  Nothing is trimmed or normalised.
    """
    return log.select(
        *IDENTITY, "log_ts",
        decode_text("msg_key").alias("key_text"),
        decode_text("msg_value").alias("value_text"),
        (has_bad_bytes("msg_key") | has_bad_bytes("msg_value")).alias("bad_bytes"),
    )


def _groupable(t: T.DataType) -> bool:
    if isinstance(t, (T.MapType, T.VariantType)):
        return False
    if isinstance(t, T.ArrayType):
        return _groupable(t.elementType)
    if isinstance(t, T.StructType):
        return all(_groupable(f.dataType) for f in t.fields)
    return True


def distinct_messages(df: DataFrame) -> DataFrame:
    """Collapse landing copies: one row per message identity.

    Rows sharing the identity are identical, and so is anything derived
    from them, so a plain ``distinct`` over the columns keeps one copy per
    message.  It runs as a hash aggregate keyed by the whole row with a
    map-side partial step (no sort); ``dropDuplicates`` on the identity,
    whose ``first()`` over text columns needs a sort-based aggregate, is
    used only when a column cannot be a grouping key (maps, variants).
    The identity is unique per message, so neither shuffle has a hot key.
    """
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(IDENTITY)
