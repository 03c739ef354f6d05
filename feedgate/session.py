"""Session settings the feed jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every feedgate job needs: the last repeated JSON key must win, as
# in the producers' JSON libraries.  (Windows are computed on microseconds
# since the epoch, so no job depends on the session time zone.)
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings recommended for large runs: adaptive execution re-plans joins,
# coalesces small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the validation expressions depend on.

    ``allowDuplicateKeys`` is read when a JSON parse expression is planned,
    so it must be set before the DataFrame is built, not only before the
    action runs.
    """
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "feedgate", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the required and recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())
