"""Named jobs over settings updates sent by many service instances.

Each instance reports changes to its runtime settings; the jobs validate them
by per-key rules, keep a quarantine of rejected updates, derive every
instance's current settings and widen them into one typed row per instance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.key_values import (KeyRule, current_values, latest_valid, pivot_values,
                                             upserts_by_period, validate_key_values)
from recordflow.operators.records import mask_sensitive
from recordflow.plans.store_reports import SENSITIVE_SETTING_KEYS
from recordflow.session import fresh_path
from recordflow.sources.tables import save_table, scan_table

#: Rule for each known runtime setting key.
SETTING_RULES = {
    "APP_ENV": KeyRule("text"),
    "PORT": KeyRule("text"),
    "DB_PATH": KeyRule("text"),
    "DEBUG_SQL": KeyRule("boolean"),
    "REDIS_HOST": KeyRule("text"),
    "REDIS_PORT": KeyRule("integer", 1, 65535),
    "REDIS_DB": KeyRule("integer", 0, None),
    "REDIS_URL": KeyRule("optional_text"),
    "REDIS_PASSWORD": KeyRule("optional_text"),
    "RATE_LIMIT_ENABLED": KeyRule("boolean"),
    "RATE_LIMIT_MAX": KeyRule("integer", 1, None),
    "RATE_LIMIT_WINDOW_MS": KeyRule("integer", 1, None),
    "DEFAULT_PAGE_SIZE": KeyRule("text"),
    "ADMIN_KEY": KeyRule("optional_text"),
}

#: Page size used when the stored one is missing or unusable.
DEFAULT_PAGE_SIZE = 10


def validated_updates(spark: SparkSession, root: str) -> DataFrame:
    updates = scan_table(spark, root, "setting_updates")
    return validate_key_values(updates, SETTING_RULES)


def validate_setting_updates(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Canonical value or rejection reason for every settings update.

    Writes ``checked.parquet`` with all of them to ``folder`` (by default a new one in
    the work folder) and ``rejected.parquet`` with the rejected ones as they were sent.
    """
    folder = folder or fresh_path(spark, "setting-updates")
    checked = save_table(validated_updates(spark, root), f"{folder}/checked.parquet")
    save_table(checked.where(F.col("reason").isNotNull()).drop("value"), f"{folder}/rejected.parquet")
    return checked.select("update_id", "instance_id", "key", "value", "reason")


def setting_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Updates and distinct instances per (key, reason); accepted updates have a null reason."""
    return (validated_updates(spark, root).groupBy("key", "reason")
            .agg(F.count(F.lit(1)).alias("updates"), F.count_distinct("instance_id").alias("instances")))


def _current(spark: SparkSession, root: str, masked: bool) -> DataFrame:
    validated = validated_updates(spark, root)
    instances = validated.select("instance_id").distinct()
    latest = latest_valid(validated, "instance_id")
    defaults = scan_table(spark, root, "settings")
    return current_values(instances, defaults, latest, "instance_id",
                          sensitive=SENSITIVE_SETTING_KEYS if masked else ())


def instance_settings_current(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every instance's current value of every setting, sensitive values masked.

    Written as a table to ``path``, by default a new one in the work folder.
    """
    return save_table(_current(spark, root, masked=True), path or fresh_path(spark, "current-settings"))


def settings_daily_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """What each UTC day's valid updates created and updated in the stored settings.

    Writes the store as it is after the last day (``settings.parquet``, one row per
    instance and key) and the daily changes (``daily.parquet``) to ``folder``, by
    default a new one in the work folder.  Sensitive values are masked in the result only.
    """
    folder = folder or fresh_path(spark, "settings-store")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    changes = upserts_by_period(validated_updates(spark, root).withColumn("day", day), "day", "instance_id")
    daily = save_table(changes, f"{folder}/daily.parquet")
    last = F.max_by(F.struct("value", F.lit("").alias("description"), "updated_at"), "day").alias("last")
    save_table(daily.groupBy("instance_id", "key").agg(last).select("instance_id", "key", "last.*"),
               f"{folder}/settings.parquet")
    return mask_sensitive(daily, "key", "value", SENSITIVE_SETTING_KEYS)


def instance_settings_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One typed row of effective runtime settings per instance."""
    value = F.col("value")
    columns = {
        "rate_limit_enabled": ("RATE_LIMIT_ENABLED", value == "true"),
        "rate_limit_max": ("RATE_LIMIT_MAX", value.try_cast("bigint")),
        "rate_limit_window_ms": ("RATE_LIMIT_WINDOW_MS", value.try_cast("bigint")),
        "debug_sql": ("DEBUG_SQL", value == "true"),
        "redis_port": ("REDIS_PORT", value.try_cast("int")),
        "redis_db": ("REDIS_DB", value.try_cast("int")),
        "app_env": ("APP_ENV", value),
        "default_page_size": ("DEFAULT_PAGE_SIZE",
                              F.when(F.regexp_like(value, F.lit("^\\s*[+-]?[0-9]+\\s*\\z"))
                                     & (F.trim(value).try_cast("bigint") >= 1)
                                     & (F.trim(value).try_cast("bigint") <= 2147483647),
                                     F.trim(value).try_cast("int"))),
    }
    wide = pivot_values(_current(spark, root, masked=False), "instance_id", columns)
    return wide.withColumn("default_page_size",
                           F.coalesce(F.col("default_page_size"), F.lit(DEFAULT_PAGE_SIZE)))

