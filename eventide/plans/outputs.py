"""Writers that deliver batch results where the jobs' consumers read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.plans import messages as M
from eventide.sources import messages as msg
from eventide.sources.files import pair_lines, write_text


def write_word_counts(counts: DataFrame, path: str) -> None:
    """One text line per word, ``(word,count)``."""
    write_text(pair_lines(counts, "word", "count"), path)


def write_branches(routed: DataFrame, path: str) -> None:
    """Each branch of a routed table in its own folder ``branch=<name>``."""
    routed.write.mode("overwrite").partitionBy("branch").parquet(path)


def write_decoded_and_quarantine(decoded: DataFrame, decoded_path: str, quarantine_path: str) -> None:
    """Decodable records to one table, the others with raw bytes and reason to a quarantine table."""
    msg.decoded_only(decoded).write.mode("overwrite").parquet(decoded_path)
    msg.quarantine(decoded).write.mode("overwrite").parquet(quarantine_path)


def publish_backups(backups: DataFrame, path: str) -> None:
    """Each backup as one JSON document per line, in a folder for its day and, if it has one, its part number."""
    keys = [c for c in ("window_start", "part_no") if c in backups.columns]
    M.backup_json(backups).write.mode("overwrite").partitionBy(*keys).text(path)


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Append alerts to the alerts table."""
    alerts.write.mode("append").parquet(path)
