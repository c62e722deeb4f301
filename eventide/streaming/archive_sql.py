"""DuckDB reference query for the manifest of :mod:`eventide.streaming.archive`."""

from __future__ import annotations

from eventide.streaming.replays import TOPICS

_ROWS = " UNION ALL ".join(f"SELECT '{t}' AS topic, log_offset, log_time, msg_value FROM {t}" for t in TOPICS)

ARCHIVE_TOPICS = f"""SELECT topic, CAST(timezone('UTC', log_time) AS DATE) AS day, count(DISTINCT log_offset) AS records,
       count(*) - count(DISTINCT log_offset) AS copies, count(DISTINCT log_offset) FILTER (msg_value IS NULL) AS deletes,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM ({_ROWS}) GROUP BY ALL"""
