"""DuckDB reference queries for the text jobs (see :mod:`eventide.plans.text`).

Case-mapping jobs have no reference here: DuckDB's ``upper``/``lower`` do not
apply the full Unicode special casing ('ß' to 'SS', 'İ' to 'i̇').
"""

from __future__ import annotations

_LINES = "lines AS (SELECT DISTINCT * FROM text_lines)"

COPY_TEXT_TOPIC = f"""WITH {_LINES}
SELECT log_offset, msg_key, msg_value FROM lines"""

# Tokens: split on runs of non-word ASCII characters, dropping trailing empty tokens.
SPLIT_TEXT_LINES = f"""WITH {_LINES},
toks AS (
    SELECT log_offset, msg_key, msg_value,
           regexp_split_to_array(regexp_replace(msg_value, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') AS parts,
           regexp_replace(msg_value, '[^A-Za-z0-9_]+$', '') AS stripped
    FROM lines WHERE msg_value IS NOT NULL
),
fixed AS (
    SELECT log_offset, msg_key, CASE WHEN stripped = '' AND msg_value <> '' THEN [] WHEN stripped = '' THEN [''] ELSE parts END AS parts
    FROM toks
)
SELECT log_offset, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS token_pos, msg_key, unnest(parts) AS word FROM fixed"""

FILTER_LONG_LINES = f"""WITH {_LINES}
SELECT log_offset, msg_key, msg_value FROM lines
WHERE msg_value IS NOT NULL AND length(msg_value) + length(regexp_replace(msg_value, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) > 5"""

FILTER_LONG_LINES_USER_CODE = FILTER_LONG_LINES

PRINT_TAGGED_LINES = f"""WITH {_LINES}
SELECT log_offset, '[lines]: ' || COALESCE(msg_key, 'null') || ', ' || COALESCE(msg_value, 'null') AS line FROM lines"""

INGEST_KEYED_LINES = f"""WITH {_LINES},
f AS (
    SELECT log_offset, string_split(regexp_replace(msg_value, ':+$', ''), ':') AS parts, regexp_replace(msg_value, ':+$', '') AS stripped
    FROM lines WHERE msg_value IS NOT NULL
)
SELECT t.topic, log_offset, parts[1] AS out_key, parts[2] AS out_value
FROM f, (VALUES ('t1'), ('t2')) t(topic)
WHERE stripped <> '' AND len(parts) >= 2"""

INGEST_REJECTS = f"""WITH {_LINES},
f AS (SELECT log_offset, msg_value, string_split(regexp_replace(msg_value, ':+$', ''), ':') AS parts,
             regexp_replace(msg_value, ':+$', '') AS stripped FROM lines)
SELECT log_offset, msg_value FROM f WHERE msg_value IS NULL OR stripped = '' OR len(parts) < 2"""
