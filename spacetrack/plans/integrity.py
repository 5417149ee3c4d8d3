"""Integrity jobs over the history tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spacetrack.operators import integrity as ig
from spacetrack.sources.tables import Tables


def integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each key, reference and width rule, one row per rule."""
    t = Tables(spark, folder)
    return ig.integrity_violations(t.capture_log, t.dg_history, t.file_history)


def orphan_fact_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Capture ids with history rows but no capture_log row."""
    t = Tables(spark, folder)
    return ig.orphan_fact_captures(t.capture_log, t.dg_history, t.file_history)


# DuckDB statements over the tables stating what each job returns.

INTEGRITY_VIOLATIONS_SQL = """
WITH i1 AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT snap_id, count(*) AS n FROM capture_log GROUP BY ALL)
            WHERE n > 1 OR snap_id IS NULL),
i2 AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT group_number, snap_id, count(*) AS n FROM dg_history GROUP BY ALL)
       WHERE n > 1 OR group_number IS NULL OR snap_id IS NULL),
i3 AS (SELECT coalesce(sum(n), 0) AS v FROM (SELECT name, snap_id, count(*) AS n FROM dg_history GROUP BY ALL)
       WHERE n > 1 AND name IS NOT NULL AND snap_id IS NOT NULL),
i4 AS (SELECT count(*) AS v FROM file_history f WHERE f.group_number IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM dg_history g WHERE g.group_number = f.group_number AND g.snap_id = f.snap_id)),
i5 AS (SELECT count(*) AS v FROM (SELECT snap_id FROM dg_history UNION ALL SELECT snap_id FROM file_history) x
       WHERE NOT EXISTS (SELECT 1 FROM capture_log c WHERE c.snap_id = x.snap_id)),
i6 AS (SELECT (SELECT count(*) FROM dg_history WHERE coalesce(strlen(name) > 30, false)
                 OR coalesce(strlen(type) > 6, false) OR coalesce(abs(block_size) >= 100000, false))
            + (SELECT count(*) FROM file_history WHERE coalesce(strlen(db_name) > 15, false)
                 OR coalesce(strlen(full_path) > 200, false) OR coalesce(strlen(file_type) > 20, false)
                 OR coalesce(abs(block_size) >= 100000, false) OR coalesce(abs(blocks) >= 1000000000000, false)
                 OR coalesce(abs(CAST(bytes AS HUGEINT)) >= 1000000000000000000, false)
                 OR coalesce(abs(CAST(space_allocated AS HUGEINT)) >= 1000000000000000000, false)) AS v),
i7 AS (SELECT coalesce(sum(n), 0) AS v FROM (
         SELECT group_number, file_number, incarnation, snap_id, count(*) AS n FROM file_history
         WHERE group_number IS NOT NULL AND file_number IS NOT NULL AND incarnation IS NOT NULL
           AND snap_id IS NOT NULL GROUP BY ALL) WHERE n > 1)
SELECT 'I1' AS rule_id, 'snapshot_key' AS rule, 'error' AS severity, CAST(v AS BIGINT) AS violations FROM i1
UNION ALL SELECT 'I2', 'group_key', 'error', CAST(v AS BIGINT) FROM i2
UNION ALL SELECT 'I3', 'group_name', 'error', CAST(v AS BIGINT) FROM i3
UNION ALL SELECT 'I4', 'file_group', 'error', CAST(v AS BIGINT) FROM i4
UNION ALL SELECT 'I5', 'fact_snapshot', 'error', CAST(v AS BIGINT) FROM i5
UNION ALL SELECT 'I6', 'value_width', 'warning', CAST(v AS BIGINT) FROM i6
UNION ALL SELECT 'I7', 'repeated_file_identity', 'info', CAST(v AS BIGINT) FROM i7
"""

ORPHAN_FACT_CAPTURES_SQL = """
WITH g AS (SELECT snap_id, count(*) AS n FROM dg_history WHERE snap_id IS NOT NULL GROUP BY snap_id),
f AS (SELECT snap_id, count(*) AS n FROM file_history WHERE snap_id IS NOT NULL GROUP BY snap_id),
m AS (SELECT snap_id, count(DISTINCT group_number) AS n FROM (
        SELECT snap_id, group_number FROM dg_history UNION ALL SELECT snap_id, group_number FROM file_history)
      WHERE snap_id IS NOT NULL AND group_number IS NOT NULL GROUP BY snap_id),
ids AS (SELECT snap_id FROM g UNION SELECT snap_id FROM f)
SELECT ids.snap_id, coalesce(g.n, 0) AS group_rows, coalesce(f.n, 0) AS file_rows, coalesce(m.n, 0) AS groups
FROM ids LEFT JOIN g ON ids.snap_id = g.snap_id LEFT JOIN f ON ids.snap_id = f.snap_id
     LEFT JOIN m ON ids.snap_id = m.snap_id
WHERE ids.snap_id NOT IN (SELECT snap_id FROM capture_log WHERE snap_id IS NOT NULL)
"""
