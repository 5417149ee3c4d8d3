"""Alias-tree jobs over a folder of storage tables: paths, inventory, diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spacetrack.operators import inventory as inv
from spacetrack.sources.tables import Tables


def resolve_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Full path of every alias reachable from a root, directories included."""
    t = Tables(spark, folder)
    return inv.resolve_paths(t.dg_aliases, t.dg_current).drop("system_created")


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every current file name with path, group, database and file metrics."""
    t = Tables(spark, folder)
    return inv.file_inventory(t.dg_aliases, t.dg_current, t.dg_files)


def unmatched_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Reachable file names whose file no longer exists."""
    t = Tables(spark, folder)
    return inv.unmatched_aliases(t.dg_aliases, t.dg_current, t.dg_files)


def files_without_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Current files that no reachable name points to."""
    t = Tables(spark, folder)
    return inv.files_without_alias(t.dg_aliases, t.dg_current, t.dg_files)


def multi_alias_files(spark: SparkSession, folder: str) -> DataFrame:
    """Current files reached under more than one name."""
    t = Tables(spark, folder)
    return inv.multi_alias_files(t.dg_aliases, t.dg_current, t.dg_files)


def orphan_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Aliases no walk from a root reaches, with the reason."""
    t = Tables(spark, folder)
    return inv.orphan_aliases(t.dg_aliases, t.dg_current)


def alias_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Aliases lying on a loop of the alias graph."""
    return inv.alias_cycles(Tables(spark, folder).dg_aliases)


def directory_usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Files and space below every directory of the alias tree."""
    t = Tables(spark, folder)
    return inv.directory_usage_rollup(t.dg_aliases, t.dg_current, t.dg_files)


def path_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group and database names derived from the stored file paths."""
    return inv.path_components(Tables(spark, folder).file_history)


# DuckDB statements over the tables stating what each job returns.

_WALK = """RECURSIVE n AS (
  SELECT a.*, g.name AS gname FROM dg_aliases a JOIN dg_current g ON a.group_number = g.group_number),
walk AS (
  SELECT group_number, name, parent_index, reference_index, alias_directory, system_created,
         file_number, file_incarnation, 1 AS depth, name AS rel, gname
  FROM n WHERE parent_index % 16777216 = 0
  UNION ALL
  SELECT c.group_number, c.name, c.parent_index, c.reference_index, c.alias_directory,
         c.system_created, c.file_number, c.file_incarnation, w.depth + 1, w.rel || '/' || c.name,
         c.gname
  FROM walk w JOIN n c ON c.parent_index = w.reference_index),
p AS (SELECT *, '+' || gname || '/' || rel AS full_path FROM walk)"""

_INV = """inv AS (
  SELECT p.*, f.group_number AS f_group_number, f.file_number AS f_file_number,
         f.incarnation AS f_incarnation, f.block_size AS f_block_size, f.blocks AS f_blocks,
         f.bytes AS f_bytes, f.space AS f_space, f.type AS f_type, f.creation_date AS f_creation_date
  FROM p LEFT JOIN dg_files f ON p.group_number = f.group_number AND p.file_number = f.file_number
       AND p.file_incarnation = f.incarnation
  WHERE p.alias_directory = 'N')"""

_DB = "nullif(lower(regexp_extract({p}, '^[^/]*/([^/]*)/', 1)), '')"
_DG = "regexp_extract({p}, '^.([^/]*)', 1)"

RESOLVE_PATHS_SQL = f"""
WITH {_WALK}
SELECT group_number, name, parent_index, reference_index, alias_directory, file_number,
       file_incarnation, CAST(depth AS INTEGER) AS depth, full_path
FROM p
"""

FILE_INVENTORY_SQL = f"""
WITH {_WALK}, {_INV}
SELECT {_DG.format(p="full_path")} AS dg_name, {_DB.format(p="full_path")} AS db_name,
       f_group_number AS group_number, f_file_number AS file_number, f_incarnation AS incarnation,
       full_path, f_block_size AS block_size, f_bytes AS bytes, f_space AS space_allocated,
       system_created, f_type AS file_type,
       strftime(f_creation_date, '%Y-%m-%d %H:%M:%S') AS creation_date
FROM inv
"""

UNMATCHED_ALIASES_SQL = f"""
WITH {_WALK}, {_INV}
SELECT full_path, group_number, file_number, file_incarnation, system_created,
       CASE WHEN EXISTS (SELECT 1 FROM dg_files f WHERE f.group_number = inv.group_number
                         AND f.file_number = inv.file_number)
            THEN 'incarnation_mismatch' ELSE 'no_file' END AS reason
FROM inv WHERE f_group_number IS NULL
"""

FILES_WITHOUT_ALIAS_SQL = f"""
WITH {_WALK}
SELECT f.* FROM dg_files f
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.alias_directory = 'N' AND p.group_number = f.group_number
                  AND p.file_number = f.file_number AND p.file_incarnation = f.incarnation)
"""

MULTI_ALIAS_FILES_SQL = f"""
WITH {_WALK}, {_INV}
SELECT f_group_number AS group_number, f_file_number AS file_number, f_incarnation AS incarnation,
       count(*) AS aliases, count(*) FILTER (WHERE system_created = 'Y') AS system_aliases,
       list_sort(array_agg(DISTINCT full_path)) AS paths, max(f_bytes) AS bytes
FROM inv WHERE f_group_number IS NOT NULL
GROUP BY f_group_number, f_file_number, f_incarnation HAVING count(*) >= 2
"""

ORPHAN_ALIASES_SQL = f"""
WITH {_WALK}
SELECT a.group_number, a.name, a.parent_index, a.reference_index, a.alias_directory, a.file_number,
       a.file_incarnation,
       CASE WHEN a.group_number NOT IN (SELECT group_number FROM dg_current) THEN 'no_group'
            WHEN a.parent_index % 16777216 <> 0
                 AND a.parent_index NOT IN (SELECT reference_index FROM dg_aliases) THEN 'no_parent'
            ELSE 'unreachable_parent' END AS reason
FROM dg_aliases a
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.parent_index = a.parent_index AND p.name = a.name)
"""

DIRECTORY_USAGE_ROLLUP_SQL = f"""
WITH {_WALK}, {_INV},
nodes AS (SELECT DISTINCT full_path, CAST(depth AS INTEGER) AS depth FROM p WHERE alias_directory = 'Y'
          UNION SELECT '+' || name, 0 FROM dg_current),
m AS (SELECT DISTINCT n.full_path AS node, f_group_number, f_file_number, f_incarnation, f_bytes, f_space
      FROM nodes n JOIN inv ON starts_with(inv.full_path, n.full_path || '/')
      WHERE inv.f_group_number IS NOT NULL),
ms AS (SELECT node, count(*) AS files, sum(f_bytes) AS bytes, sum(f_space) AS s FROM m GROUP BY node),
u AS (SELECT n.full_path AS node, count(*) AS unmatched
      FROM nodes n JOIN inv ON starts_with(inv.full_path, n.full_path || '/')
      WHERE inv.f_group_number IS NULL GROUP BY n.full_path)
SELECT nodes.full_path, nodes.depth, coalesce(ms.files, 0) AS files,
       CAST(coalesce(ms.bytes, 0) AS BIGINT) AS bytes, CAST(coalesce(ms.s, 0) AS BIGINT) AS space_allocated,
       coalesce(u.unmatched, 0) AS unmatched
FROM nodes LEFT JOIN ms ON nodes.full_path = ms.node LEFT JOIN u ON nodes.full_path = u.node
"""

PATH_COMPONENTS_SQL = f"""
SELECT full_path, {_DG.format(p="full_path")} AS dg_name, {_DB.format(p="full_path")} AS db_name,
       CAST(length(full_path) - length(replace(full_path, '/', '')) AS INTEGER) AS depth,
       bool_or(db_name IS DISTINCT FROM {_DB.format(p="full_path")}) AS stored_db_name_differs
FROM file_history GROUP BY full_path
"""

ALIAS_CYCLES_SQL = """
WITH RECURSIVE a AS (SELECT DISTINCT group_number, parent_index, name, reference_index FROM dg_aliases),
w AS (
  SELECT parent_index AS sp, name AS sn, reference_index AS cur, 1 AS dist FROM a
  UNION ALL
  SELECT w.sp, w.sn, a.reference_index, w.dist + 1
  FROM w JOIN a ON a.parent_index = w.cur
  WHERE w.dist < (SELECT count(*) FROM a) AND NOT (a.parent_index = w.sp AND a.name = w.sn)),
c AS (SELECT w.sp, w.sn, min(w.dist) AS cycle_length
      FROM w JOIN a ON a.parent_index = w.cur AND a.parent_index = w.sp AND a.name = w.sn
      GROUP BY w.sp, w.sn)
SELECT a.group_number, a.parent_index, a.name, a.reference_index, CAST(c.cycle_length AS BIGINT) AS cycle_length
FROM a JOIN c ON a.parent_index = c.sp AND a.name = c.sn
"""
