"""The alias tree: full paths, the file inventory and tree diagnostics.

Aliases form a tree per disk group: an alias's children are the aliases whose
``parent_index`` equals its ``reference_index``; roots have a ``parent_index``
that is a multiple of 2^24.  Paths are ``+GROUP/name/.../name``.

The walk iterates only over *internal* aliases (those that are some alias's
parent, i.e. directories), one join per tree level, and attaches all leaves in
one final join.  Files vastly outnumber directories, so the iterated set stays
small, and each level is checkpointed so the plan does not grow with depth.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetrack.functions.dates import format_second
from spacetrack.functions.paths import database_of, group_name_of
from spacetrack.session import work_area

ROOT_SPAN = 1 << 24
# Most bytes of directory paths sent to every task by a broadcast join; the walk
# measures each level, and larger levels are joined by a shuffle.
BROADCAST_BYTES = 32 << 20
ALIAS_COLUMNS = ("group_number", "name", "parent_index", "reference_index", "alias_directory",
                 "file_number", "file_incarnation")


class AliasCycleError(RuntimeError):
    """A cycle of aliases is reachable from a root, so paths are unbounded."""


def is_root(parent_index: Column | str = "parent_index") -> Column:
    p = F.col(parent_index) if isinstance(parent_index, str) else parent_index
    return p % ROOT_SPAN == 0


def _tree_nodes(aliases: DataFrame, groups: DataFrame) -> DataFrame:
    """Aliases of mounted groups with their group's name attached."""
    names = groups.select("group_number", F.col("name").alias("group_name"))
    return aliases.join(names, "group_number")


def _directory_routes(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Every route to every reachable internal alias (reference_index, rel, depth),
    and the size of all routes in bytes.

    ``rel`` is the path below the group, names joined by ``/``.  Each level is
    one join of the previous level with the internal aliases.  A level is
    computed and measured once (persisted for that), then checkpointed to the
    session's shared folder, so the next level's plan starts from a scan of
    it: the plan, and the time per level, stay constant however deep the tree.
    """
    work_area(nodes.sparkSession)  # checkpoints go to the session's shared folder
    keep = StorageLevel.MEMORY_AND_DISK
    parents = nodes.select(F.col("parent_index").alias("reference_index")).distinct()
    # Hash-partitioned on the join key once, so a level too large to broadcast
    # shuffles only the frontier, never the directory set again.
    internal = (nodes.join(parents, "reference_index", "left_semi")
                .select("parent_index", "reference_index", "name")
                .repartition("parent_index").checkpoint())
    frontier = (internal.where(is_root())
                .select("reference_index", F.col("name").alias("rel"), F.lit(1).alias("depth"),
                        F.array("reference_index").alias("seen"), F.lit(False).alias("loop")))
    # Text and ancestors of a row, and 64 bytes for its fixed part.
    row_bytes = F.coalesce(F.octet_length("rel"), F.lit(0)) + 8 * F.size("seen") + 64
    levels = []
    while True:
        frontier = frontier.persist(keep)
        try:
            size, loops = frontier.agg(F.sum(row_bytes), F.count_if("loop")).first()
            if loops:
                raise AliasCycleError("a cycle in the alias tree is reachable from a root")
            written = frontier.checkpoint() if size else None
        finally:
            frontier.unpersist()
        if not size:
            break
        levels.append((size, written.drop("seen", "loop")))
        parent = F.broadcast(written) if size <= BROADCAST_BYTES else written
        frontier = (internal.alias("c")
                    .join(parent.alias("p"), F.col("c.parent_index") == F.col("p.reference_index"))
                    .select(F.col("c.reference_index").alias("reference_index"),
                            F.concat(F.col("p.rel"), F.lit("/"), F.col("c.name")).alias("rel"),
                            (F.col("p.depth") + 1).alias("depth"),
                            F.array_append(F.col("p.seen"), F.col("c.reference_index")).alias("seen"),
                            F.array_contains(F.col("p.seen"), F.col("c.reference_index"))
                            .alias("loop")))
    routes = internal.select("reference_index", F.col("name").alias("rel"),
                             F.lit(1).alias("depth")).limit(0)
    for _, lvl in levels:
        routes = routes.unionByName(lvl)
    return routes, sum(size for size, _ in levels)


def resolve_paths(aliases: DataFrame, groups: DataFrame) -> DataFrame:
    """Full path of every alias reachable from a root, once per route.

    Aliases of groups missing from ``groups`` (and anything reachable only
    through them) are left out.  A reachable cycle raises ``AliasCycleError``.
    """
    nodes = _tree_nodes(aliases, groups)
    dirs, size = _directory_routes(nodes)
    dirs = F.broadcast(dirs) if size <= BROADCAST_BYTES else dirs
    roots = nodes.where(is_root()).select(
        *ALIAS_COLUMNS, "group_name", "system_created",
        F.lit(1).alias("depth"), F.col("name").alias("rel"))
    below = (nodes.alias("n")
             .join(dirs.alias("d"), F.col("n.parent_index") == F.col("d.reference_index"))
             .select(*[F.col(f"n.{c}") for c in ALIAS_COLUMNS], "n.group_name", "n.system_created",
                     (F.col("d.depth") + 1).alias("depth"),
                     F.concat(F.col("d.rel"), F.lit("/"), F.col("n.name")).alias("rel")))
    out = roots.unionByName(below)
    return out.select(*ALIAS_COLUMNS, "system_created", F.col("depth").cast("int"),
                      F.concat(F.lit("+"), F.col("group_name"), F.lit("/"), F.col("rel"))
                      .alias("full_path"))


def _with_files(paths: DataFrame, files: DataFrame) -> DataFrame:
    """File-name aliases with the matching current file's columns (left join).

    The file columns come from the file side, so an alias without a file keeps
    its path with NULL identity and metrics.
    """
    leaves = paths.where(F.col("alias_directory") == "N")
    f = files.select(*[F.col(c).alias(f"f_{c}") for c in files.columns])
    cond = ((F.col("group_number") == F.col("f_group_number"))
            & (F.col("file_number") == F.col("f_file_number"))
            & (F.col("file_incarnation") == F.col("f_incarnation")))
    return leaves.join(f, cond, "left")


def file_inventory(aliases: DataFrame, groups: DataFrame, files: DataFrame,
                   paths: DataFrame | None = None) -> DataFrame:
    """One row per reachable file name, with group, database, path and metrics."""
    paths = paths if paths is not None else resolve_paths(aliases, groups)
    inv = _with_files(paths, files)
    return inv.select(
        group_name_of("full_path").alias("dg_name"), database_of("full_path").alias("db_name"),
        F.col("f_group_number").alias("group_number"), F.col("f_file_number").alias("file_number"),
        F.col("f_incarnation").alias("incarnation"), "full_path",
        F.col("f_block_size").alias("block_size"), F.col("f_bytes").alias("bytes"),
        F.col("f_space").alias("space_allocated"), "system_created",
        F.col("f_type").alias("file_type"),
        format_second("f_creation_date").alias("creation_date"))


def file_rows(aliases: DataFrame, groups: DataFrame, files: DataFrame, snap_id: int,
              paths: DataFrame | None = None) -> DataFrame:
    """The current inventory as history rows stamped with ``snap_id``."""
    paths = paths if paths is not None else resolve_paths(aliases, groups)
    inv = _with_files(paths, files)
    return inv.select(
        F.col("f_group_number").alias("group_number"), F.col("f_file_number").alias("file_number"),
        F.col("f_incarnation").alias("incarnation"), F.lit(snap_id).cast("long").alias("snap_id"),
        database_of("full_path").alias("db_name"), "full_path",
        F.col("f_block_size").alias("block_size"), F.col("f_blocks").alias("blocks"),
        F.col("f_bytes").alias("bytes"), F.col("f_space").alias("space_allocated"),
        F.col("f_type").alias("file_type"))


def unmatched_aliases(aliases: DataFrame, groups: DataFrame, files: DataFrame,
                      paths: DataFrame | None = None) -> DataFrame:
    """Reachable file names whose file is gone, and why."""
    paths = paths if paths is not None else resolve_paths(aliases, groups)
    inv = _with_files(paths, files).where(F.col("f_group_number").isNull())
    numbers = files.select("group_number", "file_number").distinct().withColumn("_known", F.lit(True))
    out = inv.join(numbers, ["group_number", "file_number"], "left")
    reason = F.when(F.col("_known"), "incarnation_mismatch").otherwise("no_file")
    return out.select("full_path", "group_number", "file_number", "file_incarnation",
                      "system_created", reason.alias("reason"))


def files_without_alias(aliases: DataFrame, groups: DataFrame, files: DataFrame,
                        paths: DataFrame | None = None) -> DataFrame:
    """Current files that no reachable file name points to."""
    paths = paths if paths is not None else resolve_paths(aliases, groups)
    named = (paths.where(F.col("alias_directory") == "N")
             .select("group_number", "file_number", F.col("file_incarnation").alias("incarnation")))
    return files.join(named, ["group_number", "file_number", "incarnation"], "left_anti")


def multi_alias_files(aliases: DataFrame, groups: DataFrame, files: DataFrame,
                      paths: DataFrame | None = None) -> DataFrame:
    """Current files reached under two or more names."""
    inv = file_inventory(aliases, groups, files, paths).where(F.col("group_number").isNotNull())
    out = (inv.groupBy("group_number", "file_number", "incarnation")
           .agg(F.count(F.lit(1)).alias("aliases"),
                F.count_if(F.col("system_created") == "Y").alias("system_aliases"),
                F.array_sort(F.collect_set("full_path")).alias("paths"),
                F.max("bytes").alias("bytes")))
    return out.where(F.col("aliases") >= 2)


def orphan_aliases(aliases: DataFrame, groups: DataFrame,
                   paths: DataFrame | None = None) -> DataFrame:
    """Aliases no walk from a root reaches, with the reason.

    ``no_group``: the group is not mounted; ``no_parent``: not a root and no
    alias carries its parent index; ``unreachable_parent``: the parent exists
    but is itself unreached (cycles included).
    """
    paths = paths if paths is not None else resolve_paths(aliases, groups)
    reached = paths.select("parent_index", "name").distinct()
    missed = aliases.join(reached, ["parent_index", "name"], "left_anti")
    mounted = groups.select("group_number").distinct().withColumn("_mounted", F.lit(True))
    refs = aliases.select(F.col("reference_index").alias("parent_index")).distinct() \
                  .withColumn("_has_parent", F.lit(True))
    out = missed.join(mounted, "group_number", "left").join(refs, "parent_index", "left")
    reason = (F.when(F.col("_mounted").isNull(), "no_group")
              .when(~is_root() & F.col("_has_parent").isNull(), "no_parent")
              .otherwise("unreachable_parent"))
    return out.select("group_number", "name", "parent_index", "reference_index", "alias_directory",
                      "file_number", "file_incarnation", reason.alias("reason"))


def alias_cycles(aliases: DataFrame) -> DataFrame:
    """Aliases lying on a directed cycle, with the length of the shortest one.

    First the graph is trimmed: aliases without a predecessor or without a
    successor cannot lie on a cycle and are removed, level by level, until
    nothing changes.  What remains is the cyclic core (normally empty); a
    breadth-first search from every alias of the core then finds the shortest
    way back to itself.
    """
    work_area(aliases.sparkSession)  # checkpoints go to the session's shared folder
    core = aliases.select("group_number", "parent_index", "name", "reference_index").distinct()
    size = core.count()
    while size:
        succ = core.select(F.col("parent_index").alias("reference_index")).distinct()
        pred = core.select(F.col("reference_index").alias("parent_index")).distinct()
        trimmed = core.join(succ, "reference_index", "left_semi") \
                      .join(pred, "parent_index", "left_semi").checkpoint()
        new_size = trimmed.count()
        core = trimmed
        if new_size == size:
            break
        size = new_size
    edges = core.select(F.col("parent_index").alias("e_parent"), F.col("name").alias("e_name"),
                        F.col("reference_index").alias("e_ref"))
    state = core.select(F.col("parent_index").alias("s_parent"), F.col("name").alias("s_name"),
                        F.col("reference_index").alias("cur_ref"),
                        F.col("parent_index").alias("cur_parent"), F.col("name").alias("cur_name"),
                        F.lit(1).cast("long").alias("dist")).checkpoint()
    visited = state.select("s_parent", "s_name", "cur_parent", "cur_name")
    found = []
    steps = 0
    while size and not state.isEmpty() and steps <= size:
        steps += 1
        nxt = (state.join(edges, F.col("cur_ref") == F.col("e_parent"))
               .select("s_parent", "s_name", F.col("e_ref").alias("cur_ref"),
                       F.col("e_parent").alias("cur_parent"), F.col("e_name").alias("cur_name"),
                       (F.col("dist") + 1).alias("dist"), F.col("dist").alias("prev")))
        closed = nxt.where((F.col("cur_parent") == F.col("s_parent")) & (F.col("cur_name") == F.col("s_name")))
        found.append(closed.select(F.col("s_parent").alias("parent_index"), F.col("s_name").alias("name"),
                                   F.col("prev").alias("cycle_length")).checkpoint())
        done = closed.select("s_parent", "s_name").distinct()
        nxt = (nxt.join(done, ["s_parent", "s_name"], "left_anti")
               .join(visited, ["s_parent", "s_name", "cur_parent", "cur_name"], "left_anti")
               .groupBy("s_parent", "s_name", "cur_parent", "cur_name")
               .agg(F.min("cur_ref").alias("cur_ref"), F.min("dist").alias("dist"))
               .checkpoint())
        # Visited states only ever grow; a state reached again is never shorter.
        visited = visited.unionByName(nxt.select("s_parent", "s_name", "cur_parent", "cur_name")).checkpoint()
        state = nxt
    if not found:
        return aliases.sparkSession.createDataFrame(
            [], "group_number bigint, parent_index bigint, name string, reference_index bigint, "
                "cycle_length bigint")
    cycles = found[0]
    for f in found[1:]:
        cycles = cycles.unionByName(f)
    cycles = cycles.groupBy("parent_index", "name").agg(F.min("cycle_length").alias("cycle_length"))
    return (core.join(cycles, ["parent_index", "name"])
            .select("group_number", "parent_index", "name", "reference_index",
                    F.col("cycle_length").cast("long")))


def directory_usage_rollup(aliases: DataFrame, groups: DataFrame, files: DataFrame,
                           paths: DataFrame | None = None) -> DataFrame:
    """Files and space below every directory, like a disk-usage listing.

    Each file name contributes to every directory on its path: its path's
    slash-prefixes are generated per row and joined to the directory nodes, so
    the work is spread over all files (a group root, which holds everything
    below it, is combined map-side by the aggregates).
    """
    paths = paths if paths is not None else resolve_paths(aliases, groups)
    dirs = paths.where(F.col("alias_directory") == "Y").select("full_path", "depth")
    tops = groups.select(F.concat(F.lit("+"), F.col("name")).alias("full_path"),
                         F.lit(0).cast("int").alias("depth"))
    nodes = dirs.unionByName(tops).distinct()
    leaves = _with_files(paths, files).select(
        "full_path", "f_group_number", "f_file_number", "f_incarnation", "f_bytes", "f_space")
    parts = F.split(F.col("full_path"), "/")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                           lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    below = leaves.select(F.explode(prefixes).alias("node"), "f_group_number", "f_file_number",
                          "f_incarnation", "f_bytes", "f_space")
    # Names without a file have a NULL identity, so they form one group per node.
    held = (below.groupBy("node", "f_group_number", "f_file_number", "f_incarnation")
            .agg(F.count(F.lit(1)).alias("names"), F.max("f_bytes").alias("b"), F.max("f_space").alias("s"))
            .groupBy("node")
            .agg(F.count("f_group_number").alias("files"), F.sum("b").alias("bytes"),
                 F.sum("s").alias("space_allocated"),
                 F.sum(F.when(F.col("f_group_number").isNull(), F.col("names"))).alias("unmatched")))
    out = nodes.join(held, nodes.full_path == held.node, "left").drop("node")
    return out.select("full_path", "depth",
                      F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                      F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
                      F.coalesce("space_allocated", F.lit(0)).cast("long").alias("space_allocated"),
                      F.coalesce("unmatched", F.lit(0)).cast("long").alias("unmatched"))


def path_components(file_history: DataFrame) -> DataFrame:
    """Group and database names derived from each stored path, and whether a
    stored ``db_name`` disagrees with the derived one."""
    derived = database_of("full_path")
    flagged = file_history.select(
        "full_path", (~F.col("db_name").eqNullSafe(derived)).alias("_differs"))
    per_path = flagged.groupBy("full_path").agg(F.max("_differs").alias("stored_db_name_differs"))
    slashes = F.length("full_path") - F.length(F.regexp_replace("full_path", "/", ""))
    return per_path.select(
        "full_path", group_name_of("full_path").alias("dg_name"),
        database_of("full_path").alias("db_name"), slashes.cast("int").alias("depth"),
        "stored_db_name_differs")
