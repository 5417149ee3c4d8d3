"""Prefix trie of conversations: which turns conversations share from their start on.

It is built like a burst trie.  At first all conversations are in one container below the
root.  A container that is too large bursts: its conversations move into one container
for each next turn, below the trie head they share.  The other containers are small
enough for one task, which sorts their conversations and sweeps them into nodes.  The
heads above the containers are then summed up from the containers.

Turns are known by 16-byte ids, so a conversation is a path of bytes and a head is a
prefix of it.  Equal conversations are counted before anything else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetrack.llm.common import mapped, saved

ID_BYTES = 16
IDS_PER_CHUNK = 100_000
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
NOTHING = hashlib.sha256().hexdigest()


def turn_paths(turns: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Each conversation's turns in order: ``key, turns`` with an ``id`` and the text's ``size`` in bytes.

    ``turns`` has a row with ``role`` and ``text`` for every turn.  A NULL role or text counts
    as empty.  Turns without a number come first; equal numbers are ordered by their ids.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col(order), F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
                    .alias("id"), F.octet_length(text).alias("size"))
    # Structs compare field by field, and NULL is the smallest number.
    return turns.groupBy(key).agg(F.array_sort(F.collect_list(turn)).alias("turns")).withColumn(
        "turns", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size"))))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from their start on."""
    most = min(len(a), len(b)) // ID_BYTES
    return next((i for i in range(most) if a[i * ID_BYTES:(i + 1) * ID_BYTES] != b[i * ID_BYTES:(i + 1) * ID_BYTES]),
                most)


def prefix(path: str | Column, turns: str | Column) -> Column:
    path = F.col(path) if isinstance(path, str) else path
    return F.substring(path, F.lit(1), (F.col(turns) if isinstance(turns, str) else turns) * ID_BYTES)


def distinct_paths(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """Every different path once: ``path, sizes, n, least, ends``.

    ``ends`` is the SHA-256 of the ascending, comma-joined ids of the conversations with that
    path.  The ids are joined in chunks, so however many there are, a task holds one chunk.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["id"]), ""))
    chunks = conversations.select(path.alias("path"), F.transform("turns", lambda t: t["size"].cast("long"))
                                  .alias("sizes"), F.col(key).cast("long").alias("id")) \
        .groupBy("path", F.floor(F.col("id") / IDS_PER_CHUNK).alias("chunk")).agg(
            F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("id").alias("least"),
            F.array_join(F.array_sort(F.collect_list("id")).cast("array<string>"), ",").alias("ids"))

    def digest(parts: Iterator[list[list]]) -> Iterator[list]:
        rows = (row for columns in parts for row in zip(*columns))
        done = []
        for path, own in groupby(rows, itemgetter(0)):
            path, _, sizes, n, least, ids = next(own)
            ends = hashlib.sha256(ids.encode())
            for *_, more, _, ids in own:
                n += more
                ends.update(b"," + ids.encode())
            done.append((path, sizes, n, least, ends.hexdigest()))
            if len(done) == 1000:
                yield list(zip(*done))
                done = []
        if done:
            yield list(zip(*done))

    return mapped(chunks.repartition("path").sortWithinPartitions("path", "chunk"),
                  "path binary, sizes array<long>, n long, least long, ends string", digest, 100)


def burst(paths: DataFrame, most_paths: int) -> tuple[DataFrame, DataFrame]:
    """Containers of at most ``most_paths`` paths, and the paths that end at a head above them.

    Both have the columns of ``paths`` and ``depth``, the number of turns of the head.  A
    container moves down to where its paths part in one step, however long their common start.
    """
    def parting(parts: Iterator[list[list]]) -> Iterator[list]:
        for heads, depths, least, most in parts:
            yield [heads, depths, [shared_turns(a, b) for a, b in zip(least, most)]]

    settled, ended, left = [], [], paths.withColumn("depth", F.lit(0))
    while True:
        left = left.withColumn("head", prefix("path", "depth"))
        large = left.groupBy("head", "depth").agg(
            F.count("*").alias("paths"), F.min("path").alias("least"), F.max("path").alias("most")).where(
            F.col("paths") > most_paths).select("head", "depth", "least", "most")
        large = saved(mapped(large, "head binary, depth int, parts int", parting), "burst_heads")
        if large.isEmpty():
            settled.append(left.drop("head"))
            break
        settled.append(left.join(large, ["head", "depth"], "left_anti").drop("head"))
        moved = saved(left.join(large, ["head", "depth"]).drop("head", "depth"), "burst_paths")
        ends_here = F.octet_length("path") == F.col("parts") * ID_BYTES
        ended.append(moved.where(ends_here).withColumnRenamed("parts", "depth"))
        left = moved.where(~ends_here).withColumn("depth", F.col("parts") + 1).drop("parts")
    return (reduce(DataFrame.unionByName, settled),
            reduce(DataFrame.unionByName, ended) if ended else left.limit(0).drop("head"))


def sweep(paths: list[tuple], depth: int) -> list[list]:
    """The nodes of one container from its sorted ``(path, sizes, n, least, ends)``.

    A node is a list of its depth, its parent's place in the list, the bytes of its last text,
    members, their least id, children, leaves, saved bytes and the digest of its ends.  The
    container's own head, at ``depth``, comes first.
    """
    nodes: list[list] = []
    stack: list[int] = []  # open nodes from the head down
    before = None
    for path, sizes, n, least, ends in paths:
        kept = 0 if before is None else shared_turns(before, path) - depth + 1
        del stack[kept:]
        for level in range(depth + kept, len(sizes) + 1):
            nodes.append([level, stack[-1] if stack else None, sizes[level - 1] if level else 0,
                          0, None, 0, 0, 0, NOTHING])
            stack.append(len(nodes) - 1)
        end = nodes[stack[-1]]
        end[3], end[4], end[8] = n, least, ends
        before = path
    for node in reversed(nodes):  # children come after their parents
        if not node[5]:
            node[6] = 1
        node[7] += (node[3] - 1) * node[2]
        if node[1] is not None:
            parent = nodes[node[1]]
            parent[3] += node[3]
            parent[4] = node[4] if parent[4] is None else min(parent[4], node[4])
            parent[5] += 1
            parent[6] += node[6]
            parent[7] += node[7]
    return nodes


def swept(containers: DataFrame) -> DataFrame:
    """All nodes of all containers; the row of a container's head also has its path and sizes."""
    def apply(parts: Iterator[list[list]]) -> Iterator[list]:
        rows = (row for columns in parts for row in zip(*columns))
        for (head, depth), own in groupby(rows, itemgetter(0, 1)):
            own = [row[2:] for row in own]
            nodes = sweep(own, depth)
            for at in range(0, len(nodes), 10_000):
                yield list(zip(*(
                    (least, level, None if parent is None else nodes[parent][4], n, children, leaves, saved_bytes,
                     ends, None if at + i else head, None if at + i else own[0][1][:depth])
                    for i, (level, parent, _, n, least, children, leaves, saved_bytes, ends)
                    in enumerate(nodes[at:at + 10_000]))))

    keyed = containers.select(prefix("path", "depth").alias("head"), "depth", "path", "sizes", "n", "least", "ends")
    return mapped(keyed.repartition("head", "depth").sortWithinPartitions("head", "depth", "path"),
                  f"{NODE}, head binary, head_sizes array<long>", apply)


def upper_nodes(heads: DataFrame, ended: DataFrame) -> DataFrame:
    """The nodes above the containers, with their ``key`` and their parent's ``above``.

    ``heads`` are the head rows of the containers, ``ended`` the paths that end above them.
    Every one of them adds to all nodes on its way up.
    """
    below = heads.select(F.col("head").alias("path"), F.col("head_sizes").alias("sizes"), F.col("depth").alias("to"),
                         F.col("n_convs").alias("n"), F.col("conv_id").alias("least"), "n_leaves", "saved_tokens",
                         F.lit(None).cast("string").alias("ends")).where(F.col("to") > 0).unionByName(
        ended.select("path", "sizes", F.col("depth").cast("long").alias("to"), "n", "least",
                     F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), "ends"))
    at_end = F.col("ends").isNotNull() & (F.col("depth") == F.col("to"))
    ways = below.withColumn("depth", F.explode(F.sequence(F.lit(0).cast("long"), F.when(
        F.col("ends").isNull(), F.col("to") - 1).otherwise(F.col("to"))))).select(
        F.md5(prefix("path", "depth")).alias("key"), "depth", "n", "least", "n_leaves", "saved_tokens",
        F.when(~at_end, F.md5(prefix("path", F.col("depth") + 1))).alias("child"),
        F.when(at_end, F.col("ends")).alias("ends"), prefix("path", "depth").alias("path"),
        F.when(F.col("depth") > 0, F.get("sizes", F.col("depth") - 1)).otherwise(0).alias("size"))
    sums = [F.sum(c).alias(c) for c in ("n", "n_leaves", "saved_tokens")]
    same = [F.min("least").alias("least"), F.max("ends").alias("ends"), F.first("path").alias("path"),
            F.first("size").alias("size")]
    nodes = saved(ways.groupBy("key", "depth", "child").agg(*sums, *same).groupBy("key", "depth").agg(
        F.count("child").alias("n_children"), *sums, *same), "upper_nodes")
    own = nodes.select(((F.col("n") - 1) * F.col("size")).alias("own"), "path", F.explode(
        F.sequence(F.lit(0).cast("long"), "depth")).alias("depth"))
    own = own.groupBy(F.md5(prefix("path", "depth")).alias("key")).agg(F.sum("own").alias("own"))
    return nodes.join(own, "key").select(
        "key", F.when(F.col("depth") > 0, F.md5(prefix("path", F.col("depth") - 1))).alias("above"),
        F.col("least").alias("conv_id"), "depth", F.col("n").alias("n_convs"), "n_children", "n_leaves",
        (F.col("saved_tokens") + F.col("own")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256"))


def prefix_trie(conversations: DataFrame, key: str = "conv_id", most_paths: int = 2_000) -> DataFrame:
    """One row for every distinct start of a conversation, down to whole conversations.

    ``conversations`` has a distinct integer ``key`` and the ``turns`` of :func:`turn_paths`.
    A node is named by the smallest member's ``conv_id`` and its ``depth`` in turns.
    ``parent_conv_id`` names its parent (NULL at the root).  ``n_convs`` counts its members,
    ``n_children`` its next turns, ``n_leaves`` the ends of branches below it.
    ``saved_tokens`` are the bytes that the members need not repeat when each node's last text is kept
    once, summed over the node and all below it.  ``ends_sha256`` tells which conversations
    end there.  NULL keys are left out, a conversation without turns is a member of the root,
    and an empty table gives an empty trie.
    """
    paths = saved(distinct_paths(conversations.where(F.col(key).isNotNull()), key), "conversation_paths")
    containers, ended = burst(paths, most_paths)
    nodes = saved(swept(containers), "container_nodes")
    columns = [field.split()[0] for field in NODE.split(", ")]
    heads = nodes.where("head IS NOT NULL")
    upper = saved(upper_nodes(heads, ended), "trie_heads")
    parents = upper.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    # A container below the root finds its parent among the heads above it.
    tops = heads.drop("parent_conv_id").withColumn("above", F.when(
        F.col("depth") > 0, F.md5(prefix("head", F.col("depth") - 1)))).unionByName(upper, allowMissingColumns=True)
    return nodes.where("head IS NULL").select(*columns).unionByName(
        tops.join(parents, "above", "left").select(*columns))
