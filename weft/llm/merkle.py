"""A Merkle manifest of a dataset: proof, row by row, of what it held when the manifest was made.

Every row is hashed to a leaf. The leaves of a group (such as a source) stand in a fixed order;
every ``RUN`` neighbours are hashed to a parent until one node is left, the group's subroot, and
the subroots are joined to the root in the same way. Built levels are stored as rows that link a
node to its ancestor ``LEVELS`` levels up, with the siblings met on the way. To check rows, a
recursive query climbs from every leaf to the root: each round joins one stored link, appends its
siblings to the proof and folds them into the hash of the row as it is now.

A leaf's first link is kept beside it. The others are few, one for ``NODES`` leaves, so that Spark
can send them to the leaves, which then stay where they are. Where they are too many for that, no
join key meets more than ``NODES`` leaves, though all leaves of a group end in the same few nodes:
links high up are stored once for every block of leaves below them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.llm.common import staged

RUN = 3
LEVELS = 6
NODES = RUN ** LEVELS


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 over values written as text: ``-`` if null, else byte count, colon, value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within their ``group`` by ``order``, and
    ``places``, the group's size. The rows are sorted over all tasks at once; only the counts per
    group and task are summed up by group."""
    placed = staged(rows.orderBy(group, *order).withColumn("at", F.monotonically_increasing_id())
                    .withColumn("task", F.shiftright("at", 33)), "numbered-rows")
    counts = placed.groupBy(group, "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = staged(counts.select(
        group, "task", (F.col("first") - F.coalesce(F.sum("n").over(before), F.lit(0))).alias("shift"),
        F.sum("n").over(whole).alias("places")), "group-starts")
    return placed.join(shifts, [group, "task"]).withColumn("place", F.col("at") - F.col("shift")).drop("at", "task", "shift")


def _parents(hashes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / RUN).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(hashes, i * RUN + 1, RUN), ""), 256))


def _siblings(hashes: Column, node: Column) -> Column:
    """What stands beside a node in its run, before and after it."""
    first = node - F.pmod(node, F.lit(RUN))
    text = lambda start, n: F.unhex(F.array_join(F.slice(hashes, start + 1, n), ""))
    return F.struct(text(first, node - first).alias("before"), text(node + 1, first + RUN - node - 1).alias("after"))


def _stored_links(nodes: DataFrame, *carried: str) -> tuple[DataFrame, DataFrame]:
    """From ``group, leaves, place, places, hash``: the links ``LEVELS`` levels up with their siblings,
    and the nodes that they lead to. Groups stop at the level where one node is left."""
    gathered = nodes.groupBy("group", "leaves", "places", F.floor(F.col("place") / NODES).alias("parent")).agg(
        F.sort_array(F.collect_list(F.struct("place", "hash", *carried))).alias("nodes"))
    gathered = gathered.withColumn("level0", F.col("nodes.hash"))
    for level in range(LEVELS):
        below = F.col(f"level{level}")
        gathered = gathered.withColumn(f"level{level + 1}", F.when(F.col("places") > RUN ** level, _parents(below)))
    gathered = staged(gathered, "tree-levels")

    def link(node: Column, number: Column) -> Column:
        steps = [F.when(F.col("places") > RUN ** level, _siblings(F.col(f"level{level}"), F.floor(number / RUN ** level).cast("int")))
                 for level in range(LEVELS)]
        return F.struct(*[node[c].alias(c) for c in ("place", *carried)],
                        F.filter(F.array(*steps), lambda s: s.isNotNull()).alias("steps"))

    links = gathered.select("group", "leaves", (F.col("places") <= NODES).alias("last"), F.inline(F.transform("nodes", link)))
    top = F.coalesce(*[F.col(f"level{level}")[0] for level in range(LEVELS, -1, -1)])
    return links, gathered.select("group", "leaves", F.col("parent").alias("place"),
                                  F.ceil(F.col("places") / NODES).alias("places"), top.alias("hash"))


def tree(nodes: DataFrame, *carried: str) -> tuple[list[DataFrame], DataFrame]:
    """The links of every height, those of the leaves with their ``carried`` columns, and the top of
    every group: ``group, leaves, hash``."""
    first, nodes = _stored_links(nodes, *carried)
    links, tops = [first], []
    while True:
        tops.append(nodes.where("places = 1").select("group", "leaves", "hash"))
        nodes = nodes.where("places > 1")
        if not nodes.limit(1).count():
            return links, staged(reduce(DataFrame.unionByName, tops), "tree-tops")
        found, nodes = _stored_links(nodes)
        links.append(found)


def _ways(subroots: DataFrame) -> tuple[DataFrame, str | None]:
    """Each group's steps from its subroot to the root, as ``name, way``, and the root."""
    over = staged(numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "hash"), "group", "name"),
                  "subroot-places")
    (ways, *links), top = tree(over.select("group", "place", "places", "hash", "name", F.col("places").alias("leaves")), "name")
    for height, link in enumerate(links, 1):
        ways = ways.join(link.select(F.col("place").alias("node"), F.col("steps").alias("more")),
                         F.floor(F.col("place") / NODES ** height) == F.col("node")).select(
            "name", "place", F.concat("steps", "more").alias("steps"))
    root = top.select("hash").first()
    return staged(ways.select("name", F.col("steps").alias("way")), "ways-to-root"), root["hash"] if root else None


def _to_root(links: DataFrame, ways: DataFrame) -> DataFrame:
    """``links``, of which the last ones of their groups go on to the root."""
    whole = links.where("last").join(ways, F.col("group") == F.col("name")).withColumn("steps", F.concat("steps", "way"))
    return links.where("not last").unionByName(whole.select(*links.columns))


def build_manifest(rows: DataFrame, *order: str, carried: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The manifest of ``rows``, which carry the name of their ``group`` and their ``leaf`` hash: their ``place`` in
    the group and first link beside the ``carried`` columns, all further links, and each group's ``subroot``
    with the ``root``.

    Rows of a group stand in the given order, missing values first; rows with equal values there are
    ordered by leaf. Groups are ordered by name, a missing name first. An empty table has no root.
    """
    named = rows.withColumn("group", F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-")))
    placed = numbered(named, "group", *order, "leaf").withColumn("hash", F.col("leaf")).withColumn("leaves", F.col("places"))
    (first, *steps), subroots = tree(placed, *carried)
    ways, root = _ways(subroots)
    links = [first.limit(0).select("group", F.lit(0).alias("height"), "place", "steps", "last")]
    for height, link in enumerate(steps, 1):
        below = NODES ** (height - 1)
        end = F.least((F.col("place") + 1) * below, F.ceil(F.col("leaves") / NODES))
        blocks = F.explode(F.sequence(F.col("place") * below, end - 1))
        links.append(link.select("group", F.lit(height).alias("height"), blocks.alias("place"), "steps", "last"))
    return (staged(_to_root(first.drop("leaves"), ways), "leaf-links"),
            staged(_to_root(reduce(DataFrame.unionByName, links), ways), "links"),
            subroots.select("group", F.col("hash").alias("subroot"), F.lit(root).cast("string").alias("root")))


FOLDED = """
  aggregate({steps}, {hash}, (h, s) -> unhex(sha2(concat(lower(hex(s.before)), lower(hex(h)), lower(hex(s.after))), 256))) AS folded,
  concat({proof}, aggregate({steps}, X'', (p, s) -> concat(p, s.before, s.after))) AS proof
"""
CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT id, `group`, place DIV {{nodes}} AS block, 1 AS height, last, {FOLDED.format(steps="steps", hash="now", proof="X''")}
  FROM {{leaves}}
  UNION ALL
  SELECT c.id, c.`group`, c.block, c.height + 1, l.last, {FOLDED.format(steps="l.steps", hash="c.folded", proof="c.proof")}
  FROM climb c JOIN {{links}} l ON l.`group` = c.`group` AND l.place = c.block AND l.height = c.height
  WHERE NOT c.last
)
SELECT id, `group`, lower(hex(folded)) AS folded, sha2(lower(hex(proof)), 256) AS proof_sha256 FROM climb WHERE last
"""


def climb_to_root(leaves: DataFrame, links: DataFrame) -> DataFrame:
    """For each of ``leaves`` (with their first link, an ``id`` and ``now``, the binary hash of the row as it is now):
    ``folded``, the root that this hash leads to with the stored siblings, and ``proof_sha256``, a
    digest of those siblings from the leaf up."""
    session = leaves.sparkSession
    before = session.conf.get("spark.sql.cteRecursionRowLimit")
    session.conf.set("spark.sql.cteRecursionRowLimit", "-1")  # every round has a row for each leaf
    try:
        return staged(session.sql(CLIMB, leaves=leaves, links=links, nodes=NODES), "climbed")
    finally:
        session.conf.set("spark.sql.cteRecursionRowLimit", before)


def verify_rows(rows: DataFrame, group: Column | str, id_column: str, leaf: Column, now: Column) -> DataFrame:
    """Make the manifest of ``rows`` from their ``leaf`` hashes and check the hashes ``now`` against it:
    ``id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row.

    Rows stand in the order of their ids within their ``group``. Ids, groups and other values may be missing
    or repeat, an empty table gives an empty result, and further columns are not read.
    """
    leaf = leaf.alias("leaf")
    hashed = staged(rows.select(F.col(id_column).alias("own_id"), (F.col(group) if isinstance(group, str) else group).alias("group"),
                                leaf, F.unhex(now).alias("now")), "row-hashes")
    hashed = hashed.withColumn("id", F.struct("own_id", F.unhex("leaf").alias("leaf")))
    leaves, links, subroots = build_manifest(hashed, "own_id", carried=("id", "now"))
    return climb_to_root(leaves, links).join(subroots, "group").select(
        F.col("id.own_id").alias(id_column), F.lower(F.hex("id.leaf")).alias("leaf"), "subroot", "root", "proof_sha256",
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
