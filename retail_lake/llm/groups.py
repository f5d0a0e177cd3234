"""Linking of similar items into groups.

Items that might be similar share a block.  ``linked_groups`` finds every group
that is connected by verified links, without testing all pairs of a block: one
item of each block is tested against the others first, and after that only
items that are not yet in one group.  A block of n copies so costs n tests.

The intermediate tables are small (ids and block keys).  They are written to the
cluster's shared folder, so a lost executor loses none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.sources.fs import work_dir

# Times that one item of each block is tested against the items of other groups
# before the pairs left are tested one by one.
STAR_ROUNDS = 2
# Items from which on an open block is handed over whole instead of pair by pair.
CROWD = 50
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fixed(df: DataFrame, name: str = "groups") -> DataFrame:
    """``df`` computed once, written to a new folder beside the session's checkpoints, and read from there.

    Reading from files also forgets the constraints that the optimizer derives for
    each column, which loops of joins and unions would otherwise pile up.

    The shuffle files of the computation go as soon as the table is written; nothing reads them
    again.  Otherwise those of a whole job would fill the disks until the driver collects garbage.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest item, ``root``, of the connected group of every ``item`` in links (a, b).

    Alternates two steps until nothing changes: each item passes the smallest item
    it knows to its larger neighbours, then to its smaller ones.  The number of
    rounds grows with the logarithm of the longest chain.
    """
    pairs = fixed(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = lambda: pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before, after = None, state()
    while after != before:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        wide = _to_smallest(both).where("item > root")
        narrow = _to_smallest(wide.select(F.col("item").alias("u"), F.col("root").alias("v"))).where("item > root")
        pairs = fixed(narrow.select(F.col("item").alias("u"), F.col("root").alias("v")).distinct())
        before, after = after, state()
    roots = pairs.select("v").distinct()
    return pairs.select(F.col("u").alias("item"), F.col("v").alias("root")).union(
        roots.select(F.col("v").alias("item"), F.col("v").alias("root"))
    )


def _joined_groups(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """``roots`` (item, root) after further links.  Only the groups that these join are searched, each as one item."""
    if roots is None:
        return connected_groups(links)
    root_of = lambda name: roots.select(F.col("item").alias(name), F.col("root").alias(f"{name}_root"))
    between = links.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left")
    found = connected_groups(between.select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b")))
    moved = roots.join(found.select(F.col("item").alias("root"), F.col("root").alias("to")), "root", "left")
    return fixed(
        moved.select("item", F.coalesce("to", "root").alias("root")).union(found.join(roots, "item", "left_anti"))
    )


def _to_smallest(neighbours: DataFrame) -> DataFrame:
    """Links every neighbour v of u, and u itself, to the smallest of u and its neighbours."""
    # Grouping by a hash as well leaves the join its own exchange, which Spark can split for a hot item.
    least = (
        neighbours.groupBy(F.xxhash64("u").alias("h"), "u")
        .agg(F.min("v").alias("m"))
        .select("u", F.least("u", "m").alias("root"))
    )
    return (
        neighbours.join(least, "u")
        .select(F.col("v").alias("item"), "root")
        .union(least.select(F.col("u").alias("item"), "root"))
    )


def linked_groups(
    blocks: DataFrame,
    verified: Callable[[DataFrame], DataFrame],
    verified_crowd: Callable[[DataFrame], DataFrame] | None = None,
    alike: Column | None = None,
    details: DataFrame | None = None,
    similar: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Groups of the items that verified links connect, and those links.

    ``blocks`` has rows (block, item); ``verified`` gets pairs (a, b) and returns
    those that are similar.  ``verified_crowd``, if given, gets the rows (block, item,
    root, n) of blocks with more than ``CROWD`` items that are not yet in one group
    and returns links that join their groups as all similar pairs would.  Every pair of items of a block is either tested or
    already in one group when its turn comes, so no group falls apart.

    ``alike``, if given, is a condition that all similar pairs meet, on the further columns of
    ``blocks``: ``a_size`` and ``b_size`` stand for a column ``size`` of the two items.  It is
    tested where pairs are made, so that no other pair is written or moved.

    ``details`` (item and further columns) and ``similar``, if given, serve for the pairs left after the
    stars: ``similar`` tells by ``a_`` and ``b_`` columns of ``details`` what ``verified`` would.  Pairs
    are then tested where they are made too, and only similar ones leave the join.

    Returns (item, root) for items with a link, and the links (a, b).
    """
    traits = [] if alike is None else [c for c in blocks.columns if c not in ("block", "item")]
    alike = F.lit(True) if alike is None else alike
    side = lambda rows, name: rows.select(
        "block", F.col("item").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("root", *traits)]
    )
    rows = fixed(blocks.select("block", "item", *traits).distinct().withColumn("root", F.col("item")))
    links = None
    roots = None
    for turn in range(STAR_ROUNDS):
        order = F.col("root") if turn == 0 else F.xxhash64("item", F.lit(turn))
        hubs = (
            rows.groupBy(F.xxhash64("block").alias("h"), "block")
            .agg(
                F.min(F.struct(order.alias("o"), "item", "root", *traits)).alias("hub"),
                F.min("root").alias("low"),
                F.max("root").alias("high"),
            )
            .where("low != high")
            .select("block", "hub.*")
        )
        tests = (
            side(rows, "a").join(side(hubs, "b"), "block")
            .where("a_root != b_root").where(alike)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        new = fixed(verified(tests))
        found = not new.isEmpty()
        if found:
            links = new if links is None else links.union(new)
            roots = _joined_groups(roots, new)
        rows = _open_rows(rows.select("block", "item", *traits), roots)
        if not found:
            break
    crowded = F.lit(False) if verified_crowd is None else F.col("n") > CROWD
    single = rows.where(~crowded)
    apart = F.expr("a_root != b_root and a < b")
    if similar is None:
        pairs = side(single, "a").join(side(single, "b"), "block")
        new = verified(pairs.where(apart).where(alike).select("a", "b").distinct())
    else:
        held = single.groupBy("item").agg(F.sort_array(F.collect_set("block")).alias("blocks"))
        single = single.join(held, "item").join(details, "item")
        traits += ["blocks", *[c for c in details.columns if c != "item"]]
        pairs = side(single, "a").join(side(single, "b"), "block")
        # A pair is tested in one of the blocks that it shares.  The pair decides in which, so no block gets all tests.
        shared = F.array_intersect("a_blocks", "b_blocks")
        here = F.col("block") == F.get(shared, F.pmod(F.xxhash64("a", "b"), F.size(shared)).cast("int"))
        # Nested, so that the dear conditions are only tested where the cheap ones hold.
        new = pairs.where(F.when(apart & alike, F.when(here, similar))).select("a", "b")
    if verified_crowd is not None:
        new = new.union(verified_crowd(rows.where(crowded)))
    new = fixed(new)
    if not new.isEmpty():
        links = new if links is None else links.union(new)
        roots = _joined_groups(roots, new)
    if links is None:
        links = new
        roots = new.select(F.col("a").alias("item"), F.col("a").alias("root"))
    return roots, links.distinct()


def shared_blocks(blocks: DataFrame) -> DataFrame:
    """The rows (block, item) of blocks with two rows at least.

    One shuffle by block serves both the search for such blocks and the join with them.
    """
    dealt = blocks.repartition("block")
    shared = dealt.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("block")
    return dealt.join(shared, "block").select("block", "item")


def _open_rows(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The rows of blocks that are not yet in one group, with the ``root`` of each item and the block's size ``n``."""
    rooted = _rooted(members, roots)
    open_blocks = (
        rooted.groupBy(F.xxhash64("block").alias("h"), "block")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low != high")
        .select("block", "n")
    )
    return fixed(rooted.join(open_blocks, "block"))


def _rooted(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return members.withColumn("root", F.col("item"))
    return members.join(roots, "item", "left").select(*members.columns, F.coalesce("root", "item").alias("root"))
