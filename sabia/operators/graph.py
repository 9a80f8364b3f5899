"""Work on links between rows: groups, ways back to an origin, and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sabia.session import checkpoint_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the smallest node reachable.

    Each round links a node's larger neighbours to its smallest one, then all
    its smaller neighbours too, which turns any graph into stars in a number of
    rounds that grows with the logarithm of its size. The driver sees only the
    count and a checksum of the links.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()).checkpoint()
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where(F.col("b") > F.col("a")).join(least, "a") \
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = large.checkpoint()
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down, "a").where(F.col("b") != F.col("least")) \
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.unionAll(down.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen:
            break
        seen = mark
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionAll(edges.select("b", "b").toDF("node", "component").distinct())


def origins(links: DataFrame) -> DataFrame:
    """``id, root, steps``: where each chain of ``id, parent`` ends, and how far away that is.

    ``id`` must be unique. A root is an id that has no parent itself. Ids whose chain runs into a
    loop have no row. Each round doubles the length of the way that is known, so
    a chain of a thousand links takes ten rounds.
    """
    checkpoint_root(links.sparkSession)
    ways = links.select("id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("steps"),
                        F.lit(False).alias("ended")).checkpoint()
    done = 0
    while True:
        onward = ways.select(F.col("id").alias("root"), F.col("root").alias("_next"),
                             F.col("steps").alias("_more"), F.col("ended").alias("_ended"))
        # Ended ways stay out of the join, so that a popular root draws no rows together.
        ways = ways.where("ended").unionByName(
            ways.where("NOT ended").join(onward, "root", "left").select(
                "id", F.coalesce("_next", "root").alias("root"),
                (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps"),
                F.coalesce("_ended", F.lit(True)).alias("ended"))).checkpoint()
        ended, whole = ways.agg(F.count_if("ended"), F.count("*")).first()
        # What gets no shorter way to an end has none: it is a loop, or leads to one.
        if ended in (done, whole):
            return ways.where("ended").select("id", "root", "steps")
        done = ended


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0005, block: int = 4,
              max_blocks: int = 50) -> DataFrame:
    """``node, influence, links_in`` for every node of the edges ``src, dst, weight``.

    The influence of a node is ``(1 - damping) / n``, and from each node that links to it
    ``damping`` times that node's influence, shared out by weight. Nodes that link to none share
    theirs out to all, which only scales all influences alike, so this is done at the end, when
    they are made to add up to 1. Links from a node to itself don't count.

    Each step adds what comes over one more link. After each ``block`` of steps, the gains
    of all nodes are compared with those of the block before. If these shrink at least by ``low``
    and at most by ``high``, all gains to come lie between two geometric sums. Steps end when
    these sums are within ``tolerance`` of every node's influence, and the result is
    their middle. The driver sees a few numbers for each block.
    """
    checkpoint_root(edges.sparkSession)
    others = edges.where("src <> dst").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    leaving = others.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = others.join(leaving, "src") \
        .select("src", "dst", (damping * F.col("weight") / F.col("total")).alias("share")).checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct() \
        .join(shares.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("links_in")), "node", "left")
    nothing = F.lit(0.0)
    ranks = nodes.select("node", F.coalesce("links_in", F.lit(0)).alias("links_in"),
                         F.lit(1.0).alias("sum"), F.lit(1.0).alias("gain"), nothing.alias("block"),
                         nothing.alias("last")).checkpoint()
    rest = 0.0
    for _ in range(max_blocks):
        ranks = ranks.withColumns({"last": F.col("block"), "block": nothing})
        for _ in range(block):
            gains = ranks.where("gain > 0").join(shares, F.col("node") == F.col("src")) \
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("gain") * F.col("share")).alias("new"))
            new = F.coalesce("new", nothing)
            ranks = ranks.join(gains, "node", "left").select(
                "node", "links_in", (F.col("sum") + new).alias("sum"), new.alias("gain"),
                (F.col("block") + new).alias("block"), "last").checkpoint()
        ratio = F.col("block") / F.nullif(F.col("last"), nothing)
        low, high, fresh, left = ranks.agg(
            F.min(ratio), F.max(ratio), F.count_if((F.col("last") == 0) & (F.col("block") > 0)),
            F.max(F.col("block") / F.col("sum"))).first()
        if not left:  # no way is longer than the steps so far
            break
        if not fresh and high < 1:
            least, most = low / (1 - low), high / (1 - high)
            rest = (least + most) / 2
            if left * (most - least) <= tolerance:
                break
    found = ranks.select("node", (F.col("sum") + F.col("block") * rest).alias("influence"), "links_in")
    total = found.agg(F.sum("influence")).first()[0]
    return found.withColumn("influence", F.col("influence") / F.lit(total))
