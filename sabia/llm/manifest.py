"""A manifest that proves the content of every document with Merkle trees.

The rows of each group (a language, say) are the leaves of a tree of SHA-256
digests, and the roots of the groups are the leaves of one more tree, whose root
stands for the whole table. A node is labelled with the interval of leaf ranks
that it covers. So the ancestors of a leaf are the nodes whose interval holds its
rank, one in each level, and its siblings are what is left of the parent's
interval without its own. Spark finds both with one equi-join for each level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sabia.llm.common import ascii_lower, saved, small_side
from sabia.operators.publish import gapless_index

FAN = 8  # nodes under one parent
_HEX = 64  # characters of a digest


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]), 256)


def _grouped(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their ``rank`` in the tree and the tree's ``size``, counted from all rows."""
    # Digests are worked out once: sorting reads its input twice.
    numbered = gapless_index(saved(leaves), [F.col(c) for c in ["tree", *order]])
    trees = saved(numbered.groupBy("tree").agg(F.min("_index").alias("start"),
                                               F.count("*").alias("size")))
    return numbered.join(small_side(trees), "tree") \
        .withColumn("rank", F.col("_index") - F.col("start")).drop("_index", "start")


class Forest:
    """Merkle trees over ``leaves``, which have ``tree``, ``digest`` and the columns of ``order``.

    ``levels[k]`` has the nodes that cover up to ``FAN ** (k + 1)`` leaves: ``tree,
    size, first, last, children, digest``, with the digests below a node in ``children``.
    """

    def __init__(self, leaves: DataFrame, order: list[str]):
        self.leaves = saved(_grouped(leaves, order))
        largest = self.leaves.agg(F.max("size")).first()[0] or 0
        nodes = self.leaves.select("tree", "size", F.col("rank").alias("first"),
                                   F.col("rank").alias("last"), "digest")
        tops, self.levels, covered = [nodes.where("size = 1")], [], 1
        while covered < largest:
            below = F.array_sort(F.collect_list(F.struct("first", "digest")))
            # Trees that have one node left are complete.
            nodes = saved(
                nodes.where(F.col("size") > covered)
                .groupBy("tree", "size", F.floor(F.col("first") / (covered * FAN)).alias("bucket"))
                .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                     F.array_join(below["digest"], "").alias("children"))
                .withColumn("digest", F.sha2("children", 256)))
            covered *= FAN
            self.levels.append(nodes)
            tops.append(nodes.where(F.col("size") <= covered))
        self.roots = tops[0].select("tree", "digest")
        for top in tops[1:]:
            self.roots = self.roots.unionByName(top.select("tree", "digest"))

    def proofs(self, above: DataFrame | None = None) -> DataFrame:
        """The leaves with ``path``: the digests before and after each node on the way to the root.

        ``above`` may have for each ``tree`` a ``path`` that goes on from its root.
        """
        step = "array<struct<before: string, after: string>>"
        parents = None
        for k in range(len(self.levels), -1, -1):
            covered = FAN ** k
            nodes = self.levels[k - 1] if k else self.leaves \
                .withColumns({"first": F.col("rank"), "last": F.col("rank")})
            rest = F.array().cast(step)
            if above is not None:
                nodes = nodes.join(above.select("tree", F.col("path").alias("rest")), "tree")
                rest = F.col("rest")
            nodes = nodes.withColumn("bucket", F.floor(F.col("first") / (covered * FAN)))
            if parents is None:
                nodes = nodes.withColumn("path", rest)
            else:
                at = (F.col("first") - F.col("from")) / covered * _HEX
                own = F.struct(F.expr("left(around, cut)").alias("before"),
                               F.expr(f"substring(around, cut + {_HEX + 1})").alias("after"))
                held = (F.col("first") >= F.col("from")) & (F.col("last") <= F.col("to"))
                nodes = nodes.join(parents, ["tree", "bucket"], "left") \
                    .withColumn("cut", at.cast("int")) \
                    .withColumn("path", F.when(held, F.concat(F.array(own), "onward")).otherwise(rest)) \
                    .drop("cut", "around", "onward", "from", "to")
            nodes = nodes.drop("rest")
            if k:
                # What the level below finds of its parents.
                parents = nodes.select(
                    "tree", F.floor(F.col("first") / covered).alias("bucket"),
                    F.col("first").alias("from"), F.col("last").alias("to"),
                    F.col("children").alias("around"), F.col("path").alias("onward"))
        return nodes.drop("bucket", "first", "last")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its ``path``."""
    return F.aggregate(path, digest, lambda node, near: F.sha2(
        F.concat(near["before"], node, near["after"]), 256))


def _under_one_root(groups: Forest) -> tuple[DataFrame, str | None]:
    """For each tree its root and its path to the root over all trees, and that root."""
    whole = Forest(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"),
                   ["name"])
    root = whole.roots.first()
    return (whole.proofs().select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "path"),
            root and root["digest"])


def manifest_proofs(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``path``, ``subroot`` (of its tree) and ``root`` (of all trees).

    ``leaves`` has ``tree`` (never null), ``digest`` and the columns of ``order``, by which
    the leaves of a tree follow each other. An empty table has no root.
    """
    groups = Forest(leaves, order)
    tops, root = _under_one_root(groups)
    tops = small_side(saved(tops))
    return groups.proofs(tops).join(tops.select("tree", "subroot"), "tree") \
        .withColumn("root", F.lit(root).cast("string"))


def check_manifest(docs: DataFrame) -> DataFrame:
    """Prove every row of ``docs``, and test that the proof notices a change of its text.

    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row.
    The rows of a language are leaves in the order of ``doc_id`` (rows that repeat it in the
    order of their digests, so repeated rows are leaves of their own); a null language is one
    too. ``proof_sha256`` is the digest of all siblings on the way to the root.
    ``folded_root`` comes from the text as received and the siblings; for a third of the
    rows, chosen by ``doc_id``, the received text has lost its capitals A-Z. ``verified``
    is false where that changed anything. Null values are told apart from empty ones. Only
    ``doc_id, source, lang, n_chars`` and ``text`` are read.
    """
    def digest(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select(
        # A null language comes before all others, also before an empty one.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
        digest(F.col("text")).alias("digest"),
        F.when(changed, digest(ascii_lower(F.col("text")))).alias("received"))
    siblings = F.array_join(F.transform("path", lambda near: F.concat(near["before"], near["after"])), "")
    return manifest_proofs(leaves, ["doc_id", "digest"]) \
        .withColumn("folded_root", folded(F.coalesce("received", "digest"), F.col("path"))) \
        .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                (F.col("folded_root") == F.col("root")).alias("verified"))
