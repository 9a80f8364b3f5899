"""Author-level tables: latest profiles (with an upsert) and mention communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabia.operators.graph import smallest_reachable


PROFILE_FIELDS = ["screen_name", "name", "location", "description", "lang",
                  "followers_count", "statuses_count"]
PROFILE_COLUMNS = ["user_id", *PROFILE_FIELDS, "last_post_id", "first_post_id", "posts"]


def latest_user_profiles(statuses: DataFrame) -> DataFrame:
    """One row per account: the profile carried by its newest post (largest id)."""
    rows = statuses.select(F.col("user.id").alias("user_id"), "id",
                           F.struct(*[F.col("user")[f].alias(f) for f in PROFILE_FIELDS])
                           .alias("_p")).where(F.col("user_id").isNotNull())
    agg = rows.groupBy("user_id").agg(
        F.max_by("_p", "id").alias("_p"), F.max("id").alias("last_post_id"),
        F.min("id").alias("first_post_id"), F.countDistinct("id").alias("posts"))
    return agg.select("user_id", *[F.col("_p")[f].alias(f) for f in PROFILE_FIELDS],
                      "last_post_id", "first_post_id", "posts")


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_COMMITTED")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def _mark_committed(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder, "_COMMITTED")
    path.getFileSystem(conf).create(path, True).close()


def read_profiles(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest committed version of a profile table, or None before the first merge."""
    versions = _versions(spark, table_path)
    if not versions:
        return None
    return spark.read.parquet(f"{table_path}/version={versions[-1]}/profiles")


def merge_user_profiles(spark: SparkSession, table_path: str, statuses: DataFrame) -> int:
    """Upsert a slice of statuses into the profile table at ``table_path``.

    The table keeps, next to the profiles, the (account, post id) pairs seen
    so far, so a post delivered again in a later slice is not counted twice.
    A merge writes a new version folder and marks it committed only at the
    end (copy-on-write), so readers never see a half-written table and a
    failed merge leaves the previous version in place. Merging the same
    slice again changes nothing. Returns the new version number.
    """
    versions = _versions(spark, table_path)
    slice_profiles = latest_user_profiles(statuses)
    slice_posts = statuses.select(F.col("user.id").alias("user_id"), "id") \
        .where(F.col("user_id").isNotNull()).distinct()
    if versions:
        base = f"{table_path}/version={versions[-1]}"
        old = spark.read.parquet(f"{base}/profiles")
        seen = spark.read.parquet(f"{base}/posts")
        fresh = slice_posts.join(seen, ["user_id", "id"], "left_anti")
        new_counts = fresh.groupBy("user_id").agg(F.count("*").alias("_new"))
        o, s = old.alias("o"), slice_profiles.alias("s")
        take_new = F.col("o.user_id").isNull() | (
            F.col("s.user_id").isNotNull() & (F.col("s.last_post_id") > F.col("o.last_post_id")))
        merged = o.join(s, F.col("o.user_id") == F.col("s.user_id"), "full_outer") \
            .select(F.coalesce("o.user_id", "s.user_id").alias("user_id"),
                    *[F.when(take_new, F.col(f"s.{f}")).otherwise(F.col(f"o.{f}")).alias(f)
                      for f in PROFILE_FIELDS],
                    F.greatest("o.last_post_id", "s.last_post_id").alias("last_post_id"),
                    F.least("o.first_post_id", "s.first_post_id").alias("first_post_id"),
                    F.coalesce("o.posts", F.lit(0)).alias("_old_posts")) \
            .join(new_counts, "user_id", "left") \
            .select(*PROFILE_COLUMNS[:-1],
                    (F.col("_old_posts") + F.coalesce("_new", F.lit(0))).alias("posts"))
        posts = seen.unionByName(fresh)
    else:
        merged, posts = slice_profiles, slice_posts
    version = (versions[-1] + 1) if versions else 1
    target = f"{table_path}/version={version}"
    merged.write.mode("overwrite").parquet(f"{target}/profiles")
    posts.write.mode("overwrite").parquet(f"{target}/posts")
    _mark_committed(spark, target)
    return version


def mention_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected mention graph: ``user_id, component, size``.

    A component is named by its smallest account id. Accounts that only mention
    themselves are components of their own.
    """
    links = edges.select(F.col("src_id").alias("a"), F.col("dst_id").alias("b"))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")) \
        .where(F.col("node").isNotNull()).distinct()
    labels = nodes.join(smallest_reachable(links), "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("user_id"), "component", "size")
