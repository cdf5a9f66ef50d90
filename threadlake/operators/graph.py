"""The reply graph: who replies to whom, its PageRank, its connected components and the
users within a few reply hops of an account.

The iterative algorithms run as rounds of joins and aggregations over edge tables. Every
round's result is checkpointed to the session's shared checkpoint folder, which keeps the
query plan short and lets a lost executor recompute at most one round.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.operators.joins import lookup_join
from threadlake.sources.tables import ensure_checkpoint_dir

DAMPING = 0.85


def reply_graph(posts: DataFrame) -> DataFrame:
    """Weighted reply edges: distinct replying posts per (author, replied-to user)."""
    return (
        posts.where(F.col("author_id").isNotNull() & F.col("in_reply_to_user_id").isNotNull())
        .groupBy(F.col("author_id").alias("src_user"), F.col("in_reply_to_user_id").alias("dst_user"))
        .agg(F.count_distinct("id").alias("n_replies"))
    )


def _kept_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` on the executors' disks, dealt out and sorted by ``key``: joins on it shuffle the other side alone.

    A checkpoint would forget how its rows are dealt out. The caller unpersists the result.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = rows.repartition(tasks, key).sortWithinPartitions(key).persist(StorageLevel.DISK_ONLY)
    kept.count()  # only of stored rows does the planner know how they are dealt out
    return kept


def reply_pagerank(
    posts: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-7,
    check_every: int = 10,
    max_rounds: int = 1000,
) -> DataFrame:
    """Stationary PageRank of the weighted reply graph, self-replies dropped.

    Mass of users without outgoing edges is spread uniformly, like the teleport. With a
    uniform teleport that solution is proportional to the solution of
    ``y = (1 - d) / N + d * M y`` where dangling mass simply vanishes, so the rounds
    iterate that simpler system - one join and one aggregation per round, no global sum - and the
    result is normalised to sum 1 at the end. Every ``check_every`` rounds the largest
    change of a normalised score over those rounds is measured; iteration stops when it is
    below ``tolerance`` times the average score, so the precision does not depend on the
    number of users. Raises when ``max_rounds`` do not suffice.
    """
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)
    # Nodes, weights and transitions all come from the edges: they are counted once.
    edges = reply_graph(posts).where(F.col("src_user") != F.col("dst_user")).checkpoint()
    nodes = (
        edges.select(F.col("src_user").alias("user_id"))
        .union(edges.select(F.col("dst_user").alias("user_id")))
        .distinct()
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0).cast("double"))
    out_weight = edges.groupBy("src_user").agg(F.sum("n_replies").alias("_w"))
    # A zero-weight self transition per node makes every node a destination, so one
    # aggregation per round yields the whole rank vector.
    transitions = _kept_by(
        lookup_join(edges, out_weight, ["src_user"], "inner")
        .select("src_user", "dst_user", (F.col("n_replies") / F.col("_w")).alias("p"))
        .unionByName(
            nodes.select(
                F.col("user_id").alias("src_user"), F.col("user_id").alias("dst_user"), F.lit(0.0).alias("p")
            )
        ),
        "src_user",
    )
    base = (1.0 - damping) / n
    ranks = nodes.withColumn("y", F.lit(1.0 / n))

    def step(current: DataFrame) -> DataFrame:
        # Ranks are one row per node: the planner broadcasts them when their size allows. Otherwise
        # they come out of the round before in the partitions of the transitions.
        return (
            transitions.join(current.withColumnRenamed("user_id", "src_user"), "src_user")
            .groupBy(F.col("dst_user").alias("user_id"))
            .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("p") * F.col("y"))).alias("y"))
        )

    def normalised(current: DataFrame) -> DataFrame:
        total = current.agg(F.sum("y")).first()[0]
        return current.select("user_id", (F.col("y") / F.lit(total)).alias("score"))

    ranks = ranks.checkpoint()
    done = 0
    while done < max_rounds:
        previous = ranks
        for _ in range(check_every):
            ranks = step(ranks)
        ranks = ranks.checkpoint()
        done += check_every
        # One aggregation per window gives an upper bound on the largest change of a
        # normalised score: |y/S - o/T| <= |y - o| / S + o * |1/S - 1/T|.
        w = (
            ranks.join(previous.withColumnRenamed("y", "_old"), "user_id")
            .agg(
                F.max(F.abs(F.col("y") - F.col("_old"))).alias("diff"),
                F.sum("y").alias("s"),
                F.sum("_old").alias("t"),
                F.max("_old").alias("top"),
            )
            .first()
        )
        change = w["diff"] / w["s"] + w["top"] * abs(1.0 / w["s"] - 1.0 / w["t"])
        if change * n < tolerance:
            transitions.unpersist()
            return normalised(ranks)
    transitions.unpersist()
    raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, self-loops and repeats removed."""
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node to the smallest node of its closed neighbourhood, for larger neighbours."""
    both = edges.select(F.col("b").alias("u"), F.col("a").alias("v")).union(
        edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = edges.join(smallest.withColumnRenamed("u", "b"), "b").select("a", F.col("m").alias("b"))
    return _canonical(linked)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.join(smallest, "a")
    linked = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        joined.select("a", F.col("m").alias("b"))
    )
    return _canonical(linked)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a leaf to a centre that has no smaller neighbour."""
    sources = edges.select(F.col("a").alias("b")).distinct()
    centre_with_parent = edges.join(sources, "b", "left_semi")
    if not centre_with_parent.isEmpty():
        return False
    return edges.groupBy("a").count().where(F.col("count") > 1).isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has string columns ``a`` and ``b``. This is the alternating large-star /
    small-star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014): a logarithmic number of rounds of joins and aggregations, each touching only
    edges, ending with one star per component centred on its smallest node. The joins broadcast
    nothing by themselves: with one table per node and round, that would pass through the Spark driver.
    Adaptive execution splits the partitions of hub nodes.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components did not converge within {max_rounds} rounds")
    leaves = current.select(F.col("a").alias("user_id"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("user_id"), F.col("b").alias("component")).distinct()
    return leaves.union(centres)


def reply_components(posts: DataFrame) -> DataFrame:
    """Users connected by replies in either direction, with their component and its size."""
    edges = posts.where(
        F.col("author_id").isNotNull()
        & F.col("in_reply_to_user_id").isNotNull()
        & (F.col("author_id") != F.col("in_reply_to_user_id"))
    ).select(F.col("author_id").alias("a"), F.col("in_reply_to_user_id").alias("b"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_members"))
    return labels.join(sizes, "component").select("user_id", "component", "n_members")


def reply_reach(posts: DataFrame, account_id: str, max_hops: int = 3) -> DataFrame:
    """Users within ``max_hops`` reply hops of the account, with their smallest hop.

    Hop 1 replied to the account, hop ``h`` replied to a user of hop ``h - 1``. Each hop
    is a semi-join of the distinct reply edges with the previous frontier.
    """
    edges = (
        posts.where(
            F.col("author_id").isNotNull()
            & F.col("in_reply_to_user_id").isNotNull()
            & (F.col("author_id") != F.col("in_reply_to_user_id"))
        )
        .select(F.col("author_id").alias("u"), F.col("in_reply_to_user_id").alias("v"))
        .distinct()
    )
    spark = posts.sparkSession
    ensure_checkpoint_dir(spark)
    reached = spark.createDataFrame([(account_id, 0)], "user_id string, hop int")
    frontier = reached.select(F.col("user_id").alias("v"))
    for hop in range(1, max_hops + 1):
        found = (
            # Replies to a popular user are many rows of one key: size-checked, salted join.
            lookup_join(edges, frontier, ["v"], "left_semi")
            .select(F.col("u").alias("user_id"))
            .distinct()
            .join(reached, "user_id", "left_anti")
            .withColumn("hop", F.lit(hop))
            .checkpoint()
        )
        reached = reached.unionByName(found)
        frontier = found.select(F.col("user_id").alias("v"))
    return reached.where(F.col("hop") > 0)
