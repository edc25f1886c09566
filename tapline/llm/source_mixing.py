"""A corpus mixed to target weights over a tree of domains, languages and sources.

A token budget flows down the tree.  Siblings share it by weight; one that holds
too few tokens gives its shortage to its siblings, and only when a whole branch
is short does the rest go to the branch's own siblings.  Each leaf then gives
whole epochs and, for the remainder, the leading documents of one more epoch in
a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.shared_tables import store

BUCKET_ROWS = 5000


def _share(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``capacity``."""
    fill = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf"))
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = siblings.orderBy("fill", *[c for c in children.columns if c.startswith("level")])
    before = F.sum("capacity").over(order) - F.col("capacity")
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = F.col("fill") * F.col("rest") <= F.col("budget") - F.col("before")
    spread = F.try_divide(F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0)),
                          F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings))
    return (children.withColumn("fill", fill).withColumn("before", before).withColumn("rest", rest)
            .withColumn("full", full & (F.col("weight") > 0))
            .withColumn("budget", F.when(F.col("full"), F.col("capacity"))
                        .when(F.col("weight") > 0, F.least("capacity", spread * F.col("weight"))).otherwise(0.0))
            .drop("fill", "before", "rest", "full"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, float], budget: float, max_epochs: int) -> DataFrame:
    """``leaves`` (the level columns and tokens) with the tokens each should give, as ``budget``."""
    table = F.create_map(*[F.lit(x) for pair in {"": 1.0, **weights}.items() for x in pair])
    nodes = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    out = leaves.sparkSession.range(1).select(F.lit(float(budget)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        weight = F.coalesce(table[F.concat_ws("/", *path)], F.lit(1.0))
        children = nodes.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        above = out.select("budget", *[F.col(c).alias(f"_{c}") for c in parent])
        on = [F.col(c) == F.col(f"_{c}") for c in parent]
        joined = children.join(above, on) if on else children.withColumn("budget", F.lit(float(budget)))
        out = _share(joined, parent).select(*path, "budget")
    return out


def mix_sources(documents: DataFrame, levels: dict[str, Column], weights: dict[str, float],
                share: float = 0.5, max_epochs: int = 4, seed: int = 17) -> DataFrame:
    """``documents`` drawn so that token counts follow the weights.

    ``levels`` names the tree's levels, from the top, and gives each as a column
    of ``documents``; null values form the node ``none``.  ``weights`` maps paths
    such as ``web/en`` to weights among siblings; other nodes weigh 1, and 0
    leaves a node out.  The budget is ``share`` of all tokens (words between
    white space); no document is used more than ``max_epochs`` times.

    Returns all columns of ``documents`` and mix_epoch, with one row for each
    use; a column mix_epoch of ``documents`` is replaced.  Rows with equal doc_id
    are drawn together; null and empty texts hold no tokens and come along with
    their leaf's epochs.  A leaf without tokens gives nothing.
    """
    names = [f"level{i}" for i in range(len(levels))]
    keys = [F.coalesce(c.cast("string"), F.lit("none")).alias(n) for n, c in zip(names, levels.values())]
    words = F.when(F.trim("text") == "", 0).otherwise(F.size(F.split(F.trim("text"), r"\s+")))
    measured = store(documents.select("doc_id", *keys, F.greatest(F.coalesce(words, F.lit(0)), F.lit(0)).cast("long").alias("tokens")))
    leaves = store(measured.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = store(leaves.join(leaf_budgets(leaves, names, weights, share * total, max_epochs), names)
                 .withColumn("epochs", F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(0)))
                 .withColumn("remainder", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)))
                 .withColumn("buckets", F.ceil(F.col("rows") / BUCKET_ROWS))
                 .select(*names, "epochs", "remainder", "buckets"))

    place = F.pmod(F.xxhash64(F.lit(seed), F.col("epochs"), F.col("doc_id")), F.lit(1 << 40))
    bucket = F.floor(F.col("place") * F.col("buckets") / (1 << 40))
    placed = store(measured.join(plan, names).withColumn("place", place).withColumn("bucket", bucket)
                   .select(*names, "remainder", "place", "bucket", "tokens"))
    # Sums of small buckets find where a leaf's remainder ends; only that bucket is put in order.
    so_far = Window.partitionBy(*names).orderBy("bucket")
    ends = (placed.groupBy(*names, "remainder", "bucket").agg(F.sum("tokens").alias("n"))
            .withColumn("before", F.sum("n").over(so_far) - F.col("n"))
            .where("before < remainder and before + n >= remainder").select(*names, "bucket", "before"))
    in_bucket = Window.partitionBy(*names).orderBy("place")
    cuts = (placed.join(ends, [*names, "bucket"]).groupBy(*names, "remainder", "before", "place").agg(F.sum("tokens").alias("n"))
            .withColumn("start", F.col("before") + F.sum("n").over(in_bucket) - F.col("n"))
            .groupBy(*names).agg(F.max(F.when(F.col("start") + F.col("n") / 2 <= F.col("remainder"), F.col("place"))).alias("last"),
                                 F.min("place").alias("first")))
    cuts = store(plan.join(cuts, names, "left").select(
        *[F.col(n).alias(f"_{n}") for n in names], F.col("epochs").alias("_epochs"),
        F.coalesce("last", F.col("first") - 1, F.lit(-1)).alias("_last")))

    doc = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"), *keys)
    place = F.pmod(F.xxhash64(F.lit(seed), F.col("_epochs"), F.col("doc.doc_id")), F.lit(1 << 40))
    uses = F.col("_epochs") + (place <= F.col("_last")).cast("long")
    return (doc.join(cuts, [F.col(n) == F.col(f"_{n}") for n in names]).withColumn("_uses", uses).where("_uses > 0")
            .select(*[F.col(f"doc.`{c}`").alias(c) for c in documents.columns if c.lower() != "mix_epoch"],
                    F.explode(F.sequence(F.lit(1).cast("long"), F.col("_uses"))).alias("mix_epoch")))
