"""How far accounts are re-shared by others, and by whom.

An account's influence is the share of readers it ends up with if every
reader keeps following re-shares: with probability ``damping`` on to a random
account that the present one re-shares, else to any account at all.  From an
account that re-shares nobody, readers go anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyfeed.functions.json import object_fields, string_value
from storyfeed.functions.once import compute_once
from storyfeed.session import cut_lineage

DAMPING = 0.85
# Rounds end when none changes an account's score by a greater share than this.
TOLERANCE = 1e-5
MENTIONS_DDL = "id bigint, text variant, user struct<id:bigint>, entities struct<user_mentions:array<struct<id:bigint, screen_name:string>>>"


def reshares(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``(author, shared)`` of every post: ``shared`` lists the accounts that its text re-shares.

    A re-share starts with ``RT @NAME:`` and names a mentioned account.
    Lines that aren't posts with an id and an author are left out.
    """
    parsed = compute_once(lines.select(text_col), _j=object_fields(F.col(text_col), MENTIONS_DDL))
    posts = parsed.select(
        F.col("_j.user.id").alias("author"), F.col("_j.id").alias("id"), string_value(F.col("_j.text")).alias("text"),
        F.col("_j.entities.user_mentions").alias("mentions"),
    ).where("id is not null and author is not null")
    named = F.filter("mentions", lambda m: m["id"].isNotNull() & F.col("text").startswith(F.concat(F.lit("RT @"), m["screen_name"], F.lit(":"))))
    return posts.select("author", F.coalesce(F.transform(named, lambda m: m["id"]), F.array().cast("array<bigint>")).alias("shared"))


def account_influence(shares: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(user_id, shared_by, influence)`` of every author and every re-shared account; influences sum to 1.

    Readers who go anywhere reach all accounts alike, so they only scale the
    result.  What remains is a sum over paths of re-shares: each round adds
    the paths that are one step longer, and only accounts that someone
    re-shares take part.  Every round is one join and one aggregation, which
    sums per task before the shuffle, so a much re-shared account is no
    bottleneck; the join's hot accounts, those that re-share very many, are
    split by adaptive execution.  Rounds are checkpointed.

    Joins with a row per account are merge joins: a broadcast would send the
    scores of all accounts through the driver again in every round.
    """
    shares = cut_lineage(shares.groupBy("author", "shared").agg(F.count("*").alias("posts")))
    pairs = shares.select("author", F.explode("shared").alias("shared"))
    accounts = shares.select(F.col("author").alias("user_id")).union(pairs.select("shared")).distinct()
    links = pairs.where("author <> shared").distinct()
    fan_out = links.groupBy("author").agg(F.count("*").alias("n"))
    links = cut_lineage(links.join(fan_out.hint("merge"), "author").select("author", "shared", (F.lit(damping) / F.col("n")).alias("weight")))
    state = links.groupBy(F.col("shared").alias("user_id")).agg(F.sum("weight").alias("gain")).withColumn("score", 1 + F.col("gain"))
    while True:
        state = cut_lineage(state.select("user_id", "score", "gain"))
        change = state.agg(F.max(F.col("gain") / F.col("score"))).first()[0]
        if change is None or change <= tolerance:
            break
        passed = links.join(state.where("gain > 0").hint("merge"), F.col("author") == F.col("user_id")).select(
            F.col("shared").alias("user_id"), F.lit(0.0).alias("score"), (F.col("weight") * F.col("gain")).alias("gain")
        )
        both = passed.union(state.select("user_id", "score", F.lit(0.0)))
        state = both.groupBy("user_id").agg(F.sum("score").alias("score"), F.sum("gain").alias("gain"))
        state = state.withColumn("score", F.col("score") + F.col("gain"))
    shared_by = links.groupBy(F.col("shared").alias("user_id")).agg(F.count("*").alias("shared_by"))
    scored = accounts.join(state.hint("merge"), "user_id", "left").join(shared_by.hint("merge"), "user_id", "left")
    scored = cut_lineage(scored.select("user_id", F.coalesce("shared_by", F.lit(0)).cast("bigint").alias("shared_by"), F.coalesce("score", F.lit(1.0)).alias("score")))
    total = scored.agg(F.sum("score")).first()[0] or 1.0
    return scored.select("user_id", "shared_by", (F.col("score") / F.lit(total)).alias("influence"))
