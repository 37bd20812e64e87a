"""Who responds to whom: engagement per post, weekly retention, and influence."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.operators.marts import activity
from agora.session import scratch_path, written

DAMPING = 0.85
# Pairs of friends that one task counts, and friends of one user that are paired with others at a time.
TASK_PAIRS = 1_000_000
BLOCK_FRIENDS = 1_000


def post_engagement(tables: dict[str, DataFrame]) -> DataFrame:
    """Comments and reactions each post received per UTC day, days without any left out.

    Responses are counted per post and day before the reactions' targets are looked
    up, so a post that everyone reacts to is one row a day in that join.
    """
    comments = tables["comments"].groupBy(F.to_date("created_at").alias("dt"), "post_id").agg(F.count("*").alias("comments"))
    reactions = tables["reactions"].filter(F.col("target_type") == "post")
    reactions = reactions.groupBy(F.to_date("created_at").alias("dt"), F.col("target_id").alias("post_id")).agg(
        F.count("*").alias("reactions")
    )
    reactions = reactions.join(tables["posts"].select("post_id"), "post_id", "left_semi")
    both = comments.unionByName(reactions, allowMissingColumns=True).groupBy("dt", "post_id")
    return both.agg(F.coalesce(F.sum("comments"), F.lit(0)).alias("comments"), F.coalesce(F.sum("reactions"), F.lit(0)).alias("reactions"))


def retention(tables: dict[str, DataFrame]) -> DataFrame:
    """Per week of first activity, how many of its users are active again in each later week.

    Weeks start on Monday, UTC. Activity is reduced to distinct user-weeks first, so
    the window over a user holds at most one row per week.
    """
    week = F.to_date(F.date_trunc("week", "created_at"))
    weeks = activity(tables).select("user_id", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    number = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = (
        weeks.withColumn("cohort_week", first)
        .groupBy("cohort_week", number.alias("week_number"))
        .agg(F.count("*").alias("active_users"))
    )
    # One row per pair of weeks is left; everybody is active in the week that makes the cohort.
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select(
        "cohort_week", "week_number", size.alias("cohort_size"), "active_users", (F.col("active_users") / size).alias("retention")
    )


def activation(tables: dict[str, DataFrame], days: int = 7) -> DataFrame:
    """Per week of registration, how many new users take which first steps within ``days`` times 24 hours.

    A friendship counts for both sides. Steps from before the registration, or later
    ones, don't count. The join with the users is free to split a hot user's steps; what
    is left of them is combined before the next shuffle.
    """
    friends = tables["friends"]
    made = {
        "posted": [tables["posts"].select("user_id", F.col("created_at").alias("at"))],
        "responded": [tables[t].select("user_id", F.col("created_at").alias("at")) for t in ("comments", "reactions")],
        "befriended": [friends.select(F.col(side).alias("user_id"), F.col("created_at").alias("at")) for side in ("user_id", "friend_id")],
        "joined": [tables["group_members"].select("user_id", F.col("joined_at").alias("at"))],
    }
    steps = reduce(DataFrame.unionByName, [df.withColumn("step", F.lit(step)) for step, parts in made.items() for df in parts])
    users = tables["users"].select("user_id", "created_at")
    early = (F.col("at") >= F.col("created_at")) & (F.col("at") < F.col("created_at") + F.make_dt_interval(hours=F.lit(24 * days)))
    taken = [F.max(F.col("step") == step).alias(step) for step in made]
    taken = steps.join(users, "user_id").filter(early).groupBy("user_id").agg(*taken)
    week = F.to_date(F.date_trunc("week", "created_at")).alias("cohort_week")
    everyone = users.select("user_id", week).join(taken, "user_id", "left")
    counts = [F.count_if(F.col(step)).alias(step) for step in made]
    return everyone.groupBy("cohort_week").agg(F.count("*").alias("users"), *counts, F.count("posted").alias("activated"))


def recommendations(pairs: DataFrame, k: int = 10) -> DataFrame:
    """For each user, the ``k`` users who share most friends with them without being one.

    ``pairs`` holds each friendship once, ``user_a`` before ``user_b``. Two friends of
    one user are counted as one pair and mirrored at the end. Someone with many
    friends gives a row for every two of these, so their friends are dealt into blocks,
    and every two blocks are paired by themselves. The number of tasks follows from the
    number of pairs, so that no task has more to hold when there are more users.
    """
    pairs = written(pairs.select("user_a", "user_b"), scratch_path(pairs.sparkSession, "friendships"))
    ends = pairs.select(F.col("user_a").alias("via"), F.col("user_b").alias("friend")).unionByName(
        pairs.select(F.col("user_b").alias("via"), F.col("user_a").alias("friend"))
    )
    degrees = ends.groupBy("via").agg(F.count(F.lit(1)).alias("n"))
    tasks = 1 + int(degrees.agg(F.sum(F.col("n") * F.col("n") / 2)).first()[0] or 0) // TASK_PAIRS
    last = F.floor(F.col("n") / BLOCK_FRIENDS)
    dealt = ends.join(degrees, "via").select("via", "friend", F.pmod(F.xxhash64("friend"), last + 1).alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    first = dealt.select("via", F.col("own").alias("i"), F.col("other").alias("j"), F.col("friend").alias("user_a"))
    second = dealt.select("via", F.col("other").alias("i"), F.col("own").alias("j"), F.col("friend").alias("user_b"))
    shared = first.repartition(tasks, "via", "i", "j").join(second, ["via", "i", "j"]).filter(F.col("user_a") < F.col("user_b"))
    # Friends are told apart in the same aggregation.
    shared = shared.select("user_a", "user_b", F.lit(False).alias("friends")).unionByName(pairs.withColumn("friends", F.lit(True)))
    shared = shared.repartition(tasks, "user_a", "user_b").groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("common_friends"), F.max("friends").alias("friends"))
    both = F.explode(F.array(F.struct(F.col("user_a").alias("u"), F.col("user_b").alias("c")), F.struct(F.col("user_b").alias("u"), F.col("user_a").alias("c"))))
    rows = shared.filter(~F.col("friends")).select("common_friends", both.alias("e"))
    rows = rows.select(F.col("e.u").alias("user_id"), F.col("e.c").alias("candidate_id"), "common_friends")
    order = Window.partitionBy("user_id").orderBy(F.desc("common_friends"), "candidate_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def responses(tables: dict[str, DataFrame]) -> DataFrame:
    """``(src, dst, links)``: how often ``src`` commented on or reacted to something by ``dst``, themselves left out."""
    posts = tables["posts"].select(F.lit("post").alias("target_type"), F.col("post_id").alias("target_id"), F.col("user_id").alias("dst"))
    comments = tables["comments"].select(
        F.lit("comment").alias("target_type"), F.col("comment_id").alias("target_id"), F.col("user_id").alias("dst")
    )
    made = tables["comments"].select(F.col("user_id").alias("src"), F.lit("post").alias("target_type"), F.col("post_id").alias("target_id"))
    made = made.unionByName(tables["reactions"].select(F.col("user_id").alias("src"), "target_type", "target_id"))
    # Repeated responses to one target are combined before its author is looked up.
    made = made.groupBy("src", "target_type", "target_id").agg(F.count("*").alias("n"))
    found = made.join(posts.unionByName(comments), ["target_type", "target_id"]).filter(F.col("src") != F.col("dst"))
    return found.groupBy("src", "dst").agg(F.sum("n").alias("links"))


def influence(spark: SparkSession, users: DataFrame, links: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """PageRank of every user over weighted ``links``: ``(user_id, influence)``, adding up to 1.

    A user without outgoing links passes their influence to all alike. Each pass is
    stored in the checkpoint folder. Passes stop once no value changes by more than a
    share of ``tolerance`` so small that all later changes together stay within it.
    """
    folder = scratch_path(spark, "influence")
    total = links.groupBy("src").agg(F.sum("links").alias("total"))
    shares = links.join(total, "src").select("src", "dst", (F.col("links") / F.col("total")).alias("share"))
    shares.write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")
    count = users.count()
    if not count:
        return users.select("user_id", F.lit(0.0).alias("influence"))
    ends = shares.select(F.col("src").alias("user_id"), F.lit(False).alias("ends")).distinct()
    state = users.select("user_id").join(ends, "user_id", "left")
    state = state.select("user_id", F.coalesce("ends", F.lit(True)).alias("ends"), F.lit(1 / count).alias("influence"), F.lit(1.0).alias("change"))
    enough = tolerance * (1 - DAMPING) / 2
    step = 0
    while True:
        state.write.parquet(f"{folder}/pass={step}")
        state = spark.read.parquet(f"{folder}/pass={step}")
        change, held = state.agg(F.max("change"), F.sum(F.when(F.col("ends"), F.col("influence")))).first()
        if change <= enough:
            return state.select("user_id", "influence")
        given = shares.join(state.select(F.col("user_id").alias("src"), "influence"), "src")
        given = given.groupBy(F.col("dst").alias("user_id")).agg(F.sum(F.col("influence") * F.col("share")).alias("given"))
        new = (1 - DAMPING + DAMPING * (held or 0.0)) / count + DAMPING * F.coalesce("given", F.lit(0.0))
        state = state.join(given, "user_id", "left").select(
            "user_id", "ends", new.alias("influence"), (F.abs(new - F.col("influence")) / new).alias("change")
        )
        step += 1
