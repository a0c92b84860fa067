"""What users did besides listening: blocked entities, pinned tracks, and the posts that reach each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.columns import ts_lit

# Posts that reach their author and all who follow the author.
PUBLIC_POSTS = ["recording_pin", "recording_recommendation", "review"]
# A post that reaches its author and those it names, and one for its user alone.
NAMED_POST, NOTICE = "personal_recording_recommendation", "notification"
# Posts that a user can hide from their own feed.
HIDEABLE = ["recording_pin", "recording_recommendation", NAMED_POST]


def active_blocks(events: DataFrame, as_of) -> DataFrame:
    """Entities that users don't want recommended at ``as_of``, with ``user_total``, each user's number of them.

    Asking again for the same entity replaces the end asked for before, but
    not ``created``.  An entry without ``until`` never ends.
    """
    asked = events.where((F.col("event_type") == "do_not_recommend") & (F.col("created") <= ts_lit(as_of)))
    newest = F.max_by(F.struct("until"), F.struct("created", "event_id"))
    entries = asked.groupBy("user_id", "entity", "entity_mbid").agg(F.min("created").alias("created"), newest["until"].alias("until"))
    active = entries.where(F.col("until").isNull() | (F.col("until") > ts_lit(as_of)))
    return active.join(active.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_total")), "user_id")


def pins_as_of(events: DataFrame, follows: DataFrame, as_of) -> DataFrame:
    """Each user's pins up to ``as_of``, and the current pins of those they follow.

    A pin ends at its ``until`` or when its user pins again, whichever comes
    first; ``current`` marks the one still standing.  ``pinned_by`` differs
    from ``user_id`` on rows for followed users, which hold current pins only.
    """
    pins = events.where((F.col("event_type") == "recording_pin") & (F.col("created") <= ts_lit(as_of))).dropDuplicates(["event_id"])
    following = F.lead("created").over(Window.partitionBy("user_id").orderBy("created", "event_id"))
    history = pins.select(
        F.col("user_id").alias("pinned_by"), "event_id", "recording_msid", "recording_mbid", F.col("message").alias("blurb"), "created",
        F.least("until", following).alias("pinned_until"),
        (following.isNull() & (F.col("until") > ts_lit(as_of))).alias("current"),
    )
    follow = follows.where((F.col("relationship_type") == "follow") & (F.col("created") <= ts_lit(as_of)) & (F.col("user_0") != F.col("user_1")))
    followed = follow.select(F.col("user_0").alias("user_id"), F.col("user_1").alias("pinned_by")).distinct().join(history.where("current"), "pinned_by")
    return history.withColumn("user_id", F.col("pinned_by")).unionByName(followed).select("user_id", *history.columns)


def addressed_to(events: DataFrame) -> DataFrame:
    """The accounts that posts are meant for by name: one row (``user_id``, ``event_id``) each.

    A post to named recipients reaches them and its author; a notification
    reaches its own user.
    """
    named = events.where(F.col("event_type") == NAMED_POST)
    recipients = named.select(F.explode("recipients").alias("user_id"), "event_id").where("user_id is not null")
    own = events.where(F.col("event_type").isin(NAMED_POST, NOTICE)).select("user_id", "event_id")
    return recipients.unionByName(own).distinct()


def hidden_posts(events: DataFrame) -> DataFrame:
    """Posts that users hid from their own feeds: ``user_id`` and ``event_id``, once each."""
    hides = events.where(F.col("event_type") == "hide").select("user_id", F.col("target_id").alias("event_id"))
    return hides.join(events.where(F.col("event_type").isin(HIDEABLE)).select("event_id"), "event_id", "left_semi").distinct()


# An author's followers are served in blocks of about so many.
FOLLOWERS_AT_ONCE = 200


def delivered(posts: DataFrame, readers: DataFrame) -> DataFrame:
    """Posts once for each reader of their author; ``readers`` holds ``user_id`` and ``author_id``.

    A few small posts can become very many rows, so their author's readers are
    dealt to blocks, and the number of tasks doesn't follow the size of what they read.
    """
    blocks = readers.groupBy("author_id").agg(F.ceil(F.count(F.lit(1)) / FOLLOWERS_AT_ONCE).alias("blocks"))
    served = posts.join(blocks, "author_id").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    dealt = readers.join(blocks, "author_id").select("user_id", "author_id", F.pmod(F.xxhash64("user_id"), "blocks").alias("block"))
    tasks = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return served.repartition(tasks, "author_id", "block").join(dealt.hint("shuffle_hash"), ["author_id", "block"]).drop("block")


def event_feed(events: DataFrame, follows: DataFrame, users: DataFrame, before) -> DataFrame:
    """All posts created ``before`` a time that reach each account, newest first.

    Public posts reach their author and the author's followers, others only
    those they are addressed to.  A post reaches an account once.  Hidden
    posts stay, flagged.  ``pos`` numbers an account's posts from 1.

    Posts of a much-followed author meet the followers in blocks, in many
    tasks.  Each post then moves once, to its reader's month, where it is
    numbered and flagged; nobody's whole feed is sorted in one task.
    """
    known = events.where(F.col("created") < ts_lit(before)).withColumn("month", F.date_trunc("month", "created"))
    posts = known.select("event_id", "event_type", F.col("user_id").alias("author_id"), "created", "month")
    public, accounts = posts.where(F.col("event_type").isin(PUBLIC_POSTS)), users.select("user_id").distinct()
    followers = follows.where(F.col("relationship_type") == "follow").select(F.col("user_0").alias("user_id"), F.col("user_1").alias("author_id"))
    authors = public.select(F.col("author_id").alias("user_id"), "author_id")
    readers = followers.unionByName(authors).distinct().join(accounts, "user_id", "left_semi")
    addressed = addressed_to(known).join(accounts, "user_id", "left_semi").join(posts, "event_id")

    monthly = public.groupBy("author_id", "month").agg(F.count(F.lit(1)).alias("n")).join(readers, "author_id").select("user_id", "month", "n")
    sizes = monthly.unionByName(addressed.select("user_id", "month", F.lit(1).alias("n"))).groupBy("user_id", "month").agg(F.sum("n").alias("n"))
    newer = sizes.select("user_id", "month", (F.sum("n").over(Window.partitionBy("user_id").orderBy(F.desc("month"))) - F.col("n")).alias("newer"))

    # A hidden post is preceded by a mark, which isn't numbered.
    marks = hidden_posts(known).join(posts.select("event_id", "created", "month"), "event_id").withColumn("mark", F.col("event_id"))
    rows = delivered(public, readers).unionByName(addressed).unionByName(marks, allowMissingColumns=True)
    so_far = Window.partitionBy("user_id", "month").orderBy(F.desc("created"), F.desc("event_id"), F.desc_nulls_last("mark")).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("place", F.count_if(F.col("mark").isNull()).over(so_far)).withColumn("hidden", F.last("mark", ignorenulls=True).over(so_far).eqNullSafe(F.col("event_id")))
    return placed.where("mark is null").join(newer, ["user_id", "month"]).select(
        "user_id", (F.col("newer") + F.col("place")).cast("int").alias("pos"), "event_id", "event_type", "author_id", "created", "hidden"
    )
