"""Community health: how items get closed, who stays after starring, where people move, what a rename changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from hubpulse.functions.event_fields import item_number
from hubpulse.plans import model
from hubpulse.sinks.tables import check_unique

ITEM_KINDS = {model.PULL_REQUEST: "pull_request", model.ISSUE: "issue"}
# A busy repository's events meet its versions in this many separate groups.
SPLITS = 16
# Closing times are counted per ten minutes before any are ranked, in microseconds.
MEDIAN_SPAN = 600_000_000


def time_to_close(events: DataFrame) -> DataFrame:
    """Per repository and kind of item: how many were opened and closed, and the median hours between.

    An item counts from its first opening to the first closing or merge that
    is not earlier; reopening it changes nothing.  Items without a readable
    number are left out.
    """
    item = ["repo_id", "kind", "number"]
    rows = (
        events.where(F.col("event_type").isin(*ITEM_KINDS) & F.col("action").isin("opened", "closed", "merged"))
        .select("repo_id", item_number(F.col("event_type"), F.col("payload")).alias("number"), "action", "created_at",
                F.when(F.col("event_type") == model.ISSUE, "issue").otherwise("pull_request").alias("kind"))
        .where(F.col("number").isNotNull())
    )
    opened = rows.where(F.col("action") == "opened").groupBy(item).agg(F.min("created_at").alias("opened_at"))
    closings = rows.where(F.col("action") != "opened").select(*item, F.col("created_at").alias("at")).distinct()
    closed = (
        closings.join(opened, item).where(F.col("at") >= F.col("opened_at"))
        .groupBy(*item, "opened_at").agg(F.min("at").alias("closed_at"))
        .withColumn("micros", F.unix_micros("closed_at") - F.unix_micros("opened_at"))
    )
    counts = opened.groupBy("repo_id", "kind").agg(F.count("*").alias("opened"))
    return (
        counts.join(_medians(closed, ["repo_id", "kind"], "micros"), ["repo_id", "kind"], "left")
        .select("repo_id", "kind", "opened", F.coalesce("n", F.lit(0)).cast("long").alias("closed"),
                (F.col("median") / 3_600_000_000).alias("median_hours"))
    )


def _medians(rows: DataFrame, keys: list[str], value: str, span: int = MEDIAN_SPAN) -> DataFrame:
    """Count ``n`` and exact ``median`` of whole numbers per group.

    Values are first counted per range of ``span``.  That tells which range
    holds the median, or which two, and only values in there are ranked.  So a
    group with most of all rows is not sorted in one task.
    """
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    same = rows.groupBy(*keys, value).agg(F.count("*").alias("same")).withColumn("range", F.floor(F.col(value) / span))
    group = Window.partitionBy(*keys)
    holding = (
        same.groupBy(*keys, "range").agg(F.sum("same").alias("inside"))
        .withColumns({"n": F.sum("inside").over(group), "before": F.sum("inside").over(group.orderBy("range")) - F.col("inside")})
        .where((F.col("before") < high) & (F.col("before") + F.col("inside") >= low))
    )
    within = Window.partitionBy(*keys, "range").orderBy(value)
    ranked = same.join(holding, [*keys, "range"]).withColumn("upto", F.col("before") + F.sum("same").over(within))

    def at(place: F.Column) -> F.Column:
        return F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("same") < place), F.col(value)))

    return ranked.groupBy(*keys, "n").agg(((at(low) + at(high)) / 2).alias("median"))


def stargazer_conversion(events: DataFrame, actors: DataFrame) -> DataFrame:
    """Per repository: humans who starred it, and those who pushed or opened a pull request afterwards."""
    kind, at = F.col("event_type"), F.col("created_at")
    contributes = (kind == model.PUSH) | ((kind == model.PULL_REQUEST) & (F.col("action") == "opened"))
    people = (
        events.where(F.col("repo_id").isNotNull() & F.col("actor_id").isNotNull())
        .groupBy("repo_id", "actor_id")
        .agg(F.min(F.when(kind == model.STAR, at)).alias("starred_at"), F.max(F.when(contributes, at)).alias("last_at"))
        .where(F.col("starred_at").isNotNull())
    )
    humans = actors.where(~F.col("is_bot")).select("actor_id")
    return (
        people.join(humans, "actor_id").groupBy("repo_id")
        .agg(F.count("*").alias("stargazers"), F.count_if(F.col("last_at") > F.col("starred_at")).alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("stargazers"))
    )


def language_migration(events: DataFrame, actors: DataFrame, repos: DataFrame) -> DataFrame:
    """Per month and pair of languages: how many people moved between them since the month before.

    A person's language of a month is the one most of their events are in, the
    first by code point if several are.  ``repos`` labels events with their
    repository's current language.  People count only in months that follow
    directly on another; those who stay have the same language twice.
    """
    month = F.trunc("event_date", "month")
    humans = actors.where(~F.col("is_bot")).select("actor_id")
    labels = repos.where(F.col("language").isNotNull() & F.col("repo_name").isNotNull()).select("repo_id", "language")
    # Counted before the joins: a busy repository is one row per person and month there.
    active = events.where(F.col("actor_id").isNotNull()).groupBy("repo_id", "actor_id", month.alias("month")).agg(
        F.count("*").alias("events"))
    main = (
        active.join(labels, "repo_id").join(humans, "actor_id")
        .groupBy("actor_id", "month", "language").agg(F.sum("events").alias("events"))
        .groupBy("actor_id", "month").agg(F.min(F.struct(-F.col("events"), "language"))["language"].alias("language"))
    )
    person = Window.partitionBy("actor_id").orderBy("month")
    moves = (
        main.withColumns({"from_language": F.lag("language").over(person), "from_month": F.lag("month").over(person)})
        .where(F.col("from_month") == F.add_months("month", -1))
        .groupBy("month", "from_language", F.col("language").alias("to_language")).agg(F.count("*").alias("actors"))
    )
    leaving = F.sum("actors").over(Window.partitionBy("month", "from_language"))
    return moves.withColumn("share", F.col("actors") / leaving)


def repo_version_activity(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Activity per repository version that was valid at each event's time.

    Of overlapping versions the latest start wins, then the greatest key.
    Events outside all versions make one row per repository, without a key
    and name.  Raises when a version key occurs twice.
    """
    check_unique(versions, ["repo_sk"])
    split = F.pmod(F.xxhash64("created_at"), F.lit(SPLITS)).cast("int").alias("split")
    rows = events.select("repo_id", split, "created_at", (F.col("event_type") == model.STAR).alias("is_star"),
                         F.when(~F.col("is_bot"), F.col("actor_id")).alias("human"))
    spans = _version_spans(versions).withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    # An event lies in one span at most, so the join repeats none and its rows can be counted as they come.
    within = (F.col("since") <= F.col("created_at")) & (F.col("until").isNull() | (F.col("created_at") < F.col("until")))
    same = (rows["repo_id"] == spans["repo_id"]) & (rows["split"] == spans["split"])
    # First per person, so that counting people needs no second copy of the rows.
    people = rows.join(spans, same & within, "left").groupBy(rows["repo_id"], "repo_sk", "repo_name", "human").agg(
        F.count("*").alias("events"), F.count_if("is_star").alias("stars"),
        F.min("created_at").alias("first_event"), F.max("created_at").alias("last_event"))
    return people.groupBy("repo_id", "repo_sk", "repo_name").agg(
        F.sum("events").alias("events"), F.sum("stars").alias("stars"), F.count("human").alias("human_actors"),
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"))


def _version_spans(versions: DataFrame) -> DataFrame:
    """Spans of time, ``since`` to before ``until``, with the one version that counts in each.

    Between two neighbouring starts or ends of a repository's versions, the
    same versions are valid all the time.  So spans of a repository never
    overlap, even if its versions do.
    """
    edges = (
        versions.select("repo_id", F.explode(F.array("effective_from", "effective_to")).alias("since"))
        .where(F.col("since").isNotNull())
        .withColumn("until", F.lead("since").over(Window.partitionBy("repo_id").orderBy("since")))
        .where(F.col("until").isNull() | (F.col("since") < F.col("until")))
    )
    valid = (F.col("effective_from") <= F.col("since")) & (
        F.col("effective_to").isNull() | (F.col("since") < F.col("effective_to")))
    return (
        edges.join(versions, "repo_id").where(valid).groupBy("repo_id", "since", "until")
        .agg(F.max(F.struct("effective_from", "repo_sk", "repo_name")).alias("version"))
        .select("repo_id", "since", "until", "version.repo_sk", "version.repo_name")
    )
