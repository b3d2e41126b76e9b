"""Filter captures by dated URL lists as they stood when each page was fetched.

A list is a history: rules are added and removed on certain days. Entries become validity intervals, and an as-of join
looks up the interval that was open on the day of a fetch. It works on distinct pairs of rule and day, of which a rule
has no more than the calendar has days, so neither a site with a third of all captures nor a rule that changes daily
makes a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.exchange import unused_names


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, rule, valid_from, valid_to) from entries (list, rule, action, listed_on); valid_to is null while open.

    `action` is add or remove. If both fall on one day, the rule counts as added. Entries with a null in any of these
    columns are left out. Repeated entries change nothing.
    """
    days = entries.where("list is not null and rule is not null and listed_on is not null and action is not null").groupBy(
        "list", F.lower("rule").alias("rule"), F.to_date("listed_on").alias("valid_from")).agg(
        F.max(F.col("action") == "add").alias("added"))
    history = Window.partitionBy("list", "rule").orderBy("valid_from")
    changes = days.withColumn("before", F.lag("added").over(history)).where(
        F.col("added") != F.coalesce("before", F.lit(False)))
    return changes.withColumn("valid_to", F.lead("valid_from").over(history)).where("added").select(
        "list", "rule", "valid_from", "valid_to")


def url_rules(url: Column) -> Column:
    """All rules that could name a URL: the URL without its fragment, its host, and each parent domain of the host."""
    plain = F.lower(F.regexp_replace(url, "#.*$", ""))
    labels = F.split(F.regexp_extract(plain, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.array_remove(F.array_append(domains, plain), ""))


def filter_captures(captures: DataFrame, entries: DataFrame, url_column: str = "url",
                    time_column: str = "fetched_at") -> DataFrame:
    """Mark every capture that a list named when it was fetched.

    Returns all columns of `captures` (one with a name below is replaced), blocked, and lists: the names of the lists,
    sorted. An entry holds from the start of its day until the day of its removal. A rule is a whole URL or a domain,
    which covers its subdomains; case doesn't matter. A capture without a URL or time is never blocked.
    """
    url, day = unused_names(captures, "url", "day")
    captures = captures.withColumns({url: F.col(url_column), day: F.to_date(F.col(time_column))}).drop("blocked", "lists")
    seen = captures.select(url, day).where(F.col(url).isNotNull() & F.col(day).isNotNull()).distinct()
    named = seen.withColumn("rule", F.explode(url_rules(F.col(url))))
    intervals = validity_intervals(entries)
    asked = named.select("rule", day).distinct().join(intervals.select("list", "rule").distinct(), "rule")
    order = Window.partitionBy("list", "rule").orderBy("day", "asks")
    state = F.struct("valid_from", "valid_to")
    active = (
        intervals.select("list", "rule", F.col("valid_from").alias("day"), F.lit(False).alias("asks"), state.alias("state"))
        .unionByName(asked.select("list", "rule", F.col(day).alias("day"), F.lit(True).alias("asks")), True)
        .withColumn("state", F.last("state", ignorenulls=True).over(order))
        .where("asks and state is not null and (state.valid_to is null or day < state.valid_to)")
        .select("rule", F.col("day").alias(day), "list"))
    hits = named.join(active, ["rule", day]).groupBy(url, day).agg(F.sort_array(F.collect_set("list")).alias("lists"))
    return captures.join(hits, [url, day], "left").drop(url, day).withColumns(
        {"blocked": F.col("lists").isNotNull(), "lists": F.coalesce("lists", F.array().cast("array<string>"))})
