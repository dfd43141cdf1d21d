"""URL filter lists as they stood when each page was fetched.

List entries come with dates: on a day an entry is listed or taken off. They
become validity intervals, and an as-of join holds every capture against the
entries active on its day. An entry is a domain, which covers its subdomains, or
a domain and path, which covers everything below that path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, entry, valid_from, valid_to) from dated changes.

    ``entries`` has list_name, entry, changed_on and listed. An interval ends on
    the day of the entry's next change, or never (null). If an entry is both
    listed and taken off on a day, it is listed. Rows that lack a value are no
    changes. At any time at most one interval of an entry is active.
    """
    changes = (
        entries.where("list_name is not null and entry is not null and changed_on is not null and listed is not null")
        .groupBy("list_name", F.lower(F.rtrim(F.col("entry"), F.lit("/"))).alias("entry"), "changed_on")
        .agg(F.max("listed").alias("listed"))
    )
    next_change = F.lead("changed_on").over(Window.partitionBy("list_name", "entry").orderBy("changed_on"))
    return (
        changes.withColumn("valid_to", next_change)
        .where("listed")
        .select("list_name", "entry", F.col("changed_on").alias("valid_from"), "valid_to")
    )


def covering_entries(url: Column) -> Column:
    """Every entry that would cover a URL: its domains from the host up, then its paths."""
    place = F.regexp_extract(F.lower(url), r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/:?#]+)(?::\d*)?([^?#]*)", 0)
    host = F.regexp_extract(place, r"//(?:[^/?#@]*@)?([^/:?#]+)", 1)
    path = F.regexp_extract(place, r"//[^/]*/(.*?)/*$", 1)
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    paths = F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i), "/"))
    )
    return F.when(host != "", F.concat(domains, F.when(path != "", paths).otherwise(F.array().cast("array<string>"))))


def active_listings(
    captures: DataFrame, entries: DataFrame, url_col: str = "url", day_col: str = "fetched_on"
) -> DataFrame:
    """(url, day, lists) for captured URLs that some list covered on that day.

    ``lists`` are the names of those lists, in order. Equal captures are looked
    up once, so a page fetched a million times a day costs one lookup.
    """
    asked = captures.select(F.col(url_col).alias("url"), F.col(day_col).alias("day")).dropna().distinct()
    asked = asked.withColumn("entry", F.explode(covering_entries(F.col("url"))))
    valid = validity_intervals(entries)
    active = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    return (
        asked.join(valid, "entry")
        .where(active)
        .groupBy("url", "day")
        .agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    )


def check_captures(
    captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", day_col: str = "fetched_on"
) -> DataFrame:
    """(id, url, day, lists, blocked) for every capture.

    Captures without a URL or a day can't be held against a list and pass.
    """
    found = active_listings(captures, entries, url_col, day_col)
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(day_col).alias("day"))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return rows.join(found, ["url", "day"], "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("day").alias(day_col),
        lists.alias("lists"), (F.size(lists) > 0).alias("blocked"),
    )
