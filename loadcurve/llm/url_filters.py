"""URL filtering by dated lists.

A block list changes over time, and a page must be judged by the list as it was when
the page was fetched.  Each dated entry of a domain holds until the next one for that
domain, which turns the list into validity intervals.  An as-of join then compares
every capture with the intervals that cover its host at the time of the fetch.

Captures are joined by host with the host's own timeline, one row per host.  So they
are never multiplied or grouped, and Spark can split a host that holds many of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcurve.llm.tables import free_name


def url_host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or a final dot; null if it has none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1)
    host = F.regexp_replace(F.lower(host), r"\.+$", "")
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn list entries into intervals during which a domain is listed.

    ``entries`` has ``domain``, ``listed`` (whether the entry adds or removes it) and
    ``since``.  Returns ``domain``, ``valid_from`` and ``valid_to`` (exclusive, null if
    open).  Entries with a null field are void.  If entries for one domain and moment
    disagree, the domain is listed.
    """
    dated = entries.where("domain IS NOT NULL AND listed IS NOT NULL AND since IS NOT NULL").groupBy(
        F.lower("domain").alias("domain"), F.col("since").alias("valid_from")).agg(
            F.max("listed").alias("listed"))
    following = F.lead("valid_from").over(Window.partitionBy("domain").orderBy("valid_from"))
    return dated.withColumn("valid_to", following).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``host``, ``blocked`` and ``blocked_by`` to every capture.

    An entry covers its domain and all subdomains; ``blocked_by`` is the most specific
    domain listed at the time of the fetch.  A capture without host or time is not
    blocked.  Existing columns of these names are replaced.
    """
    mine, line = free_name(captures, "capture_host"), free_name(captures, "timeline")
    hosted = captures.withColumn(mine, url_host(F.col(url)))
    # Every distinct host with its parent domains: a.b.c, b.c and c.
    hosts = hosted.select(F.col(mine).alias("host")).where("host IS NOT NULL").distinct()
    labels = F.split("host", r"\.")
    parents = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain"))
    timelines = parents.join(validity_intervals(entries), "domain").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct(
            F.length("domain").alias("length"), "domain", "valid_from", "valid_to")), asc=False).alias(line))
    judged = hosted.join(timelines.withColumnRenamed("host", f"{mine}_key"),
                         F.col(mine) == F.col(f"{mine}_key"), "left").drop(f"{mine}_key")
    at = F.col(fetched_at)
    active = F.filter(line, lambda i: (i["valid_from"] <= at) & (i["valid_to"].isNull() | (at < i["valid_to"])))
    by = F.get(active, F.lit(0))["domain"]
    return judged.drop("host", "blocked", "blocked_by").withColumn("blocked_by", by).withColumn(
        "blocked", F.col("blocked_by").isNotNull()).withColumn("host", F.col(mine)).drop(mine, line)
