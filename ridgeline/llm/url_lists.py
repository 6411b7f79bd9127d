"""Domain lists applied to web captures as they stood when each page was fetched.

Dated list entries (an entry is added or removed on a day) become validity
intervals. Every capture is then joined, as of its fetch time, to the intervals of
its host and of each parent domain. The most specific domain decides; on one
domain, an allow entry beats a block entry.

Events are reduced to one per list, domain and day before they are put in order,
so the history of one domain is bounded by the calendar. Only keys, hosts and
times of captures are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, domain, action, since, until) from events (list, domain, action, listed, day).

    ``listed`` is true for an addition and false for a removal. ``until`` is the
    day of the next event, null while the entry stands. Of several events on one
    day a removal counts last. Events with a null domain or day are ignored.
    """
    events = (
        entries.select("list", F.lower("domain").alias("domain"), "action", "listed", F.col("day").cast("date").alias("day"))
        .filter("domain is not null and day is not null").groupBy("list", "domain", "action", "day").agg(F.min("listed").alias("listed"))
    )
    until = F.lead("day").over(W.partitionBy("list", "domain", "action").orderBy("day"))
    return events.withColumn("until", until).filter("listed").select("list", "domain", "action", F.col("day").alias("since"), "until")


#: The host between '://' and the path, query or fragment, without user and port. URLs on the web often break the URI syntax elsewhere.
_HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:\s]*)"


def host_domains(url: Column) -> Column:
    """The lower-cased host of a URL and all its parent domains, longest first; null for a URL without a host."""
    labels = F.split(F.lower(F.nullif(F.regexp_extract(url, _HOST, 1), F.lit(""))), r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def filtered_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """(key, domain, list, blocked) for every row of ``captures``.

    ``domain`` and ``list`` name the entry that decided, null where none was
    active. A capture without a host or a fetch time matches nothing and is not
    blocked. ``key`` must be unique; other columns are ignored.
    """
    intervals = validity_intervals(entries)
    rows = captures.select(F.col(key).alias("key"), F.col(fetched).cast("date").alias("at"), F.explode_outer(host_domains(F.col(url))).alias("domain"))
    active = (rows["domain"] == intervals["domain"]) & (rows["at"] >= intervals["since"]) & (intervals["until"].isNull() | (rows["at"] < intervals["until"]))
    # The join runs on domains that occur at most once per capture, so it makes a row per capture, parent domain and list.
    found = F.when(F.col("list").isNotNull(), F.struct(F.length(rows["domain"]).alias("n"), (F.col("action") == "allow").alias("allow"), "list", rows["domain"]))
    best = rows.join(intervals, active, "left").groupBy("key").agg(F.max(found).alias("best"))
    return best.select(
        F.col("key").alias(key), F.col("best.domain").alias("domain"), F.col("best.list").alias("list"),
        F.coalesce(~F.col("best.allow"), F.lit(False)).alias("blocked"),
    )
