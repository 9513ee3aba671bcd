"""Give web-archive "not modified" records the content they stand for.

A crawler that asks for a page again and is told it has not changed stores a
revisit record without the page. Each revisit is matched with the latest
earlier full response of the same canonical URL, their validators are compared,
and the response's headers are brought up to date with the revisit's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from costweave.llm.common import spread_join
from costweave.session import stash

# Headers that a "not modified" answer may not change in a stored response:
# they describe the connection, or a body that the answer does not have.
FIXED_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
                 "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host in lower case and path, without scheme, user, default port, fragment and tracking; query sorted."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    site = F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?@]*@)?([^/?]*)", 1))
    site = F.regexp_replace(F.regexp_replace(site, r":(80|443)$", ""), r"^www\d*\.", "")
    path = F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1)
    query = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~p.rlike(r"^(utm_[a-z]+|gclid|fbclid)="))
    path = F.when(path == "", "/").otherwise(path)
    return F.concat(site, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&")))
                    .otherwise(""))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, by its name in any case; NULL where it is missing."""
    return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(1))["value"]


def merged_headers(stored: Column, answer: Column) -> Column:
    """The stored response's headers with those replaced that the "not modified" answer has and may change."""
    allowed = F.filter(answer, lambda h: ~F.lower(h["name"]).isin(*FIXED_HEADERS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)


def latest_before(events: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Per revisit of ``events`` (``url_key``, ``at``, ``record_id``, ``full``): the latest earlier full record.

    Time is cut into slices. A revisit looks back within its slice, and else to
    the last full record of an earlier slice, so a URL with very many captures
    is dealt over as many tasks as it has slices. Of two full records at one
    time the larger id counts. Returns ``record_id`` and ``response_id``.
    """
    micros = F.unix_micros("at")
    full = F.when(F.col("full"), F.struct("at", "record_id"))
    events = events.withColumn("micros", micros).withColumn("slice", F.floor(micros / (slice_seconds * 1_000_000)))
    before = Window.partitionBy("url_key", "slice").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    inside = events.withColumn("found", F.max(full).over(before)).where("not full")
    slices = events.groupBy("url_key", "slice").agg(F.max(full).alias("last"))
    earlier = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("earlier", F.max("last").over(earlier)).select("url_key", "slice", "earlier")
    return (inside.join(slices, ["url_key", "slice"])
            .select("record_id", F.coalesce("found", "earlier")["record_id"].alias("response_id")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record with the response it stands for.

    ``records`` has ``record_id``, ``kind`` (``response`` or ``revisit``),
    ``url``, ``at`` (timestamp), ``status``, ``headers`` (array of name and
    value) and ``payload``; other columns are ignored. Returns ``record_id``,
    ``url_key``, ``at``, ``response_id``, ``outcome``, ``status``, ``headers``
    and ``payload``. The outcome is

    * ``resolved``: the entity tags agree, or without them the modification
      dates; status and payload are the response's, headers are merged;
    * ``unverified``: there is nothing to compare; filled in like ``resolved``;
    * ``changed``: the validators differ, so the response is another version;
    * ``missing``: no earlier full response, or a NULL URL or time.

    The last two have no status, headers and payload. A full response has a
    status of 200. Repeated record ids are one record. NULL ids are left out.
    """
    known = (records.where("record_id is not null").dropDuplicates(["record_id"])
             .withColumn("url_key", canonical_url(F.col("url"))))
    full = F.coalesce((F.col("kind") == "response") & (F.col("status") == 200), F.lit(False))
    events = known.where(full | (F.col("kind") == "revisit")).select("record_id", "url_key", "at", full.alias("full"), "kind")
    timed = events.where("url_key is not null and at is not null")
    found = stash(latest_before(timed), "earlier_responses")
    revisits = known.where("kind = 'revisit'").select("record_id", "url_key", "at", F.coalesce("headers", F.array()).alias("answer"))
    responses = known.where(full).select(F.col("record_id").alias("response_id"), "status",
                                         F.coalesce("headers", F.array()).alias("stored"), "payload")
    # Payloads come in last, so they are shuffled once, not once per revisit.
    asked = stash(revisits.join(found, "record_id", "left"), "revisits")
    matched = spread_join(asked.where("response_id is not null"), responses, "response_id")
    both = matched.unionByName(asked.where("response_id is null"), allowMissingColumns=True)

    def weak(headers):
        return F.regexp_replace(header(headers, "etag"), "^W/", "")
    tags = weak(F.col("stored")) == weak(F.col("answer"))
    dates = header(F.col("stored"), "last-modified") == header(F.col("answer"), "last-modified")
    same = F.coalesce(tags, dates)
    outcome = (F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").when(same.isNull(), "unverified")
               .otherwise("changed"))
    filled = F.col("outcome").isin("resolved", "unverified")
    return both.withColumn("outcome", outcome).select(
        "record_id", "url_key", "at", "response_id", "outcome", F.when(filled, F.col("status")).alias("status"),
        F.when(filled, merged_headers(F.col("stored"), F.col("answer"))).alias("headers"),
        F.when(filled, F.col("payload")).alias("payload"))
