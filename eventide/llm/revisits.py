"""Resolving the not-modified revisits of a web archive to full responses.

A crawler that asks for a page again and is told "not modified" stores a
revisit record without a body. Its content is that of the latest earlier full
response for the same address. An as-of join in capture order finds that
response; the validators that both records carry confirm it, and the headers
that a not-modified answer may renew replace the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import max_before, time_bucket

# Headers that a 304 answer may renew (HTTP semantics, RFC 9110 section 15.4.5).
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")
BUCKET_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """An address without scheme, user, ``www.``, default port, fragment and closing slashes; the host in lower case."""
    rest = F.regexp_replace(F.regexp_replace(url, "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(F.regexp_replace(host, "^.*@", ""), r":(80|443)?$", ""), r"^www\.", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*(.*)$", 1), r"/+(?=\?|$)", ""))


def _lower_names(headers: Column) -> Column:
    """The header map with lower-cased names; of names that differ in case only, the first in sort order counts."""
    written = F.array_sort(F.map_keys(headers))
    names = F.transform(written, lambda n: F.lower(n))
    values = F.transform(written, lambda n: headers[n])
    first = F.filter(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_position(names, F.element_at(names, i)) == i)
    pairs = F.transform(first, lambda i: F.struct(F.element_at(names, i.cast("int")), F.element_at(values, i.cast("int"))))
    none = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>"))
    return F.when(F.size(headers) > 0, F.map_from_entries(pairs)).otherwise(none)


def resolve_revisits(captures: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per revisit of ``captures``, resolved to a full response where there is one.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``,
    ``status`` (304 marks a revisit, 200 a full response; others take no
    part), ``headers`` (a map) and ``body``. Returns ``record_id, url,
    captured_at, response_id, outcome, headers, body`` with the outcome

    * ``resolved``: the entity tags agree (weak comparison), or, where one
      record has none, the times of last modification do;
    * ``unconfirmed``: the records share no validator; resolved all the same;
    * ``changed``: the validators differ, so headers and body stay null;
    * ``missing``: there is no earlier response for the address.

    A response captured at the same instant counts as earlier; among several
    at one instant the largest ``record_id`` counts. Records without an
    address or a time resolve to nothing (``missing``). Rows repeated in the
    table count once. Captures of one address are scanned by time bucket, so
    one that holds much of the archive is spread over many tasks.
    """
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", (F.col("status") == 200).alias("full"), canonical_url(F.col("url")).alias("address")
    ).distinct()
    known = F.col("address").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(F.col("full"), F.struct("captured_at", "record_id"))
    order = ["captured_at", F.col("full").cast("int") * -1, "record_id"]
    found = max_before(rows.where(known), ["address"], order, time_bucket("captured_at", bucket_seconds), response, "latest")
    revisits = found.where(~F.col("full")).select("record_id", F.col("latest.record_id").alias("response_id"))

    heads = captures.select(F.col("record_id"), _lower_names(F.col("headers")).alias("headers"), "url", "captured_at", "status", "body")
    asked = heads.where("status = 304").drop("body", "status").dropDuplicates(["record_id"]).join(revisits, "record_id", "left")
    answers = heads.where("status = 200").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), F.col("body").alias("stored_body")
    )
    # Each response is joined to the revisits that name it; adaptive execution splits one that many name.
    both = asked.join(answers.dropDuplicates(["response_id"]), "response_id", "left")
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    same_tag = tag(F.col("headers")) == tag(F.col("stored"))
    same_time = F.col("headers")["last-modified"] == F.col("stored")["last-modified"]
    same = F.coalesce(same_tag, same_time)
    outcome = (
        F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unconfirmed")
    )
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(renewed), name)), renewed)
    usable = F.col("outcome").isin("resolved", "unconfirmed")
    return both.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "response_id", "outcome",
        F.when(usable, merged).alias("headers"), F.when(usable, F.col("stored_body")).alias("body"),
    )
