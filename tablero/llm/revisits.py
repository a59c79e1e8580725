"""Full responses for "not modified" captures of a web archive.

A crawler that gets status 304 stores a revisit record without a body. Its content is that of
the latest earlier full response for the same address, if the validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response may carry to update the stored response (RFC 9110, 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """An address with lower-case scheme and host and without fragment or default port."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    origin = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1)),
                              r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    return F.concat(origin, F.when(rest == "", "/").otherwise(rest))


def _header(name: str) -> Column:
    return F.get(F.expr(f"map_values(map_filter(headers, (k, v) -> lower(k) = '{name}'))"), F.lit(0))


def _by_lower_name(headers: str) -> str:
    """SQL for ``headers`` with lower-case names; values of one name are joined by commas in order of text (RFC 9110, 5.3)."""
    return f"""map_from_entries(transform(array_distinct(transform(map_keys({headers}), k -> lower(k))), name -> struct(name,
        array_join(array_sort(array_distinct(map_values(map_filter({headers}, (k, v) -> lower(k) = name)))), ', '))))"""


def resolved_revisits(captures: DataFrame, slice_unit: str = "day") -> DataFrame:
    """Give every revisit the response it stands for.

    Takes ``record_id, record_type`` (``response`` or ``revisit``), ``url, captured_at, status,
    headers`` (map) and ``payload``. Returns one row per revisit: ``record_id, url,
    captured_at, outcome, response_id, status, headers, payload``. ``outcome`` is ``resolved``,
    ``changed`` (an ETag, or failing that a Last-Modified, contradicts the latest earlier
    response) or ``missing`` (there is no earlier response with status 200); the last two have
    no response. The response's headers are updated by those that a revisit may send.
    Responses of the same instant as the revisit aren't earlier; of several responses at one
    instant the one with the largest record_id counts. Captures without address or time match
    nothing. Header names are given in lower case, missing headers count as none, and fields whose
    names differ only in case become one field. Very often captured addresses are searched in slices of time (``slice_unit``), so
    that no task holds the whole history of one.
    """
    marks = captures.select(
        "record_id", canonical_url(F.col("url")).alias("address"), "captured_at",
        F.date_trunc(slice_unit, "captured_at").alias("slice"), (F.col("record_type") == "revisit").alias("is_revisit"),
        ((F.col("record_type") == "response") & (F.col("status") == 200)).alias("is_full"),
        F.regexp_replace(_header("etag"), "^W/", "").alias("etag"), _header("last-modified").alias("modified"),
    ).where("(is_revisit or is_full) and address is not null and captured_at is not null")
    response = F.when(F.col("is_full"), F.struct("captured_at", "record_id", "etag", "modified"))
    # At one instant revisits come first, so that only responses before it count.
    within = Window.partitionBy("address", "slice").orderBy(
        "captured_at", "is_full", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    here = marks.withColumn("found", F.last(response, ignorenulls=True).over(within)).where("is_revisit")
    before = marks.groupBy("address", "slice").agg(F.max(response).alias("latest")).withColumn(
        "carried", F.last("latest", ignorenulls=True).over(
            Window.partitionBy("address").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))).drop("latest")
    matched = here.join(before, ["address", "slice"], "left").withColumn("found", F.coalesce("found", "carried"))
    agrees = F.coalesce(F.col("etag") == F.col("found.etag"), F.col("modified") == F.col("found.modified"), F.lit(True))
    judged = matched.select(
        F.col("record_id").alias("revisit_id"),
        F.when(F.col("found").isNull(), "missing").when(agrees, "resolved").otherwise("changed").alias("outcome"),
        F.when(agrees, F.col("found.record_id")).alias("response_id"))
    revisits = captures.where("record_type = 'revisit'").select("record_id", "url", "captured_at", F.col("headers").alias("sent"))
    full = captures.where("record_type = 'response' and status = 200").select(
        F.col("record_id").alias("full_id"), "status", "headers", "payload")
    allowed = ", ".join(f"'{h}'" for h in UPDATED_HEADERS)
    update = f"map_filter({_by_lower_name('sent')}, (k, v) -> k in ({allowed}))"
    merged = F.when(F.col("response_id").isNotNull(), F.expr(f"""map_concat(
        coalesce(map_filter({_by_lower_name('headers')}, (k, v) -> not coalesce(map_contains_key({update}, k), false)), map()),
        coalesce({update}, map()))"""))
    return revisits.join(judged, revisits["record_id"] == judged["revisit_id"], "left").join(
        full, F.col("response_id") == F.col("full_id"), "left").select(
        "record_id", "url", "captured_at", F.coalesce("outcome", F.lit("missing")).alias("outcome"),
        "response_id", "status", merged.alias("headers"), "payload")
