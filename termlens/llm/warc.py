"""Web archives (WARC): pages written as records, and archives read back in parallel.

A record says how long it is, so one that is surely a record leads to the next. Files are
split for reading at every place that looks like the start of a record. Each task notes for
its candidates where the next record should start. Nearly always that is where the next
candidate stands. Where it isn't, pointers from break to break, doubled each time, tell
which of them are reached from the start of the file. What lies between such a record and
its successor only looks like a record and is part of its payload.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlens.llm.storage import shared_folder, stored

MAGIC = "WARC/1."
LINE = "\r\n"
BLANK = LINE + LINE


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a binary or text column in upper-case base 32."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _headers(first: str, fields: dict[str, Column]) -> Column:
    """The first line and the fields that are not null, each on its own line, and an empty line."""
    lines = [F.concat(F.lit(f"{LINE}{name}: "), value) for name, value in fields.items()]
    return F.concat(F.lit(first), *(F.coalesce(line, F.lit("")) for line in lines), F.lit(BLANK))


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to WARC files in the new ``folder``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    smallest ``page_id`` is written whole, as a response; the others only refer to it. A
    null ``html`` is an empty payload. A page without an id is a response only where no
    other holds its payload; repeated rows are written as often as they come.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), payload_digest(html).alias("digest"),
                         F.octet_length(html).alias("size"))
    shared = pages.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    pages = pages.join(stored(shared.where("n > 1").drop("n"), "shared-payloads"), "digest", "left")
    original = F.coalesce(F.col("page_id") == F.col("first"), F.col("first").isNull())
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": F.col("size").cast("string")})
    block = F.concat(http, F.when(original, F.col("html")).otherwise(""))
    uri = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(_headers("WARC/1.0", {
        "WARC-Type": F.when(original, "response").otherwise("revisit"),
        "WARC-Record-ID": uri(F.col("page_id")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(~original, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "WARC-Refers-To": F.when(~original, uri(F.col("first"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }), F.col("block"))
    pages.withColumn("block", block).select(record.alias("record")).write.option("lineSep", BLANK).text(folder)


def header(headers: Column, name: str) -> Column:
    """The value of a field in a block of headers, null without it; names may be in any case."""
    return F.nullif(F.regexp_extract(headers, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    """The files, split at every mark that looks like the start of a record.

    ``id`` follows the order within a ``split`` of a ``file``. ``size`` counts the bytes with
    the mark that follows, ``skip`` those of the headers and ``length`` those of the content
    by the headers, null where there are none.
    """
    parts = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"), "value")
    begins = F.col("value").startswith(f"0{LINE}") | F.col("value").startswith(f"1{LINE}")
    headers = F.when(begins, F.substring_index("value", BLANK, 1))
    return stored(parts.select(
        "*", (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"), (F.octet_length(headers) + len(BLANK)).cast("long").alias("skip"),
        F.regexp_extract(header(headers, "Content-Length"), "^[0-9]{1,18}$", 0).try_cast("long").alias("length")), "archive-parts")


def _reached(hops: DataFrame, starts: DataFrame) -> DataFrame:
    """Which ``file, start`` are reached from ``starts`` over ``hops`` (``file, start, to``), by doubling the hops."""
    reached = starts
    while not hops.isEmpty():
        further = reached.join(hops, ["file", "start"]).select("file", F.col("to").alias("start"))
        reached = stored(reached.unionByName(further).distinct(), "reached")
        then = hops.select("file", F.col("start").alias("to"), F.col("to").alias("after"))
        hops = stored(hops.join(then, ["file", "to"]).select("file", "start", F.col("after").alias("to")), "hops")
    return reached


def _false_starts(parts: DataFrame) -> DataFrame:
    """``id, record`` for each part that isn't a record by itself.

    ``record`` is the id of the part that starts the record which holds it, or null where it
    belongs to none: before the first record, or from a broken one on.
    """
    mark = len(MAGIC)
    within = Window.partitionBy("file", "split").orderBy("id")
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = parts.groupBy("file", "split").agg(F.sum("size").alias("size"))
    splits = splits.select("file", "split", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    lines = parts.select("file", "split", "id", "size", "skip", "length", F.sum("size").over(within).alias("stop")).join(splits, ["file", "split"])
    stop = F.col("before") + F.col("stop")
    lines = lines.select("file", "id", "skip", "length", (stop - F.col("size")).alias("start"), stop.alias("stop"))
    following = F.when(F.col("start") == 0, mark).otherwise(F.col("start") + F.col("skip") + F.col("length") + len(BLANK) + mark)
    lines = stored(lines.select("file", "id", "start", "stop", following.cast("long").alias("next")), "archive-places")

    # A break is a part after which the next record doesn't come at once.
    breaks = stored(lines.where("next is null or next != stop"), "breaks")
    known = lines.select("file", F.col("start").alias("next")).unionByName(lines.groupBy("file").agg(F.max("stop").alias("next")))
    links = breaks.where("next > start").join(known.distinct(), ["file", "next"]).select("file", "start", "next")
    # From where such a record leads to, whole records follow up to the next break.
    ahead = Window.partitionBy("file").orderBy("place").rangeBetween(0, Window.unboundedFollowing)
    places = breaks.select("file", F.col("start").alias("place"), F.col("start").alias("break"), F.lit(None).cast("long").alias("start"))
    places = places.unionByName(links.select("file", F.col("next").alias("place"), F.lit(None).cast("long").alias("break"), "start"))
    hops = places.withColumn("to", F.min("break").over(ahead)).where("start is not null and to is not null").select("file", "start", "to")
    reached = _reached(stored(hops, "hops"), breaks.groupBy("file").agg(F.min("start").alias("start")))

    spans = breaks.select("file", "start", F.col("id").alias("record")).join(reached, ["file", "start"]).join(links, ["file", "start"], "left")
    spans = stored(spans.withColumn("span", F.struct(F.when(F.col("next").isNotNull(), F.col("record")).alias("record"), "next")).select("file", "start", "span"), "spans")
    broken_files = lines.join(spans.select("file").distinct(), "file", "left_semi")
    last = F.last("span", ignorenulls=True).over(Window.partitionBy("file").orderBy("start"))
    held = broken_files.join(spans, ["file", "start"], "left").withColumn("span", last)
    held = held.where("span is not null and (span.next is null or start < span.next)").select("id", "span.record")
    opening = lines.where("start = 0 and next = stop").select("id", F.lit(None).cast("long").alias("record"))
    return stored(held.unionByName(opening), "false-starts")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``file, headers, content`` of every record in the uncompressed WARC files of ``folder``.

    ``headers`` is the text before the content and ``content`` is binary. A file is read up
    to its first broken or cut record. An empty folder has no records.
    """
    parts = _parts(spark, folder)
    false_starts = _false_starts(parts)
    whole = parts.join(false_starts, "id", "left_anti").select("file", "value", "skip", "length")
    pieces = parts.join(false_starts.where("record is not null"), "id").groupBy("record").agg(
        F.first("file").alias("file"), F.sort_array(F.collect_list(F.struct("id", "value", "skip", "length"))).alias("pieces"))
    joined = pieces.select("file", F.array_join("pieces.value", MAGIC).alias("value"), F.col("pieces")[0]["skip"].alias("skip"),
                           F.col("pieces")[0]["length"].alias("length"))
    cut = lambda start, length: F.substring(F.col("value").cast("binary"), start.cast("int"), length.cast("int"))
    return whole.unionByName(joined).select(
        "file", cut(F.lit(1), F.col("skip")).cast("string").alias("headers"), cut(F.col("skip") + 1, F.col("length")).alias("content"))


def page_records(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload`` of archived pages.

    Size and digest of a response are those of the payload as read. A revisit has none, and
    they come from its headers.
    """
    headers, text = F.col("headers"), F.col("content").cast("string")
    page = lambda name: F.regexp_extract(header(headers, name), "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    kind = header(headers, "WARC-Type")
    found = records.select("*", kind.alias("record_type"), F.when(kind == "response", F.expr(
        "substring(content, instr(cast(content as string), '\r\n\r\n') + 4)")).alias("payload"))
    named = F.regexp_replace(header(headers, "WARC-Payload-Digest"), "^sha1:", "")
    return found.select(
        page("WARC-Record-ID").alias("page_id"),
        F.coalesce(F.octet_length("payload"), header(F.substring_index(text, BLANK, 1), "Content-Length")).cast("long").alias("payload_bytes"),
        F.coalesce(payload_digest(F.col("payload")), named).alias("payload_digest"), "record_type",
        page("WARC-Refers-To").alias("refers_to"), header(headers, "WARC-Target-URI").alias("url"), "payload")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, and list what the archives hold for each."""
    folder = f"{shared_folder(spark)}/llm/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return page_records(read_archives(spark, folder)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
