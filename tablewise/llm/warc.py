"""Web archives (WARC 1.1): writing pages, and reading records whose boundaries are proven.

Any page can hold text that looks like the start of a record. So the reader
takes each such place as a candidate only, with the offset at which the record
after it would start. From the start of the file, pointers over these offsets
are doubled until all reachable records are marked; the others are payload.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.batches import arrow_schema
from tablewise.llm.storage import open_input
from tablewise.session import saved

MAGIC = b"WARC/1."
VERSION = re.compile(rb"WARC/1\.[0-9]\r\n")
FIELDS = re.compile(rb"(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*+")
UNENDED = re.compile(rb"(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*|[!-9;-~]*)\r?\Z")
LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*([0-9]{1,18})[ \t]*\r$")
# Bytes of a file that one row of work covers.
RANGE = 8_000_000
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each five hexadecimal digits make four of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, fields: dict[str, Column], body: Column) -> Column:
    """A whole record but its last line feed, which the text writer adds; null fields are left out."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))
    return F.concat(F.concat_ws("\r\n", *lines, length), F.lit("\r\n\r\n"), body, F.lit("\r\n\r")).alias("value")


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_pages(pages: DataFrame, path: str, date: str, least_revisit: int = 0) -> None:
    """Write a record for each row of pages (page_id, url, html) to archives in a new folder.

    Of pages with equal payloads of at least least_revisit bytes, that with
    the largest page_id is written as response, the others as revisits of it
    without a payload. A null page is empty. Rows with a null or repeated
    page_id are written as they are; equal rows are all responses if one is.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    # A line break would end the header; white space has no place in an address.
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    rows = pages.select("page_id", url.alias("url"), payload.alias("payload"), payload_digest(payload).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    narrow = saved(rows.drop("payload"), "warc_digests")
    same = narrow.where(F.col("bytes") >= least_revisit).groupBy("digest", "bytes").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = saved(narrow.join(saved(same, "warc_responses"), ["digest", "bytes"]).where("page_id < response"), "warc_revisits")

    fields = {
        "WARC-Record-ID": _page_urn(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
    }
    responses = rows.join(revisits.select("page_id", "digest").distinct(), ["page_id", "digest"], "left_anti")
    response = _record("response", fields | {"Content-Type": F.lit("application/http;msgtype=response")}, F.concat(F.lit(HTTP), "payload"))
    more = {"WARC-Refers-To": _page_urn(F.col("response")), "WARC-Profile": F.lit(REVISIT), "X-Payload-Length": F.col("bytes").cast("string")}
    responses.select(response).union(revisits.select(_record("revisit", fields | more, F.lit("")))).write.text(path)


def records_in(text: bytes, stop: int, read: Callable[[int, int], bytes]) -> Iterator[tuple[int, int, int]]:
    """Start, body and end of every place before stop that looks like a record.

    text is the start of a file's rest, of which read(size, at) returns more.
    Places inside one run of header lines share its end and its lengths, so
    each line is read once, however many places look like a record.
    """
    lines_end, lengths = 0, []
    for match in re.finditer(re.escape(MAGIC), text[: stop + len(MAGIC) - 1]):
        if len(text) < match.start() + 10:
            text += read(10, len(text))
        if not (version := VERSION.match(text, match.start())):
            continue
        lines = version.end()
        if lines >= lines_end:
            lines_end = FIELDS.match(text, lines).end()
            while UNENDED.match(text, lines_end) and (more := read(len(text), len(text))):
                text += more
                lines_end = FIELDS.match(text, lines_end).end()
            lengths = [(m.start(), int(m[1])) for m in LENGTH.finditer(text, lines, lines_end)]
        at = bisect_left(lengths, (lines, 0))
        if text[lines_end : lines_end + 2] == b"\r\n" and at < len(lengths):
            yield match.start(), lines_end + 2, lines_end + 2 + lengths[at][1] + 4


def candidates(files: DataFrame) -> DataFrame:
    """path, start, body and next of every place that looks like a record; files has path and length.

    The end of each file is a row of its own, which follows the last record.
    """
    schema = T.StructType.fromDDL("path string, start bigint, body bigint, next bigint")
    ranges = files.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE).cast("long"))).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, start in zip(*(c.to_pylist() for c in batch.columns)):
                with open_input(path) as file:
                    rest = lambda size, at: file.read_at(max(0, min(size, length - start - at)), start + at)
                    found = [(path, *(start + x for x in place)) for place in records_in(rest(RANGE + len(MAGIC) - 1, 0), RANGE, rest)]
                if start + RANGE >= length:
                    found.append((path, length, length, length))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * 4, arrow_schema(schema))], schema=arrow_schema(schema))

    return ranges.repartition(F.col("path"), F.col("start")).mapInArrow(run, schema)


def reachable(starts: np.ndarray, nexts: np.ndarray) -> np.ndarray:
    """Which of the sorted starts a chain of records from offset 0 reaches."""
    n = len(starts)
    at = np.minimum(np.searchsorted(starts, nexts), n - 1)
    jump = np.append(np.where(starts[at] == nexts, at, n), n)  # n: the end, or no record
    marked = np.append(starts == 0, False)
    for _ in range(n.bit_length()):
        marked[jump[np.flatnonzero(marked)]] = True
        jump = jump[jump]
    return marked[:n]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder: fields (a map of the header, names in lower case) and payload.

    The payload of a response comes without its HTTP header. The records of a
    file must follow each other from its start to its end; if they don't, the
    file is damaged and an error names it. Of each file, 32 bytes for each
    candidate meet in one task.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    links = saved(candidates(files), "warc_candidates")

    def chain(table: pa.Table) -> pa.Table:
        table = table.sort_by("start")
        found = reachable(np.asarray(table["start"]), np.asarray(table["next"]))
        if not found[-1]:
            last = int(np.asarray(table["start"])[found].max(initial=0))
            raise ValueError(f"{table['path'][0]} is damaged: no record follows the one at byte {last}")
        return table.filter(pa.array(found)).slice(0, int(found.sum()) - 1)

    records = links.groupBy("path").applyInArrow(chain, links.schema)
    schema = T.StructType.fromDDL("fields map<string,string>, payload binary")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, rows, size = None, None, [], 0
        for batch in batches:
            for path, start, body, end in zip(*(c.to_pylist() for c in batch.columns)):
                if path != name:
                    name, file = path, open_input(path)
                head, _, payload = (x := file.read_at(end - 4 - start, start))[: body - start - 4], None, x[body - start :]
                fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
                fields = {k.lower(): v for k, v in fields.items()}
                if fields.get("content-type", "").startswith("application/http"):
                    payload = payload.partition(b"\r\n\r\n")[2]
                rows.append((list(fields.items()), payload))
                size += len(payload)
                if size > RANGE or len(rows) == 10_000:
                    yield _rows(rows, schema)
                    rows, size = [], 0
        yield _rows(rows, schema)

    block = F.floor(F.col("start") / RANGE)
    tasks = int((files.agg(F.sum("length")).first()[0] or 0) // RANGE) + 1
    return records.repartition(tasks, "path", block).sortWithinPartitions("path", "start").mapInArrow(fetch, schema)


def _rows(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    out = arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(out)], schema=out)


def page_records(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of records that write_pages wrote."""
    urn = r"<urn:page:(-?[0-9]+)>"
    field = F.col("fields").getItem
    revisit = field("warc-type") == "revisit"
    return records.select(
        F.expr("try_cast(regexp_extract(fields['warc-record-id'], '<urn:page:(-?[0-9]+)>', 1) as bigint)").alias("page_id"),
        F.when(revisit, field("x-payload-length").cast("long")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index(field("warc-payload-digest"), ":", -1)).otherwise(payload_digest(F.col("payload"))).alias("payload_digest"),
        field("warc-type").alias("record_type"),
        F.when(revisit, F.regexp_extract(field("warc-refers-to"), urn, 1).cast("long")).alias("refers_to"),
    )
