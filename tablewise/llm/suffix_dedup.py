"""Removal of byte strings that occur more than once, found with suffix arrays.

A suffix array of a whole corpus fits no task, so equal strings must meet in
one. Every string of the wanted length is dealt by the least hash among its
shorter substrings: equal strings have equal hashes, and neighbouring strings
mostly share theirs, so they travel together as one segment. Segments whose
hash comes up at one place only can't repeat and stay home; equal segments
travel once, with their number. Each task then sorts the suffixes of its
segments in two stages and compares neighbours.

A passage with very many different surroundings gives one hash more segments
than a task can sort. Their strings are counted by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.batches import arrow_schema, parts, text_bytes
from tablewise.llm.rolling import mix, prefix_sums, sliding_least, span_hashes, window_hashes
from tablewise.llm.window_dedup import covered
from tablewise.session import saved

# Bytes of the substrings that deal out longer strings.
ANCHOR = 64
# Bytes of a document that are hashed at a time, and of segments that are sorted
# in one task; one dealing hash with more is left to counting.
CHUNK = 1_000_000
GROUP_BYTES = 1_500_000
BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


def segments(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of strings, dealing hash, own hash of each segment of a text, and whether it may repeat within itself.

    A segment with s strings spans s + length - 1 bytes. Equal strings in one
    segment hold its dealing hash at two places; between the nearest two, no
    other substring is the least of any string.
    """
    width = length - ANCHOR + 1
    for offset in range(0, len(text) - length + 1, CHUNK):
        values = BYTE_HASHES[np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - offset), offset)]
        anchors = window_hashes(values, ANCHOR)
        least = sliding_least(anchors, width)
        starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        counts = np.diff(starts, append=len(least))
        # The greatest of the leasts around a substring is its own hash if it is the least of any string.
        around = ~sliding_least(~np.pad(least, width - 1), width)
        dealing = anchors[anchors == around]
        twice = np.isin(least[starts], dealing[1:][dealing[1:] == dealing[:-1]])
        yield starts + offset, counts, least[starts], span_hashes(prefix_sums(values), starts, starts + counts + length - 1), twice


def sorted_directly(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """places in the order of the depth bytes that follow them; words has the eight bytes at each place."""
    places = places[np.argsort(words[places])]
    group = np.cumsum(np.concatenate(([True], words[places[1:]] != words[places[:-1]]))) if len(places) else places
    tied = np.arange(len(places))
    for ahead in range(8, depth + 8, 8):
        same = group[1:] == group[:-1]
        open_ = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(group) else np.zeros(0, bool)
        tied, group = tied[open_], group[open_]
        if ahead >= depth or not len(tied):
            return places
        here = places[tied]
        following = words[np.minimum(here + ahead, len(words) - 1)]
        order = np.lexsort((following, group))
        places[tied], following = here[order], following[order]
        group = np.cumsum(np.concatenate(([True], (group[1:] != group[:-1]) | (following[1:] != following[:-1]))))
    return places


def suffix_order(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """All places of text, which ends in a zero byte, in the order of their suffixes, as far as depth bytes tell.

    Only suffixes that are smaller than their successors, those one place on,
    are sorted directly. The others follow from them: passing over the order
    from its start, the suffix before each one passed goes to the next free
    place of its first byte's bucket.
    """
    n = len(text)
    last = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)  # of each run of one byte
    runs = np.diff(last, prepend=-1)
    smaller = np.repeat(np.append(text[last[:-1] + 1] > text[last[:-1]], False), runs)
    to_end = np.repeat(last, runs) - np.arange(n)
    long = np.flatnonzero(~smaller & (to_end > depth))

    total = np.bincount(text, minlength=256)
    direct = np.bincount(text[smaller], minlength=256)
    start = np.cumsum(total) - total
    free, middle = start.copy(), start + total - direct
    order = np.empty(n, np.int64)

    def put(places: np.ndarray, free: np.ndarray) -> None:
        """Append places, in their order, to the buckets of their first bytes."""
        bytes_ = text[places]
        by_byte = np.argsort(bytes_, kind="stable")
        bytes_ = bytes_[by_byte]
        counts = np.bincount(bytes_, minlength=256)
        order[free[bytes_] + np.arange(len(places)) - (np.cumsum(counts) - counts)[bytes_]] = places[by_byte]
        free += counts

    put(sorted_directly(words, np.flatnonzero(smaller), depth), middle.copy())
    put(np.array([n - 1]), free)
    for byte in np.flatnonzero(total):
        at, step = start[byte], 0
        while at < free[byte]:  # a bucket grows while it is passed, by one more byte of a run each time
            if step == depth:  # longer runs are equal as far as depth tells
                rest = long[text[long] == byte]
                order[free[byte] : free[byte] + len(rest)] = rest
                free[byte] += len(rest)
            before = order[at : free[byte]] - 1
            at = free[byte]
            before = before[before >= 0]
            before = before[~smaller[before]]
            put(before[text[before] != byte] if step >= depth else before, free)
            step += 1
        before = order[middle[byte] : start[byte] + total[byte]] - 1
        before = before[before >= 0]
        put(before[~smaller[before]], free)
    return order


def repeated_strings(pieces: list[bytes], length: int) -> np.ndarray:
    """Starts of the strings of the given length that the pieces, joined by a zero byte, hold twice or more."""
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    words = np.zeros(len(text), np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + len(text)]
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    whole = np.arange(len(text)) + length <= np.repeat(ends, [len(p) + 1 for p in pieces])
    order = suffix_order(text, words, length)
    order = order[whole[order]]
    # Neighbours have the longest common prefixes; these are compared up to length.
    equal = np.arange(len(order) - 1)
    for ahead in [*range(0, length - 7, 8), length - 8]:
        equal = equal[words[order[equal] + ahead] == words[order[equal + 1] + ahead]]
    return np.union1d(order[equal], order[equal + 1])


def _segment_rows(docs: DataFrame, length: int) -> DataFrame:
    schema = T.StructType.fromDDL("row bigint, start bigint, strings int, deal bigint, segment bigint, twice boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema(schema)
        for batch in parts(batches):
            found, rows = [], []
            for row, text in zip(np.asarray(batch.column("row")), batch.column("text")):
                for x in segments(text_bytes(text), length):
                    found.append(x)
                    rows.append(np.full(len(x[0]), row))
            if found:
                start, strings, deal, segment, twice = (np.concatenate(x) for x in zip(*found))
                columns = [np.concatenate(rows), start, strings, deal.view(np.int64), segment.view(np.int64), twice]
                yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, out)], schema=out)

    return docs.mapInArrow(run, schema)


def _with_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Texts that hold wanted segments, with the list of these."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "strings", "deal", "segment", "copies")).alias("wanted"))
    return docs.join(lists, "row").select("text", "wanted")


def _fetched(docs: DataFrame, wanted: DataFrame, length: int, groups: int) -> DataFrame:
    """The bytes of wanted segments, with the group in which they are sorted."""
    schema = T.StructType.fromDDL("group int, deal bigint, segment bigint, copies bigint, bytes binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema(schema)
        for batch in parts(batches):
            rows = []
            for text, segments_ in zip(batch.column("text"), batch.column("wanted")):
                text = text_bytes(text)
                rows += [(x["deal"] % groups, x["deal"], x["segment"], x["copies"], text[x["start"] : x["start"] + x["strings"] + length - 1]) for x in segments_.as_py()]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return _with_wanted(docs, wanted).mapInArrow(run, schema)


def _string_rows(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Place in its segment and own hash of each string of wanted segments."""
    schema = T.StructType.fromDDL("deal bigint, segment bigint, copies bigint, at int, string bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema(schema)

        def batch_of(segments_: list[dict], hashes: list[np.ndarray]) -> pa.RecordBatch:
            sizes = [len(x) for x in hashes]
            columns = [np.repeat([x[name] for x in segments_], sizes) for name in ("deal", "segment", "copies")]
            columns += [np.concatenate([np.arange(n) for n in sizes]), np.concatenate(hashes).view(np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, out)], schema=out)

        for batch in parts(batches):
            found, hashes, size = [], [], 0
            for text, segments_ in zip(batch.column("text"), batch.column("wanted")):
                text = np.frombuffer(text_bytes(text), np.uint8)
                for x in segments_.as_py():
                    found.append(x)
                    hashes.append(window_hashes(BYTE_HASHES[text[x["start"] : x["start"] + x["strings"] + length - 1]], length))
                    size += x["strings"]
                    if size >= CHUNK:
                        yield batch_of(found, hashes)
                        found, hashes, size = [], [], 0
            if found:
                yield batch_of(found, hashes)

    return _with_wanted(docs, wanted).mapInArrow(run, schema)


def _counted_spans(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """deal, segment, start_in and end_in of the spans that strings with a hash found twice or more cover."""
    strings = saved(_string_rows(docs, wanted, length), "strings")
    repeated = saved(strings.groupBy("deal", "string").agg(F.sum("copies").alias("n")).where("n > 1").select("deal", "string"), "repeated_strings")
    segment = Window.partitionBy("deal", "segment").orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(segment) > length, F.lit(True))
    found = strings.join(repeated, ["deal", "string"], "left_semi").withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(segment))
    spans = found.groupBy("deal", "segment", "span").agg(F.min("at").cast("long").alias("start_in"), (F.max("at").cast("long") + length).alias("end_in"))
    return spans.drop("span")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """row, start and end of spans that strings found twice or more cover; docs has row and text."""
    every = saved(_segment_rows(docs, length), "segments")
    counts = every.groupBy("deal").agg(F.count("*").alias("n"), F.bool_or("twice").alias("twice"))
    deals = saved(counts.where("n > 1 or twice").select("deal"), "deals")
    open_ = saved(every.join(deals, "deal", "left_semi"), "open_segments")
    first = F.min(F.struct("row", "start", "strings")).alias("first")
    wanted = saved(open_.groupBy("deal", "segment").agg(F.count("*").alias("copies"), first).select("deal", "segment", "copies", "first.*"), "distinct_segments")
    sizes = wanted.groupBy("deal").agg(F.sum(F.col("strings") + length).alias("size"))
    large = saved(sizes.where(F.col("size") > GROUP_BYTES).select("deal"), "large_deals")
    counted = None if large.isEmpty() else saved(_counted_spans(docs, wanted.join(large, "deal", "left_semi"), length), "counted_spans")
    wanted = wanted.join(large, "deal", "left_anti") if counted else wanted
    size = wanted.agg(F.sum(F.col("strings") + length)).first()[0] or 0
    schema = T.StructType.fromDDL("deal bigint, segment bigint, start_in bigint, end_in bigint")

    def sort(table: pa.Table) -> pa.Table:
        pieces, copies = table["bytes"].to_pylist(), np.asarray(table["copies"])
        sizes = np.array([len(p) + 1 for p in pieces])
        starts = np.cumsum(sizes) - sizes
        found = np.zeros(sizes.sum() + 1, bool)
        found[repeated_strings(pieces, length)] = True
        for k in np.flatnonzero(copies > 1):  # equal segments came as one
            found[starts[k] : starts[k] + sizes[k] - length] = True
        begin, end = covered(np.flatnonzero(found), length, len(found))
        of = np.searchsorted(starts, begin, "right") - 1
        return pa.Table.from_arrays([table["deal"].take(pa.array(of)), table["segment"].take(pa.array(of)), pa.array(begin - starts[of]), pa.array(end - starts[of])], schema=arrow_schema(schema))

    spans = saved(_fetched(docs, wanted, length, int(size // GROUP_BYTES) + 1).groupBy("group").applyInArrow(sort, schema), "segment_spans")
    spans = spans.union(counted.select(spans.columns)) if counted else spans
    return open_.join(spans, ["deal", "segment"]).select("row", (F.col("start") + F.col("start_in")).alias("start"), (F.col("start") + F.col("end_in")).alias("end"))


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """docs (doc_id, text, ...) with kept, the bytes left of each text, in place of text.

    A byte goes if a string of length bytes (more than 64) covers it that also
    starts anywhere else, in the same or another row, judged on the texts as
    given. Adds n_bytes, n_removed and n_spans (maximal runs removed),
    replacing columns so named. kept is binary, as a cut can split a
    character. Null texts count as empty; rows that repeat count like others.
    """
    added = "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    names = [x.split()[0] for x in added.split(", ")]
    keys = docs.select(F.struct(*[c for c in docs.columns if c not in ("text", *names)]).alias("others"), F.xxhash64("doc_id", "text").alias("row"), "text")
    marks = repeated_spans(keys.select("row", "text"), length)
    marks = saved(marks.distinct().groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("marks")), "repeated_spans")
    schema = T.StructType([keys.schema["others"], *T.StructType.fromDDL(added)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema(schema)
        for batch in parts(batches):
            rows = []
            for value, marks in zip(batch.column("text"), batch.column("marks")):
                text, kept, at, spans = text_bytes(value), [], 0, 0
                for start, end in zip(*(x.to_pylist() for x in marks.values.flatten())) if marks.is_valid else ():
                    spans += start > at or not (spans or at)
                    kept.append(text[at:start])
                    at = max(at, end)
                kept = b"".join([*kept, text[at:]])
                rows.append((kept, len(text), len(text) - len(kept), spans))
            columns = [batch.column("others"), *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(out)[1:]))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out)], schema=out)

    return keys.join(marks, "row", "left").select("others", "text", "marks").mapInArrow(cut, schema).select("others.*", *names)
