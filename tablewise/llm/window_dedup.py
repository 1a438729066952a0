"""Removal of word runs that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash. Spark groups
the hashes and finds those that also start in a document with a smaller id;
windows found there merge into maximal intervals, which are cut out. Two
different windows share a 64-bit hash with a chance of 2 ** -64.

Windows are dealt to groups by the least hash of the shorter runs of words in
them: equal windows meet, and neighbouring windows mostly travel together, so
that a document is named once for many of its windows. A frequent phrase can
give one group more windows than a task can hold; such groups are divided by
the windows' own hashes, so that equal windows still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.batches import arrow_schema, lists, parts, text_bytes
from tablewise.llm.rolling import mix, sliding_least, window_hashes
from tablewise.session import saved

# Bytes of text whose window hashes meet in one task.
GROUP_BYTES = 8_000_000
# Windows in a group beyond which it is divided.
GROUP_WINDOWS = 3_000_000
# Words of the runs that deal out windows.
DEAL = 8
IS_WORD = np.ones(256, bool)
IS_WORD[[32, *range(9, 14)]] = False


class WordHashes(dict):
    """Hash of each word seen, worked out once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _by_owner(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes in the order of their owners; the owners, and how many each has."""
    order = np.argsort(owners, kind="stable")
    ids, counts = np.unique(owners, return_counts=True)
    return hashes[order], ids, counts


def _first_owners(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A place of each distinct hash, its smallest owner, and the places whose owner is larger."""
    order = np.argsort(hashes)
    ordered, owners = hashes[order], owners[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    first = np.minimum.reduceat(owners, starts)
    return order[starts], first, order[owners > np.repeat(first, np.diff(starts, append=len(hashes)))]


def _deals(documents: list[np.ndarray], length: int, groups: int) -> np.ndarray:
    """Group of each window of documents, given as hashes of their words."""
    run = min(DEAL, length)
    deals = [sliding_least(window_hashes(x, run), length - run + 1) for x in documents if len(x) >= length]
    return (np.concatenate([np.zeros(0, np.uint64), *deals]) % np.uint64(groups)).astype(np.int64)


def _large_groups(docs: DataFrame, length: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups with more than GROUP_WINDOWS windows, and into how many parts each goes."""
    schema = T.StructType.fromDDL("group int, n bigint")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for batch in parts(batches, 2_500_000):
            found, sizes = np.unique(_deals([cache.of(text_bytes(text).split()) for text in batch.column("text")], length, groups), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(sizes)], schema=arrow_schema(schema))

    sizes = docs.select("text").mapInArrow(count, schema).groupBy("group").agg(F.sum("n").alias("n"))
    large = sizes.where(F.col("n") > GROUP_WINDOWS).orderBy("group").collect()
    return np.array([r["group"] for r in large], np.int64), np.array([-(-r["n"] // GROUP_WINDOWS) for r in large], np.uint64)


def _parts_of(hashes: np.ndarray, to: np.ndarray, large: np.ndarray, divisions: np.ndarray) -> np.ndarray:
    """The part of its group that each hash goes to; 0 in groups that aren't divided."""
    found = np.zeros(len(to), np.int64)
    if len(large):
        at = np.minimum(np.searchsorted(large, to), len(large) - 1)
        here = np.flatnonzero(large[at] == to)
        found[here] = mix(hashes[here]) % divisions[at[here]]
    return found


def dealt_windows(docs: DataFrame, length: int) -> DataFrame:
    """Hashes of windows with the ids of their documents, in groups where equal windows meet.

    Within a batch only the first document of a hash can be the first of all;
    later ones are known to repeat. So each batch sends a hash once, however
    many documents share it, and what it knows goes by another, even way, in
    groups below 0.
    """
    docs = docs.where("id is not null")
    text_size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(text_size // GROUP_BYTES) + 1
    large, divisions = _large_groups(docs, length, groups)
    schema = T.StructType.fromDDL("group int, part int, hashes array<bigint>, ids array<bigint>, counts array<int>")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, out = WordHashes(), arrow_schema(schema)
        for batch in parts(batches, 2_500_000):
            ids = np.asarray(batch.column("id"))
            words = [cache.of(text_bytes(text).split()) for text in batch.column("text")]
            found = [window_hashes(x, length) for x in words]
            hashes, owners = np.concatenate(found), np.repeat(ids, [len(x) for x in found])
            if not len(hashes):
                continue
            deals = _deals(words, length, groups)
            distinct, first, later = _first_owners(hashes, owners)
            rows = []
            if len(later):
                # By a document, which no other batch has: many batches repeat the same windows.
                even = mix(owners[later[:1]].astype(np.uint64))[0]
                rows.append((-1 - int(even % np.uint64(groups)), 0, *_by_owner(hashes[later], owners[later])))
            hashes, owners, to = hashes[distinct], first, deals[distinct]
            part = _parts_of(hashes, to, large, divisions)
            order = np.lexsort((part, to)) if part.any() else np.argsort(to, kind="stable")
            to, part = to[order], part[order]
            starts = np.flatnonzero(np.concatenate(([True], (to[1:] != to[:-1]) | (part[1:] != part[:-1]))))
            for start, end in zip(starts, np.append(starts[1:], len(to))):
                here = order[start:end]
                rows.append((int(to[start]), int(part[start]), *_by_owner(hashes[here], owners[here])))
            columns = [pa.array([r[k].view(np.int64) if k == 2 else r[k] for r in rows], out.types[k]) for k in range(5)]
            yield pa.RecordBatch.from_arrays(columns, schema=out)

    return docs.mapInArrow(send, schema)


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """id and hashes of the windows that also start in a document with a smaller id."""
    found = T.StructType.fromDDL("id bigint, hashes array<bigint>")

    def judge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        _, hashes = lists(pa.concat_arrays(table["hashes"].chunks))
        _, ids = lists(pa.concat_arrays(table["ids"].chunks))
        _, counts = lists(pa.concat_arrays(table["counts"].chunks))
        hashes, owners = np.asarray(hashes).view(np.uint64), np.repeat(np.asarray(ids), np.asarray(counts))
        if table["group"][0].as_py() >= 0:
            _, _, later = _first_owners(hashes, owners)
            hashes, owners = hashes[later], owners[later]
        hashes, ids, counts = _by_owner(hashes, owners)
        offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
        return pa.Table.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64))).cast(arrow_schema(found).types[1])], schema=arrow_schema(found))

    return dealt_windows(docs, length).groupBy("group", "part").applyInArrow(judge, found)


def covered(starts: np.ndarray, length: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal intervals that windows at distinct starts cover."""
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[starts + length] -= 1
    inside = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def cut(text: bytes, words: list[bytes], starts: np.ndarray, ends: np.ndarray, keep_layout: bool) -> bytes:
    """The text without the words in the intervals."""
    if not keep_layout:
        edges = [0, *np.stack((starts, ends), 1).ravel().tolist(), len(words)]
        return b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b])
    is_word = np.concatenate(([False], IS_WORD[np.frombuffer(text, np.uint8)]))
    at = np.append(np.flatnonzero(is_word[1:] & ~is_word[:-1]), len(text))
    edges = [0, *np.stack((at[starts], at[ends]), 1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def without_repeated_windows(docs: DataFrame, length: int = 50, keep_layout: bool = True) -> DataFrame:
    """docs (doc_id, text, ...) without the words that earlier documents hold.

    A word goes if a window of length consecutive words covers it whose word
    sequence also starts in a document with a smaller doc_id, judged on the
    texts as given. Adds n_words and n_removed, replacing columns so named.
    Kept words keep the white space between them, or are joined by single
    spaces if keep_layout is false. Null texts count as empty; rows without an
    id, and rows that share one, don't count as earlier than each other.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    repeats = saved(repeated_windows(narrow, length), "repeated_windows").groupBy("id").agg(F.flatten(F.collect_list("hashes")).alias("hashes"))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), F.col("doc_id").cast("long").alias("id"), F.col("text"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL("text string, n_words bigint, n_removed bigint")])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, out = WordHashes(), arrow_schema(schema)
        for batch in parts(batches):
            texts, n_words, n_removed = [], [], []
            for value, hashes in zip(batch.column("text"), batch.column("hashes")):
                text, gone = text_bytes(value), 0
                words = text.split()
                if hashes.is_valid:
                    found = np.isin(window_hashes(cache.of(words), length), np.asarray(hashes.values).view(np.uint64))
                    starts, ends = covered(np.flatnonzero(found), length, len(words))
                    text, gone = cut(text, words, starts, ends, keep_layout), int((ends - starts).sum())
                elif not keep_layout:
                    text = b" ".join(words)
                texts.append(text)
                n_words.append(len(words))
                n_removed.append(gone)
            columns = [batch.column("row"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out)], schema=out)

    done = rows.join(repeats, "id", "left").select("row", "text", "hashes").mapInArrow(apply, schema)
    others = [F.col("row")[c].alias(c) if c != "text" else F.col("text") for c in docs.columns if c not in ("n_words", "n_removed")]
    return done.select(*others, "n_words", "n_removed")
