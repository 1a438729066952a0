"""Token-id files whose blocks are stored by bit or byte planes.

A file holds the ids of many documents in order. Every block of 65,536 ids is
transposed, so that the first bits (or bytes) of all its ids lie together, then
the second, and so on; each plane is compressed by itself. Planes of high bits
are nearly constant and take almost no room. The last part of a file, before
its own length and the closing mark, is an index of blocks and documents.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.batches import arrow_schema, parts, text_bytes
from tablewise.llm.storage import open_input, open_output
from tablewise.session import saved

MARK = b"TWPLANE1"
BLOCK = 65_536
# Signs that end words; none of them is part of a special token or of an ending such as 's.
SIGNS = ".,;:!?#*$%&"


def to_planes(ids: np.ndarray, by: str) -> list[bytes]:
    """Planes of unsigned 32-bit ids, the lowest first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if by == "byte":
        return [p.tobytes() for p in rows.T]
    return [np.packbits(p).tobytes() for p in np.unpackbits(rows, axis=1, bitorder="little").T]


def from_planes(planes: list[bytes], n: int, by: str) -> np.ndarray:
    """The n ids of which to_planes made these planes."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if by == "bit":
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


class PlaneWriter:
    """Writes documents' ids to one file, in the order given."""

    def __init__(self, path: str, by: str = "byte"):
        self.file, self.by, self.at, self.n = open_output(path), by, 0, 0
        self.docs, self.blocks, self.waiting, self.held = [], [], [], 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK:
            self._flush(self.held - self.held % BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        for start in range(0, n, BLOCK):
            block = ids[start : min(n, start + BLOCK)]
            planes = [self.packer.compress(p) for p in to_planes(block, self.by)]
            self.blocks.append((self.at, len(block), [len(p) for p in planes]))
            self.at += self.file.write(b"".join(planes))
        self.n += n
        self.waiting, self.held = [ids[n:]], len(ids) - n

    def close(self) -> None:
        if self.held:
            self._flush(self.held)
        doc_ids, sizes = np.array(self.docs, np.int64).reshape(-1, 2).T
        index = {"planes": self.by, "blocks": self.blocks, "documents": len(self.docs)}
        packed = self.packer.compress(json.dumps(index).encode() + b"\n" + doc_ids.tobytes() + sizes.tobytes())
        self.file.write(packed + struct.pack("<Q", len(packed)) + MARK)
        self.file.close()


def read_planes(path: str) -> Iterator[tuple[int, int, np.ndarray]]:
    """doc_id, start in the file and ids of each document, block by block."""
    with open_input(path) as file:
        end = file.size()
        size, mark = struct.unpack("<Q8s", file.read_at(16, end - 16))
        if mark != MARK:
            raise ValueError(f"{path} is no complete file of token planes")
        unpacker = zstandard.ZstdDecompressor()
        head, _, rest = unpacker.decompress(file.read_at(size, end - 16 - size)).partition(b"\n")
        index = json.loads(head)
        doc_ids, sizes = np.frombuffer(rest, np.int64).reshape(2, -1)
        blocks, held, start = iter(index["blocks"]), np.zeros(0, "<u4"), 0
        for doc_id, n in zip(doc_ids.tolist(), sizes.tolist()):
            more, have = [held], len(held)
            while have < n:
                at, count, lengths = next(blocks)
                packed, edges = file.read_at(sum(lengths), at), np.cumsum([0, *lengths]).tolist()
                more.append(from_planes([unpacker.decompress(packed[a:b]) for a, b in zip(edges, edges[1:])], count, index["planes"]))
                have += count
            held = np.concatenate(more) if len(more) > 1 else held
            yield doc_id, start, held[:n]
            held, start = held[n:], start + n


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordIds(dict):
    """Ids of each word seen, for tokenizers that split at white space and ignore case.

    A word is encoded once. Full stops and other SIGNS after a letter or digit
    are tokens of their own to such a tokenizer, and capitals are small letters, so
    words that differ only in these share an encoding. Plain a-z is what its
    model gets to see anyway, so such words go there at once.
    """

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > 900_000:
            self.clear()
        text = word.decode()
        core = text.rstrip(SIGNS)
        if core != text and core.lower()[-1:].isalnum():  # a small letter can end in a mark, which joins the full stop
            ids = self[core.encode()] + self[text[len(core) :].encode()]
        elif text.isalpha() and text.lower() != text and "Σ" not in text:  # its small letter depends on its place
            ids = self[text.lower().encode()]
        else:
            plain = text.isascii() and text.isalpha()
            found = [token.id for token in self.model.tokenize(text)] if plain else self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The words that this Python process has encoded so far."""
    return WordIds(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, by: str = "byte") -> DataFrame:
    """Encode docs (doc_id, text) into plane files, in the order of doc_id; returns the table of files.

    The tokenizer file must describe one that splits at white space and ignores
    the case of letters. Each document ends with end_id. Null texts are empty;
    rows without an id have no place in the order and are left out. Rows that
    share an id follow each other. A task that runs twice writes two files, and
    the table names one of them.
    """
    schema = T.StructType.fromDDL("file string, first_id bigint, n_ids bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, writer, known = f"{folder}/{uuid.uuid4().hex}.planes", None, word_ids(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in parts(batches):
            writer = writer or PlaneWriter(path, by)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                writer.add(doc_id, np.frombuffer(b"".join([*map(known.__getitem__, text_bytes(text).split()), end]), "<u4"))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (path, writer.docs[0][0], writer.n)], schema=arrow_schema(schema))

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return saved(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, schema), "token_files")


def read_tokens(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and token_ids of each document in a table of files.

    start counts the ids of all documents before it; token_ids holds little-
    endian unsigned 32-bit integers.
    """
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    schema = T.StructType.fromDDL("doc_id bigint, start bigint, n_tokens bigint, token_ids binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema(schema)
        for batch in batches:
            for path, before in zip(*(batch.column(c).to_pylist() for c in ("file", "before"))):
                rows, size = [], 0
                for doc_id, start, ids in read_planes(path):
                    rows.append((doc_id, before + start, len(ids), ids.tobytes()))
                    size += len(ids)
                    if size > 1_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return placed.repartition(max(1, files.count())).mapInArrow(run, schema)
