"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablewise.llm.batches import arrow_schema, parts

# The pattern that splits a text before the merges of the 50k vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space, which is what \s means in the pattern above.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
LONG_SPACE = re.compile(f"[{SPACE}]{{4096,}}")


def pieces(text: str, size: int = 32_768) -> Iterator[tuple[str, bool]]:
    """Cut a text where no match of the pattern can cross, into parts of about size.

    No match holds white space after another character, so a cut before white
    space is safe. A long run of white space is one match up to its last
    character, or whole at the end of the text; it is returned by itself with
    True, as the library's matcher overflows on it.
    """
    start = 0
    for run in LONG_SPACE.finditer(text) if len(text) > size else ():
        yield from _short(text[start : run.start()], size)
        start = run.end() - (run.end() < len(text))
        yield text[run.start() : start], True
    yield from _short(text[start:], size)


def _short(text: str, size: int) -> Iterator[tuple[str, bool]]:
    start = 0
    while len(text) - start > size and (cut := BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()], False
        start = cut.start()
    yield text[start:], False


@lru_cache(maxsize=4)
def encoding(ranks_path: str, pattern: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(ranks_path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(bpe, text: str) -> np.ndarray:
    ids: list[int] = []
    for piece, alone in pieces(text):
        ids += bpe._encode_single_piece(piece) if alone else bpe.encode_ordinary(piece)
    return np.array(ids, dtype="<u4")


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace the text of each row by its tokens: n_tokens and token_ids, the
    ids as little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. A null or empty text has no tokens.
    Other columns are kept; n_tokens and token_ids replace columns so named.
    """
    kept = docs.drop("n_tokens", "token_ids")
    others = [f for f in kept.schema if f.name != text_col]
    schema = T.StructType([*others, T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, out = encoding(ranks_path, pattern), arrow_schema(schema)
        for batch in parts(batches):
            ids = [encode_text(bpe, text or "") for text in batch.column(text_col).to_pylist()]
            columns = [batch.column(f.name) for f in others]
            columns += [pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out)], schema=out)

    return kept.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add decoded, the exact bytes that each row's token_ids stand for.

    Bytes, since a cut run of tokens need not end at a character. Null ids
    decode to nothing. A column named decoded is replaced.
    """
    kept = tokens.drop("decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, out = encoding(ranks_path, pattern), arrow_schema(schema)
        for batch in parts(batches):
            texts = [bpe.decode_bytes(np.frombuffer(ids or b"", dtype="<u4").tolist()) for ids in batch.column("token_ids").to_pylist()]
            columns = [*batch.columns, pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, out)], schema=out)

    return kept.mapInArrow(run, schema)
