"""Near duplicates by SimHash fingerprints, compared exactly in tiles.

Fingerprints are grouped by the number of bits set in each of their four
16-bit words, and large groups are cut into tiles. Two fingerprints that differ
in few bits also differ little in these counts, so only tiles whose counts lie
within the radius are compared, by exclusive-or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.batches import arrow_schema, lists, parts, text_bytes
from tablewise.llm.components import components, local_stars
from tablewise.session import saved

SEED = 42
TILE = 16_384


def fingerprint(text: bytes, shingle: int) -> int:
    """Bits set in over half of the hashes of all runs of shingle words; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[min(shingle, len(words)) - 1 :]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], last)], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """id and bits (the fingerprint as a signed integer) of each row of docs (doc_id, text)."""
    schema = T.StructType.fromDDL("id bigint, bits bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            bits = [fingerprint(text_bytes(text), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits, pa.int64())], schema=arrow_schema(schema))

    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(run, schema)


def _cell(counts: list) -> F.Column:
    """Four bit counts of 0 to 16 as one number."""
    cell = F.lit(0)
    for count in counts:
        cell = cell * 32 + count
    return cell.cast("int")


def tile_pairs(nodes: DataFrame, radius: int) -> DataFrame:
    """Pairs of tiles to compare: here and there, arrays of (bits, id); nodes has distinct bits."""
    counts = [F.bit_count(F.shiftrightunsigned("bits", 16 * k).bitwiseAND(F.lit(65_535))) for k in range(4)]
    nodes = nodes.withColumn("cell", _cell(counts))
    # One row for each of at most 17 ** 4 = 83,521 combinations of counts.
    cells = saved(nodes.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("n_tiles")), "simhash_cells")
    dealt = nodes.join(F.broadcast(cells), "cell").withColumn("tile", F.pmod(F.xxhash64("bits"), F.col("n_tiles")).cast("int"))
    tiles = saved(dealt.groupBy("cell", "tile").agg(F.collect_list(F.struct("bits", "id")).alias("nodes")), "simhash_tiles")

    # Each pair of cells once: steps to the cells after this one, and to itself.
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0,) * 4]
    near = F.explode(F.array(*[F.col("cell") + sum(x * 32 ** (3 - k) for k, x in enumerate(s)) for s in steps]))
    goals = tiles.select(F.col("cell").alias("from_cell"), F.col("tile").alias("from_tile"), F.col("nodes").alias("here"), near.alias("cell")).join(F.broadcast(cells), "cell")
    goals = goals.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))).where("cell <> from_cell or tile >= from_tile")
    return goals.join(tiles.withColumnRenamed("nodes", "there"), ["cell", "tile"]).select("here", "there")


def close_links(pairs: DataFrame, radius: int) -> DataFrame:
    """a and b: links that join all ids whose fingerprints differ in radius bits or fewer.

    Each batch sends one link for each id that isn't the smallest of its
    component there, not one for each close pair.
    """
    schema = T.StructType.fromDDL("a bigint, b bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 16_000_000):
            (here_at, here), (there_at, there) = lists(batch.column("here")), lists(batch.column("there"))
            (x, x_ids), (y, y_ids) = (map(np.asarray, side.flatten()) for side in (here, there))
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for a, b, c, d in zip(here_at, here_at[1:], there_at, there_at[1:]):
                rows = max(1, 262_144 // max(1, d - c))
                for start in range(a, b, rows):
                    i, j = np.nonzero(np.bitwise_count((x[start : min(b, start + rows), None] ^ y[None, c:d]).view(np.uint64)) <= radius)
                    left.append(x_ids[start + i])
                    right.append(y_ids[c + j])
            nodes, least = local_stars(np.concatenate(left), np.concatenate(right))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(least, pa.int64())], schema=arrow_schema(schema))

    return pairs.mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """id, fingerprint (16 hexadecimal digits) and component of each row of docs (doc_id, text).

    component is the smallest id reachable over fingerprints that differ in
    radius bits or fewer. Texts without words have fingerprint zero, which
    links like any other. Rows without an id have a fingerprint and the
    component of equal ones, if any. Repeated rows stay.
    """
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    # Documents with equal fingerprints count as one, by their smallest id.
    nodes = saved(rows.where("id is not null").groupBy("bits").agg(F.min("id").alias("id")), "fingerprint_nodes")
    links = components(close_links(tile_pairs(nodes, radius), radius))
    joined = nodes.join(links, nodes["id"] == links["node"], "left")
    classes = saved(joined.select("bits", F.coalesce("component", "id").alias("component")), "fingerprint_classes")
    found = rows.join(classes, "bits", "left")
    return found.select("id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """docs with one document of each component, that with the smallest doc_id.

    Rows without an id stay, as do rows that repeat a kept id.
    """
    extra = saved(near_duplicates(docs, shingle, radius).where("id <> component").select(F.col("id").alias("doc_id")).distinct(), "near_duplicates")
    return docs.join(extra, "doc_id", "left_anti")
