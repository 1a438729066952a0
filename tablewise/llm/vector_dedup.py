"""Near-duplicate vectors by random-hyperplane hashing and exact cosines.

In each of several tables a vector's key tells on which side of some random
planes it lies. Vectors with small angles between them share a key in at least
one table almost surely; all vectors that share one are compared exactly. There
are as many planes as keep a bucket at a steady size, and as many tables as a
pair at the wanted cosine needs, so nothing but chance loses a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.batches import arrow_schema, parts
from tablewise.llm.components import components
from tablewise.session import saved

# Vectors of an average bucket, and those of a bucket that are compared in one task; larger buckets are cut.
BUCKET = 1_024
TILE = 4_096


def tables_for(n: int, least: float, missed: float) -> tuple[int, int]:
    """Planes of a key and number of tables, so that a pair at the least cosine is missed with that probability."""
    planes = max(0, round(math.log2(max(1, n) / BUCKET)))
    together = (1 - math.acos(least) / math.pi) ** planes
    return planes, 1 if together == 1 else math.ceil(math.log(missed) / math.log1p(-together))


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of a list column as doubles of length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square is too large or small
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def join_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels (the least index of each group) after joining the groups of each i and j."""
    while (apart := label[i] != label[j]).any():
        i, j = i[apart], j[apart]
        one, other = label[i], label[j]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label[label] != label).any():
            label = label[label]
    return label


def compare(vectors: np.ndarray, keys: np.ndarray, copies: np.ndarray, here: np.ndarray, there: np.ndarray, table: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of vectors linked with each vector, copies included, and the least index of its group.

    Compares each vector of here with each of there (indices); both may be the
    same. Pairs that share a key of an earlier table have been counted there.
    """
    linked, label, same = np.zeros(len(vectors)), np.arange(len(vectors)), here is there
    for start in range(0, len(here), 256):
        rows = here[start : start + 256]
        close = vectors[rows] @ vectors[there].T >= least
        if same:
            close[np.arange(len(rows)), start + np.arange(len(rows))] = False
        if close.any():
            for earlier in range(table):
                close &= keys[rows, earlier, None] != keys[there, earlier]
            linked[rows] += close @ copies[there]
            if not same:
                linked[there] += copies[rows] @ close
            i, j = np.nonzero(close)
            label = join_labels(label, rows[i], there[j])
    return linked, label


def close_links(nodes: DataFrame, least: float, missed: float, seed: int) -> DataFrame:
    """a, b and n for each vector a linked in some bucket: the least vector of its group there, and the number of vectors linked."""
    planes, tables = tables_for(nodes.count(), least, missed)
    schema = T.StructType([*nodes.schema.fields, T.StructField("keys", T.ArrayType(T.IntegerType()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, normals = arrow_schema(schema), None
        for batch in parts(batches):
            vectors = unit_rows(batch.column("vector"))
            if normals is None:
                normals = np.random.default_rng(seed).normal(size=(vectors.shape[1], tables * planes))
            sides = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
            keys = (sides * (1 << np.arange(planes))).sum(axis=2).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * tables, pa.int32()), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column.cast(out.field("keys").type)], schema=out)

    signed = saved(nodes.mapInArrow(sign, schema), "signed_vectors")
    filed = signed.select("id", "copies", "vector", "keys", F.posexplode("keys").alias("table", "key"))
    large = saved(filed.groupBy("table", "key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 1"), "large_buckets")
    filed = filed.join(large, ["table", "key"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(F.least("tile", other).alias("i"), F.greatest("tile", other).alias("j")))
    dealt = filed.withColumn("tile", tile).withColumn("pair", F.explode(pairs)).select("*", "pair.i", "pair.j").drop("pair", "tiles")
    found = T.StructType.fromDDL("a bigint, b bigint, n bigint")

    def links(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, copies, tiles = (np.asarray(group[c]) for c in ("id", "copies", "tile"))
        keys = np.asarray(group["keys"].combine_chunks().flatten()).reshape(len(ids), -1)
        i, j = group["i"][0].as_py(), group["j"][0].as_py()
        here = np.flatnonzero(tiles == i)
        there = here if i == j else np.flatnonzero(tiles == j)
        linked, label = compare(unit_rows(group["vector"]), keys, copies.astype(float), here, there, group["table"][0].as_py(), least)
        some = np.flatnonzero(linked)
        return pa.Table.from_arrays([pa.array(ids[some]), pa.array(ids[label[some]]), pa.array(linked[some].astype(np.int64))], schema=arrow_schema(found))

    return dealt.groupBy("table", "key", "i", "j").applyInArrow(links, found)


def near_duplicates(table: DataFrame, least: float = 0.95, missed: float = 0.001, seed: int = 1) -> DataFrame:
    """vec_id, n_links and component_id of each row of table (vec_id, embedding).

    n_links counts the other vectors whose cosine with the row's is at least
    the given one, and component_id is the smallest vec_id reachable by such
    links. A pair at exactly that cosine is missed with the given probability,
    closer ones far less often. Equal vectors are compared once and count as
    many times as they occur. Vectors that are null or zero, hold null or
    non-finite numbers or aren't of the commonest length link with nothing, nor
    do rows without an id. Rows that share an id are one record: the links of
    their vectors add up.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    able = table.where(F.col("vec_id").isNotNull() & finite).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"))
    usual = able.agg(F.mode(F.size("vector"), True)).first()[0]
    able = able.where(F.size("vector") == F.lit(usual))
    nodes = saved(able.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct_vectors")
    links = saved(close_links(nodes, least, missed, seed), "vector_links")
    linked = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("linked"))
    groups = components(links.where("a <> b").select("a", "b")).withColumnRenamed("node", "id")
    classes = nodes.join(linked, "id", "left").join(groups, "id", "left")
    classes = saved(classes.select("vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")), "vector_classes")
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(F.col("vec_id").isNotNull(), F.col("embedding")).alias("vector"))
    found = rows.join(classes, "vector", "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
