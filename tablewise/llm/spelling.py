"""Groups of spelling variants, found with the rotations of a permuterm index.

A word with a mark at its end is written down in all its rotations. The rotation
that ends with a letter, without that letter, is what the word shares with every
word that differs from it in this place only: other letters there give the same
beginning, and the word without the letter gives it as a whole rotation. So once
all beginnings are sorted, the near words of a word stand next to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.llm.batches import arrow_schema
from tablewise.session import saved

# Ends a word; words must not hold it.
MARK = "\n"

# What a rotation stands for: a word less one letter, the same where the letter
# before is equal (taking either away gives the same shorter word), a whole word.
LESS_ONE, LESS_EQUAL, WHOLE = 1, 2, 3


def rotations(words: DataFrame) -> DataFrame:
    """beginning, part, word and n of all rotations of words (word, n)."""
    size = F.char_length("word")

    def turned(at: F.Column, skipped: int) -> F.Column:
        return F.concat(F.substring("word", at + 1 + skipped, size), F.lit(MARK), F.substring("word", F.lit(1), at))

    def less_one(at: F.Column) -> F.Column:
        equal = (at > 0) & (F.substring("word", at, F.lit(1)) == F.substring("word", at + 1, F.lit(1)))
        return F.struct(turned(at, 1).alias("beginning"), F.when(equal, LESS_EQUAL).otherwise(LESS_ONE).alias("part"))

    whole = F.transform(F.sequence(F.lit(0), size), lambda at: F.struct(turned(at, 0).alias("beginning"), F.lit(WHOLE).alias("part")))
    less = F.transform(F.sequence(F.lit(0), size - 1), less_one)
    return words.where(size > 0).select(F.explode(F.concat(less, whole)).alias("r"), "word", "n").select("r.*", "word", "n")


def near_in_groups(sorted_rotations: DataFrame) -> DataFrame:
    """word, n_near, near_n and near: of each word, the near words in one group of equal beginnings, and the most frequent of them.

    A group holds a word for each letter that can stand in one place, and at
    most one without it, so it is no larger than the alphabet.
    """
    schema = T.StructType.fromDDL("word string, n_near bigint, near_n bigint, near string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, rest = arrow_schema(schema), None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest else table
            edges = _edges(table["beginning"])
            yield from _near(table.slice(0, edges[-2]), edges[:-1], out)
            rest = table.slice(edges[-2])  # the last group may go on
        if rest:
            yield from _near(rest, np.array([0, len(rest)]), out)

    return sorted_rotations.mapInArrow(run, schema)


def _edges(column: pa.ChunkedArray) -> np.ndarray:
    """Where runs of equal values start, and the end of the last."""
    column = column.combine_chunks()
    changes = np.asarray(pc.not_equal(column.slice(1), column.slice(0, max(0, len(column) - 1))), dtype=bool)
    return np.concatenate(([0], np.flatnonzero(changes) + 1, [len(column)]))


def _near(table: pa.Table, edges: np.ndarray, out: pa.Schema) -> Iterator[pa.RecordBatch]:
    found, several = [], np.flatnonzero(np.diff(edges) > 1)
    parts, words, counts = (table[c].combine_chunks() for c in ("part", "word", "n"))
    for start, end in zip(edges[several].tolist(), edges[several + 1].tolist()):
        group = sorted(zip((-n for n in counts[start:end].to_pylist()), words[start:end].to_pylist(), parts[start:end].to_pylist()))
        for _, word, part in group:
            near = [(n, other) for n, other, is_part in group if other != word and {part, is_part} != {WHOLE, LESS_EQUAL}]
            if near:
                found.append((word, len(near), -near[0][0], near[0][1]))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), out)], schema=out)


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root of forms (word, form): the last form that following them reaches.

    Each round doubles the steps taken, until no word gets further. The forms
    of a word must not lead back to it.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = saved(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling_roots")
        roots = further.select("word", "root")
        if not further.where("moved").take(1):
            return roots


def variants(occurrences: DataFrame, least_length: int = 7, least_n: int = 2, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of each distinct word in occurrences (word).

    Takes words of at least least_length code points that occur least_n times.
    Two are near if one inserted, deleted or replaced code point tells them
    apart; n_near counts a word's near words. Its form is the most frequent of
    them (ties: the first in code-point order), if it occurs at least times (2
    or more) as often as the word, else null. root is the last form that
    following forms reaches, or the word itself. Null words are left out.
    """
    counted = occurrences.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_n)
    words = saved(counted, "spelling_words")
    near = near_in_groups(rotations(words).repartitionByRange("beginning").sortWithinPartitions("beginning"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
    )
    found = saved(found, "spelling_forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
