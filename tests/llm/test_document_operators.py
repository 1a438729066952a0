"""Document operators against plain versions on small invented tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablewise.llm import byte_bpe, mixing, quality_rules, simhash, suffix_dedup, token_planes, window_dedup

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, bits int"


def invented(n: int = 60, seed: int = 3) -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, odd white space, long, empty and null texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(400)]
    passage = rng.choices(vocabulary, k=70)
    texts = []
    for k in range(n):
        words = rng.choices(vocabulary, k=rng.randint(1, 300))
        if k % 4 == 1:
            at = rng.randrange(len(words))
            words[at:at] = passage
        if k % 6 == 2:
            words = WORD.findall(rng.choice(texts[:k]))
            words[rng.randrange(len(words))] = "changed"
        texts.append("".join(w + rng.choice([" ", " ", "  ", "\n", "\t", "\x0b "]) for w in words))
        if k % 7 == 3:
            texts[-1] = texts[rng.randrange(k)]
    texts += [None, "", " \n", "one", "x" * 5000, "ab " * 3000, "\x1c\x85   　", "Zum Spaß, été! 𝔘𝔫𝔦 it's 12,5%"]
    rows = [(k, t, ["en", "de", None][k % 3], ["s1", "s0", None, "é"][k % 4], "clash", 7) for k, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def words(text) -> list[str]:
    return WORD.findall(text or "")


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_library_and_decodes(docs, rows):
    ranks = path("byte_bpe_50k.tiktoken")
    bpe = byte_bpe.encoding(ranks, byte_bpe.SPLIT_PATTERN)
    got = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        ids = bpe.encode_ordinary(text or "")
        assert np.frombuffer(got[doc_id].token_ids, "<u4").tolist() == ids
        assert got[doc_id].n_tokens == len(ids)
        assert bytes(got[doc_id].decoded) == (text or "").encode()


@pytest.mark.parametrize("text", ["ab  cd\n\n" * 9000, " " * 60_000 + "x", "x" + "\n" * 60_000, "a" * 70_000 + " b", "　 \n" * 30_000 + "1 é" * 20_000, "it's " * 20_000])
def test_long_texts_split_where_no_token_crosses(text):
    bpe = byte_bpe.encoding(path("byte_bpe_50k.tiktoken"), byte_bpe.SPLIT_PATTERN)
    assert "".join(piece for piece, _ in byte_bpe.pieces(text)) == text
    assert byte_bpe.encode_text(bpe, text).tolist() == bpe.encode_ordinary(text)


def test_white_space_run_beyond_the_library_limit():
    bpe = byte_bpe.encoding(path("byte_bpe_50k.tiktoken"), byte_bpe.SPLIT_PATTERN)
    text = "a" + " " * 1_500_000 + "b"
    assert bpe.decode_bytes(byte_bpe.encode_text(bpe, text).tolist()).decode() == text


def test_quality_measures(docs, rows):
    got = {r.id: r for r in quality_rules.measured(docs).collect()}
    for doc_id, text, *_ in rows:
        w, r = words(text), got[doc_id]
        lines = [x for x in (text or "").split("\n") if words(x)]
        places = defaultdict(list)
        for i in range(len(w) - 7):
            places[tuple(w[i : i + 8])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def earlier_windows_removed(rows, length):
    seen = defaultdict(lambda: float("inf"))
    for doc_id, text, *_ in rows:
        w = words(text)
        for i in range(len(w) - length + 1):
            key = tuple(w[i : i + length])
            seen[key] = min(seen[key], doc_id)
    for doc_id, text, *_ in rows:
        w = words(text)
        gone = {i + k for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] < doc_id for k in range(length)}
        yield doc_id, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]


@pytest.mark.parametrize("length", [1, 50])
def test_repeated_windows(docs, rows, length):
    plain = {r.doc_id: r for r in window_dedup.without_repeated_windows(docs, length, keep_layout=False).collect()}
    laid_out = {r.doc_id: r for r in window_dedup.without_repeated_windows(docs, length).collect()}
    removed = 0
    for doc_id, n, gone, kept in earlier_windows_removed(rows, length):
        r = plain[doc_id]
        assert (r.n_words, r.n_removed, r.text) == (n, gone, " ".join(kept))
        assert words(laid_out[doc_id].text) == kept and laid_out[doc_id].bits == 7
        removed += gone
    assert removed > 100
    untouched = {d: t for d, t, *_ in rows if laid_out[d].n_removed == 0 and t}
    assert all(laid_out[d].text == t for d, t in untouched.items())


def assert_repeated_strings_removed(docs, rows, length):
    starts = Counter()
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    for t in texts.values():
        starts.update(t[i : i + length] for i in range(len(t) - length + 1))
    got = {r.doc_id: r for r in suffix_dedup.without_repeated_strings(docs, length).collect()}
    for doc_id, t in texts.items():
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        r = got[doc_id]
        assert bytes(r.kept) == bytes(b for b, g in zip(t, gone[1:]) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(t), gone.sum(), (gone[1:] & ~gone[:-1]).sum())


def test_repeated_strings(docs, rows):
    assert_repeated_strings_removed(docs, rows, 80)


def test_strings_repeated_in_a_single_run(spark):
    """Made-up texts, each with one run of its own that repeats at a short distance."""
    rng = random.Random(5)
    noise = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=rng.randint(0, 400)))
    rows = []
    for size in range(201, 337, 3):
        unit = "".join(rng.choices("ABCDEFGH", k=rng.choice([1, 2, 8, 40, size - 200])))
        rows.append((size, noise() + (chr(0x100 + size) + unit * size)[: size + 1] + noise()))
    assert_repeated_strings_removed(spark.createDataFrame(rows, "doc_id bigint, text string"), rows, 200)


def sharing_a_passage(n: int, words: int) -> list[tuple]:
    """Made-up documents with one passage in common, each between words of its own."""
    rng = random.Random(9)
    some = lambda k: ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(k)]
    passage = some(words)
    return [(k, " ".join(some(60) + passage + some(60))) for k in range(n)]


def test_windows_of_a_passage_with_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(window_dedup, "GROUP_BYTES", 20_000)
    monkeypatch.setattr(window_dedup, "GROUP_WINDOWS", 1500)
    rows = sharing_a_passage(300, 9) + [(1000 + k, t) for k, t in sharing_a_passage(300, 60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(40)
    dealt = window_dedup.dealt_windows(docs.withColumnRenamed("doc_id", "id"), 50)
    sizes = {(r.group, r.part): r.n for r in dealt.groupBy("group", "part").agg(F.sum(F.size("hashes")).alias("n")).collect()}
    assert max(n for (group, _), n in sizes.items() if group >= 0) < 2 * 1500
    assert sum(group < 0 for group, _ in sizes) > 5
    got = {r.doc_id: r for r in window_dedup.without_repeated_windows(docs, 50, keep_layout=False).collect()}
    for doc_id, n, gone, kept in earlier_windows_removed(rows, 50):
        assert (got[doc_id].n_words, got[doc_id].n_removed, got[doc_id].text) == (n, gone, " ".join(kept))


def test_strings_of_a_passage_with_many_surroundings(spark, monkeypatch):
    fetched, sorted_at_once = suffix_dedup._fetched, []

    def watched(docs, wanted, length, groups):
        sorted_at_once.extend(r.n for r in wanted.groupBy("deal").agg(F.sum(F.col("strings") + length).alias("n")).collect())
        return fetched(docs, wanted, length, groups)

    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", 5000)
    monkeypatch.setattr(suffix_dedup, "_fetched", watched)
    rows = sharing_a_passage(80, 90) + [(100, "-" * 7000), (101, "once more " * 40), (102, "once more " * 30)]
    assert_repeated_strings_removed(spark.createDataFrame(rows, "doc_id bigint, text string"), rows, 200)
    assert 0 < max(sorted_at_once) <= 5000


@pytest.mark.parametrize("seed", range(8))
def test_two_stage_order_is_the_order_of_suffixes(seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(0, [2, 4, 250][seed % 3], 600).astype(np.uint8)
    text[100:300] = text[0]
    text[400:500] = text[50:150]
    text[-1] = 0
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    packed = np.array([int.from_bytes(padded[i : i + 8].tobytes()) for i in range(len(text))], np.uint64)
    whole = text.tobytes() + bytes(64)
    got = suffix_dedup.suffix_order(text, packed, 64)
    assert sorted(got.tolist()) == list(range(len(text)))
    prefixes = [whole[i : i + 64] for i in got]
    assert prefixes == sorted(prefixes)


def test_fingerprints_and_groups(docs, rows):
    bits = {}
    for doc_id, text, *_ in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        bits[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    got = {r.id: r for r in simhash.near_duplicates(docs).collect()}
    assert {d: r.fingerprint for d, r in got.items()} == {d: f"{b:016x}" for d, b in bits.items()}
    assert {d: r.component for d, r in got.items()} == group
    assert len(set(group.values())) < len(group) - 5
    kept = {r.doc_id for r in simhash.without_near_duplicates(docs).collect()}
    assert kept == set(group.values())


def test_mix_reaches_its_targets(docs, rows):
    got = mixing.mixed_sizes(docs, [5, 2, 1]).collect()
    sizes = defaultdict(int)
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: [5, 2, 1][k % 3] for k, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while over := {s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 2 * sizes[s]}:
        for s in over:
            target[s] = 2.0 * sizes[s]
        open_ -= over
        left = 1.5 * sum(sizes.values()) - sum(target.values())
    target |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    taken, largest = defaultdict(int), max(len(words(t)) for _, t, *_ in rows)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - target[s]) <= largest / 2 + 1 for s in order)
    again = mixing.mixed_sizes(docs.repartition(3), [5, 2, 1]).collect()
    assert sorted(got, key=str) == sorted(again, key=str)
    mixed = Counter(r.doc_id for r in mixing.mixed(docs, [5, 2, 1]).collect())
    assert mixed == Counter({r.id: r.copies for r in got if r.copies})


@pytest.mark.parametrize("by", ["bit", "byte"])
def test_token_planes_round_trip(docs, rows, tmp_path, by):
    from tokenizers import Tokenizer

    name = path("word_bpe_49k.json")
    library, start = Tokenizer.from_file(name), 0
    got = {r.doc_id: r for r in token_planes.read_tokens(token_planes.write_tokens(docs, str(tmp_path / by), name, 1, by)).collect()}
    for doc_id, text, *_ in sorted(rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(got[doc_id].token_ids, "<u4").tolist() == ids
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        start += len(ids)


def test_word_pieces_equal_the_whole_text():
    from tokenizers import Tokenizer

    name = path("word_bpe_49k.json")
    known, library = token_planes.WordIds(name), Tokenizer.from_file(name)
    text = "THE Cat,. sat... it's, 'S. A.B,c <|endoftext|>, <|ENDOFTEXT|> é. É, ΣΑΣ. \x1cx ½, 12. a　b !!, x!., -."
    got = b"".join(map(known.__getitem__, text.encode().split()))
    assert np.frombuffer(got, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_random_strings_get_the_ids_of_the_library():
    """Made-up strings of letters whose small or capital form has several characters, marks and punctuation."""
    from tokenizers import Tokenizer

    name, rng = path("word_bpe_49k.json"), np.random.default_rng(8)
    known, library = token_planes.WordIds(name), Tokenizer.from_file(name)
    signs = np.array(list("aZéİıßẞŉǰΐΣσςAǅﬁͅ\u0307\u0301½٣中.,.,#*$%&'!- "))
    texts = ["İ.", "xİ,", "ΑΣ.", *("".join(rng.choice(signs, rng.integers(1, 12))) for _ in range(20_000))]
    whole = library.encode_batch(texts, add_special_tokens=False)
    assert [t for t, ids in zip(texts, whole) if b"".join(map(known.__getitem__, t.encode().split())) != np.array(ids.ids, "<u4").tobytes()] == []


@pytest.mark.parametrize("n", [0, 1, 65_535, 65_536, 200_001])
@pytest.mark.parametrize("by", ["bit", "byte"])
def test_blocks_of_any_size(tmp_path, n, by):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    writer = token_planes.PlaneWriter(str(tmp_path / "x"), by)
    writer.add(4, ids)
    writer.add(9, ids[:3])
    writer.close()
    (a, at_a, x), (b, at_b, y) = token_planes.read_planes(str(tmp_path / "x"))
    assert (a, at_a, b, at_b) == (4, 0, 9, n) and (x == ids).all() and (y == ids[:3]).all()



@pytest.mark.parametrize("kind", ["empty", "nulls", "repeated"])
def test_odd_tables(spark, tmp_path, kind):
    """Empty tables give empty results; nulls in any column and repeated rows don't fail and lose no row."""
    data = {"empty": [], "nulls": [(None,) * 6, (1, None, None, None, None, None), (None, "a b c " * 30, None, None, "x", 1)], "repeated": 3 * [(5, "some words in a row " * 20, "en", "s", "c", 1)]}[kind]
    docs = spark.createDataFrame(data, SCHEMA)
    labels = spark.createDataFrame([(r[0], 1, None) for r in data], "doc_id bigint, quality int, toxic int")
    ranks = path("byte_bpe_50k.tiktoken")
    results = [
        byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks),
        quality_rules.quality_verdicts(docs, labels),
        window_dedup.without_repeated_windows(docs),
        suffix_dedup.without_repeated_strings(docs),
        simhash.near_duplicates(docs),
        mixing.mixed_sizes(docs, [5, 2, 1]),
    ]
    for result in results:
        rows = result.collect()
        assert len(rows) == len(data)
    assert len(token_planes.read_tokens(token_planes.write_tokens(docs, str(tmp_path), path("word_bpe_49k.json"), 1)).collect()) == sum(r[0] is not None for r in data)
    assert mixing.mixed(docs, [5, 2, 1]).columns == docs.columns
