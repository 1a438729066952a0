"""Web archives, URL filter, neighbours and statistical helpers on small invented tables."""

from __future__ import annotations

import base64
import hashlib
import math
import time
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.llm import projection_forest, quality_rules, url_filter, warc
from tablewise.llm.components import components

# Made-up pages; some hold text that looks like a record of its own.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [(k, f"http://a.b/{k}", html, "x") for k, html in enumerate(["<p>é</p>", FAKE, "x" + FAKE * 3, "", None, "<p>é</p>", "WARC/1.", "a\r\n\r\nb" * 50_000, "<p>é</p>", FAKE])]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([*PAGES, (None, None, "no id", None), (20, "http://x\r\nContent-Length: 1", "y", None)], "page_id bigint, url string, html string, bytes string")
    folder = str(tmp_path / "archives")
    warc.write_pages(pages.repartition(3), folder, "2024-01-01T00:00:00Z")
    records = warc.read_records(spark, folder)
    got = {r.page_id: r for r in warc.page_records(records).collect()}
    assert len(got) == 12 and got[None].payload_bytes == 5
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        last = max(k for k, _, h, _ in PAGES if (h or "") == (html or ""))
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last == page_id else ("revisit", last))
    payloads = {r.payload.decode() for r in records.where("fields['warc-type'] = 'response'").select("payload").collect()}
    assert payloads == {h or "" for _, _, h, _ in PAGES} | {"no id", "y"}


def test_empty_archive(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none"), "2024-01-01T00:00:00Z")
    assert warc.read_records(spark, str(tmp_path / "none")).count() == 0


def test_damaged_archive_is_named(spark, tmp_path):
    """Ten made-up pages; bytes missing in the middle or at the end stop the reader instead of losing records."""
    pages = spark.createDataFrame([(k, f"http://a.b/{k}", f"page {k}") for k in range(10)], "page_id bigint, url string, html string")
    warc.write_pages(pages.coalesce(1), str(tmp_path / "whole"), "2024-01-01T00:00:00Z")
    (data,) = [p.read_bytes() for p in (tmp_path / "whole").glob("part-*") if p.stat().st_size]
    fifth = data.index(b"page 5")
    for name, damaged in (("middle", data[:fifth] + data[fifth + 3 :]), ("end", data[:-5]), ("start", b"x" + data)):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}.warc").write_bytes(damaged)
        with pytest.raises(Exception, match=f"{name}.warc is damaged"):
            warc.read_records(spark, str(tmp_path / name)).count()


def test_pages_full_of_record_marks(spark, tmp_path):
    """Made-up pages that repeat the start of a record 100,000 times are payload, and each line is read once."""
    marks = [mark * 100_000 for mark in ("WARC/1.1", "WARC/1.1\r\n", "WARC/1.1\r\nContent-Length: 3\r\n", "a: WARC/1.1\r\n", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n")]
    pages = spark.createDataFrame([(k, "http://a.b", m) for k, m in enumerate(marks)], "page_id bigint, url string, html string")
    warc.write_pages(pages, str(tmp_path / "marks"), "2024-01-01T00:00:00Z")
    begun = time.time()
    got = {r.page_id: r.payload_bytes for r in warc.page_records(warc.read_records(spark, str(tmp_path / "marks"))).collect()}
    assert got == {k: len(m) for k, m in enumerate(marks)} and time.time() - begun < 60


def test_records_across_the_end_of_a_range():
    """However a file is cut into ranges, the same places look like records."""
    record = b"WARC/1.1\r\nA: b\r\nContent-Length: 5\r\n\r\nWARC/\r\n\r\n"
    text = record * 3 + b"WARC/1.1\r\nA b\r\n\r\n"
    whole = [(k * len(record), (k + 1) * len(record) - 9, (k + 1) * len(record)) for k in range(3)]
    for size in range(1, len(text) + 1):
        found = []
        for start in range(0, len(text), size):
            rest = lambda n, at: text[start + at : start + at + n]
            found += [tuple(start + x for x in place) for place in warc.records_in(rest(size + 6, 0), size, rest)]
        assert found == whole


def test_only_chained_records_are_reachable():
    starts, nexts = np.array([0, 10, 15, 30, 31]), np.array([10, 30, 99, 50, 50])
    assert warc.reachable(starts, nexts).tolist() == [True, True, False, True, False]
    assert warc.reachable(np.array([3]), np.array([9])).tolist() == [False]


RULES = {"com/": "allow", "bad.com/en/": "block", "www.bad.com/en/": "allow", "net/es/": "block"}


def test_url_rules(spark):
    cases = {
        "http://A.Bad.com/en/1?x": ("a.bad.com", "/en/1", "bad.com/en/", "block"),
        "https://www.bad.com/en/": ("www.bad.com", "/en/", "www.bad.com/en/", "allow"),
        "http://notbad.com/en/": ("notbad.com", "/en/", "com/", "allow"),
        "http://x.net/es": ("x.net", "/es", None, None),
        "http://x.com#/en/": ("x.com", "", None, None),
        "x.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate([*cases, *cases])], "page_id bigint, url string, score string")
    got = url_filter.judged_urls(pages, RULES).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert url_filter.judged_urls(pages.limit(0), RULES).count() == 0


def test_no_table_of_urls_is_sent_whole(spark, capsys):
    """The characters of a few thousand URLs fill hundreds of times the space of the file they come from."""
    pages = spark.range(50).selectExpr("id", "concat('http://', if(id % 2 = 0, 'x.com/', 'x.net/es/'), id) as url")
    url_filter.judged_urls(pages, RULES).explain()
    url_filter.url_scores(pages.selectExpr("id", "url", "if(id % 2 = 0, 'allow', 'block') as verdict")).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") >= 2 and "Broadcast" not in plans


def test_scores_equal_a_plain_markov_model(spark):
    """Made-up addresses with capitals, accents, signs beyond 16 bits and one that is very long."""
    rng = np.random.default_rng(3)
    urls = ["".join(rng.choice(list("abcAÉ😀/.%7"), rng.integers(1, 30))) for _ in range(200)] + ["ab/" * 20_000]
    rows = [(k, u, [None, "allow", "block"][rng.integers(3)]) for k, u in enumerate(dict.fromkeys(urls))]
    table = spark.createDataFrame(rows, "id bigint, url string, verdict string")
    held_out = {r.id for r in table.where(F.pmod(F.xxhash64("url"), F.lit(url_filter.HELD_OUT)) == 0).collect()}
    counts, signs = {"allow": Counter(), "block": Counter()}, {c for _, u, _ in rows for c in u}
    pad = url_filter.START * (url_filter.ORDER - 1)
    for k, url, verdict in rows:
        if verdict and k not in held_out:
            text = pad + url
            for at in range(len(pad), len(text)):
                for size in range(url_filter.ORDER):
                    counts[verdict][text[at - size : at], text[at]] += 1
                    counts[verdict][text[at - size : at]] += 1

    def chance(verdict: str, context: str, sign: str) -> float:
        less = chance(verdict, context[1:], sign) if context else 1 / len(signs)
        return (counts[verdict][context, sign] + url_filter.SMOOTHING * less) / (counts[verdict][context] + url_filter.SMOOTHING)

    known = lru_cache(None)(lambda context, sign: math.log(chance("allow", context, sign) / chance("block", context, sign)))
    got = {r.id: r.score for r in url_filter.url_scores(table).collect()}
    assert len(got) == len(rows)
    for k, url, _ in rows:
        text = pad + url
        assert got[k] == pytest.approx(np.mean([known(text[at - len(pad) : at], text[at]) for at in range(len(pad), len(text))]), abs=1e-9)


def test_character_models_judge_unseen_urls(spark):
    """Made-up addresses: spam words are blocked under one top-level domain, so they are under another."""
    good, bad = ["garden", "school", "history", "museum"], ["xxcasino", "xxpills", "xxloans", "xxbets"]
    urls = [f"http://{w}{a}.{top}/{a}{w}" for w in good + bad for a in good + bad if (w in good) == (a in good) for top in ("com", "org", "info", "io")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = {f"{w}{a}.{top}/": "allow" if w in good else "block" for w in good + bad for a in good + bad for top in ("com", "info", "io")}
    got = [r for r in url_filter.judged_urls(pages, rules).collect() if r.rule is None]
    right = sum((r.verdict == "block") == ("xx" in r.url) for r in got)
    assert len(got) == 32 and right / len(got) >= 0.9


def test_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(30, 16)).repeat(100, axis=0)
    vectors[7] = vectors[8] = vectors[9] = vectors[50]
    rows = [(k, v.tolist(), "clash") for k, v in enumerate(vectors)]
    rows += [(3000, None, ""), (3050, [0.0] * 16, ""), (3100, [float("nan")] * 16, ""), (3150, [1.0, None] * 8, ""), (3200, [1.0], ""), (None, [1.0] * 16, ""), (7, vectors[7].tolist(), "")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string")
    got = {}
    for r in projection_forest.neighbours(table, every=50, k=5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 50))
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    for query, found in got.items():
        ranks, ids, scores = zip(*sorted(found))
        likeness = unit @ unit[query]
        assert ranks == (1, 2, 3, 4, 5) and np.allclose(scores, likeness[list(ids)])
        likeness[query] = -2
        hits += len(set(ids) & set(np.lexsort((np.arange(3000), -likeness.round(12)))[:5].tolist()))
    assert [x[1] for x in sorted(got[50])][:3] == [7, 8, 9]
    assert hits / (5 * len(got)) >= 0.9
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], "vec_id bigint, embedding array<float>")
    assert [(r["rank"], r.vec_id) for r in projection_forest.neighbours(few).collect()] == [(1, 1), (2, 2)]
    assert projection_forest.neighbours(few.limit(0)).count() == 0


def test_search_visits_a_smaller_share_of_larger_tables():
    """Vectors of few hidden dimensions: the share of rows carried on from a sample finds the neighbours in tables beyond it."""
    rng = np.random.default_rng(3)
    hidden = rng.normal(size=(8, 32))
    rows = np.tanh(rng.normal(size=(64_000, 8)) @ hidden / 2) + 0.05 * rng.normal(size=(64_000, 32))
    rows = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)
    sample = rows[:4000]
    forest = projection_forest.grow_forest(sample, 12, len(sample) / 80, 1)
    shares = []
    for total in (4000, 16_000, 64_000):
        table, hits = rows[:total], 0
        shares.append(projection_forest.share_for_table(sample, forest, 5, 0.95, total))
        leaves = [tree.leaf_of(table) for tree in forest]
        sizes = [np.bincount(x, minlength=tree.leaves) for x, tree in zip(leaves, forest)]
        for query in range(0, total, total // 100):
            near = np.argsort(-(table @ table[query]))[1:6]
            visited = list(projection_forest.search(forest, sizes, table[query], shares[-1] * total))
            hits += sum(any(leaves[t][x] == leaf for t, leaf in visited) for x in near)
        assert hits / 500 >= 0.9
    assert shares[0] > 1.1 * shares[1] > 1.2 * shares[2]


def test_binomial_tail(spark):
    cases = [(n, k) for n in (1, 20, 21, 300, 5000) for k in (0, 1, 2, 9) if k <= n]
    rows = spark.createDataFrame(cases, "n bigint, k bigint").withColumn("tail", quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.01))
    for r in rows.collect():
        exact = sum(math.comb(r.n, i) * 0.01**i * 0.99 ** (r.n - i) for i in range(r.k + 1))
        assert r.tail == pytest.approx(1.0 if r.k > 0.01 * r.n else exact, rel=1e-6)


def test_cutoffs_catch_bad_documents_and_spare_good_ones(spark):
    """Made-up documents: good ones without symbols, bad ones full of them, in one large and one small language."""
    text = F.when(F.col("bad"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(F.lit("w%% "), (F.col("doc_id") * 31 + i).cast("string"))), " ")).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(F.lit("w "), (F.col("doc_id") * 31 + i).cast("string"))), " ")
    )
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).alias("bad"), F.when(F.col("id") < 60, "small").otherwise("large").alias("lang")).withColumn("text", text)
    labels = docs.where("doc_id % 2 = 0 or doc_id < 60").select("doc_id", F.when(F.col("bad"), 0).otherwise(1).alias("quality"))
    got = quality_rules.quality_verdicts(docs, labels).join(docs.select(F.col("doc_id").alias("id"), "bad"), "id").groupBy("stratum", "bad").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    assert {(r.stratum, r.bad): r.kept for r in got} == {("large", True): 0.0, ("large", False): 1.0, ("small", True): 1.0, ("small", False): 1.0}
    kept = quality_rules.without_rejected(docs, labels)
    assert kept.columns == docs.columns and kept.where("bad and lang = 'large'").count() == 0


def test_components(spark):
    rng = np.random.default_rng(1)
    chain = [(k, k + 1) for k in range(100, 200)]
    star = [(300, k) for k in range(301, 400)]
    extra = [tuple(map(int, x)) for x in rng.integers(500, 900, (250, 2))]
    group = {x: x for pair in chain + star + extra for x in pair if pair[0] != pair[1]}
    for _ in range(len(group)):
        for a, b in chain + star + extra:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = components(spark.createDataFrame(chain + star + extra + [(5, 5)], "a bigint, b bigint")).collect()
    got = {r.node: r.component for r in found}
    assert len(got) == len(found)
    assert all(got.get(x, x) == g for x, g in group.items()) and set(got) <= set(group)
