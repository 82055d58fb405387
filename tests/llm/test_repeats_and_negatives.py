"""Periodic runs, repeated strings, hard negatives and page verdicts against brute force.

All texts, vectors and pages are made up for these tests.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest

from adpulse.llm import hard_negatives, periodic_runs, repeated_strings, url_filter

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, start string, size string, runs string"


def texts():
    rng = random.Random(11)
    some = [" ".join(rng.choice("abcd") * rng.randint(1, 3) for _ in range(rng.randint(1, 400))) for _ in range(40)]
    periodic = [" ".join((["x", *"abcdefghij"[:q], "é"] * 60)[:rng.randint(20, 90)] + some[q].split()[:30]) for q in range(1, 10)]
    passage = some[0].ljust(300, "é")
    shared = [f"{rng.random()} {passage[rng.randint(0, 60):]} {rng.random()}" for _ in range(12)]
    odd = [None, "", " \n", "y " * 700, "z" * 900, "one", "\x1c" * 30, "a b " * 12 + "a", "a b " * 11 + "a"]
    return [*some, *some[:5], *periodic, *shared, *odd]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash", None) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None), rows[0]], SCHEMA).repartition(3)


def all_runs(words):
    """Every maximal stretch with a period, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_runs_equal_brute_force(docs):
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    total = 0
    for i, text in enumerate(texts()):
        words = WORDS.findall(text or "")
        runs = all_runs(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in found[i].runs] == sorted(runs, key=lambda r: (r[0], r[2])), text
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        total += len(runs)
    assert total > 10 and periodic_runs.run_report(docs.limit(0)).count() == 0


def test_best_run(spark):
    text = " ".join(["a b"] * 15 + ["x"] + ["c"] * 24)
    row = periodic_runs.run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (2, 31, 24, 1, 24_000) and tuple(row[1])[1:6] == (0, None, None, None, None)


@pytest.mark.parametrize("group", [1 << 14, 2])
def test_repeated_strings_equal_brute_force(docs, monkeypatch, group):
    monkeypatch.setattr(repeated_strings, "GROUP_STRETCHES", group)
    length = 60
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    times = Counter(data[i:i + length] for _, data in rows for i in range(len(data) - length + 1))
    want = []
    for doc_id, data in rows:
        gone = {k for i in range(len(data) - length + 1) if times[data[i:i + length]] > 1 for k in range(i, i + length)}
        spans = sum(k - 1 not in gone for k in gone)
        want.append((str(doc_id), len(data), len(gone), spans, bytes(x for k, x in enumerate(data) if k not in gone)))
    found = repeated_strings.drop_repeated_strings(docs, length).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(want)
    assert 0 < sum(w[2] for w in want) < sum(w[1] for w in want)
    assert repeated_strings.drop_repeated_strings(docs.limit(0), length).count() == 0


@pytest.mark.parametrize("largest", [1, 10**5, 2**30])
def test_inner_products_are_exact(largest):
    rng = np.random.default_rng(2)
    a, b = (rng.integers(-largest, largest, (n, 600 if largest < 2**20 else 2), endpoint=True).astype(float) for n in (7, 9))
    exact = [[sum(int(x) * int(y) for x, y in zip(u, v, strict=True)) for v in b] for u in a]
    assert hard_negatives.inner_products(a, b, hard_negatives.moduli(int(np.abs(exact).max()))).tolist() == exact


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 5)
    rng = np.random.default_rng(4)
    points = rng.standard_normal((240, 3)).round(1).tolist()
    rows = {i: (int(rng.integers(3)), points[i % 200]) for i in range(240)}
    odd = [(900, None, [1.0, 1.0, 1.0]), (910, 1, None), (920, 1, [1.0, None, 1.0]), (930, 1, [float("inf"), 0.0, 0.0]), (940, 1, []),
           (950, 1, [1e300, 0.0, 0.0]), (None, 1, [9.0, 9.0, 9.0]), (960, 1, [5.0, 5.0]), (10, *rows[10])]
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()] + odd, "vec_id long, label int, embedding array<double>")
    whole = {i: [int(np.floor(4 * x)) for x in v] for i, (_, v) in rows.items()}
    want = []
    for a in range(0, 240, 10):
        score = {i: sum(x * y for x, y in zip(whole[a], v, strict=True)) for i, v in whole.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if rows[i][0] == rows[a][0]][:5]:
            near = [i for i in best if rows[i][0] != rows[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            want += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:5])]
    found = hard_negatives.mine(table, table["vec_id"] % 10 == 0, scale=4)
    assert sorted(tuple(r) for r in found.collect()) == sorted(want) and len(want) > 100
    assert hard_negatives.mine(table.limit(0), table["vec_id"] == 0).count() == 0


def test_pages_of_unwanted_hosts_are_blocked(spark, tmp_path):
    pages = [(1, "http://m.casino-win.example.com/en/1.html"), (2, "https://news.example.com/en/2?utm_source=feed"),
             (3, "https://free-bets.example.net/en/3?utm_source=feed"), (4, "http://alphabets.example.net/en/4"), (5, None)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    found = url_filter.judged_pages(spark, str(tmp_path)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "allow"}
