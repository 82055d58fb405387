"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses, numbers and pages are made up for these tests.
"""

import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from adpulse.llm import (id_files, language_id, merge_pieces, ngram_join, packing, perfect_hash, personal_data,
                         quality_rules, repeated_lines, url_filter, vector_search)
from adpulse.llm.tokens import vocabulary_text
from adpulse.session import run_folder

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start string, row string"


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


def texts():
    rng = random.Random(3)
    base = sentence(rng, 120)
    near = [" ".join(w if rng.random() > 0.01 else "new" for w in base.split()) for _ in range(90)]
    passage = "\n".join(sentence(rng, 8) for _ in range(4))
    lines = [f"{sentence(rng, 9)}\n\n{passage}\n{sentence(rng, 5)}" for _ in range(4)]
    odd = [None, "", " ", "\n\n\n", "a", "one two three", "x" * 5000, " ".join(["y"] * 3000), " é\x00   日本 🙂", "▁ ▁▁ <s> <|endoftext|>"]
    return [base, base, base.upper(), *near, *lines, *lines, *odd, *(sentence(rng, rng.randint(1, 90)) for _ in range(60))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 7 else None, "s", None, "clash", "clash") for i, t in enumerate(texts())]
    rows += [(None, "no id here at all", None, None, None, None, None), rows[0]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_force_groups(rows):
    """Set size and smallest linked id of each text in ``rows``, by id."""
    sets = {}
    for i, text in rows.items():
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if group[b] < group[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in rows}


def test_groups_equal_brute_force(docs, empty):
    rows = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert {i: found[i] for i in rows} == brute_force_groups(rows)
    assert ngram_join.near_duplicates(empty).count() == 0


def test_many_copies_that_are_half_alike(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 40)
    rng = random.Random(5)
    base = sentence(rng, 150).split()
    rows = {i: " ".join(w if rng.random() > 0.024 else sentence(rng, 1) for w in base) for i in range(150)}
    want = brute_force_groups(rows)
    assert 10 < len({component for _, component in want.values()}) < 140
    found = ngram_join.near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want


def test_samples_lose_no_link(spark):
    """A text of n n-grams that holds another of three quarters of them: the sample shares enough."""
    sizes = spark.createDataFrame([(n, n * 3 // 4) for n in (64, 80, 100, 400, 20_000)], "n long, part long")
    bounds = [ngram_join._least_shared(sizes[c], 75).alias(c) for c in ("n", "part")]
    for (n, part), least in zip(sizes.collect(), sizes.select(*bounds).collect(), strict=True):
        drawn = ngram_join.LEADS
        lost = sum(math.comb(part, k) * math.comb(n - part, drawn - k) for k in range(min(least)))
        assert lost * 10**12 < math.comb(n, drawn)


def test_repeated_windows_of_lines_go(docs, empty):
    rows = sorted({(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None and r.text is not None})
    seen, want = {}, {}
    for i, text in rows:
        lines = text.split("\n")
        visible = [k for k, x in enumerate(lines) if re.search(r"\S", x, re.ASCII)]
        gone = set()
        for a in range(max(len(visible) - 2, min(len(visible), 1))):
            window = tuple(lines[k] for k in visible[a:a + 3])
            place = seen.setdefault(window, (i, text, a))
            if place[:2] != (i, text) or a >= place[2] + 3:
                gone |= set(range(visible[a], visible[a:a + 3][-1] + 1))
        want[i] = text if not gone else "\n".join(x for k, x in enumerate(lines) if k not in gone) if set(visible) - gone else ""
    out = repeated_lines.drop_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert {r.doc_id: r.text for r in out.collect() if r.doc_id in want} == want
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_copies_of_texts_with_few_lines_go(spark):
    texts = ["one long line", "first\n\nsecond", "one long line", "first\nsecond", "first", "one long line\nfirst\nsecond", " \n", " \n"]
    out = repeated_lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in out.orderBy("doc_id").collect()] == [*texts[:2], "", "", *texts[4:]]


def test_a_repeated_line_keeps_its_first_window(spark):
    texts = {"\n".join("a" * 5): "a\na\na\na\na", "\n".join("b" * 6): "b\nb\nb"}
    out = repeated_lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in out.orderBy("doc_id").collect()] == list(texts.values())


def test_packing_keeps_every_id(docs, empty):
    vocabulary = vocabulary_text()
    tokenizer = Tokenizer.from_str(vocabulary)
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary, window=64).collect()
    built, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(built.setdefault(p.doc_id, [])) == p.start
        built[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    for r in docs.where("doc_id is not null").collect():
        assert built[r.doc_id] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_ids_come_back_from_files(spark, docs, empty):
    manifest = id_files.write_ids(docs, run_folder(spark, "ids"), vocabulary_text())
    rows = sorted(id_files.read_ids(manifest).collect(), key=lambda r: r.start)
    assert len(rows) == docs.count() and rows[0].doc_id is None
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows])[:-1]]
    assert all(id_files.find_document(manifest, r.doc_id).astype("<u4").tobytes() == r.ids for r in rows[1:12])
    assert id_files.find_document(manifest, 10**9) is None
    tokenizer = Tokenizer.from_str(vocabulary_text())
    known = {r.doc_id: r.text for r in docs.where("doc_id is not null").collect()}
    assert all(np.frombuffer(r.ids, "<u4").tolist() == [*tokenizer.encode(known[r.doc_id] or "", add_special_tokens=False).ids, 0] for r in rows[1:])
    assert id_files.read_ids(id_files.write_ids(empty, run_folder(spark, "ids"), vocabulary_text())).count() == 0


def test_a_damaged_index_is_noticed(tmp_path):
    path = tmp_path / "one.bin"
    path.write_bytes(b"".join(id_files.file_bytes(np.arange(50), np.ones(50, bool), np.arange(50), np.arange(1, 51))))
    file = id_files.IdFile(str(path))
    assert file.places(np.arange(50)).tolist() == list(range(50))
    file.section = lambda name, *args: np.roll(id_files.IdFile.section(file, name, *args), name == "fingerprint")
    with pytest.raises(ValueError):
        file.places(np.arange(50))


def test_perfect_hash_is_minimal():
    keys = np.arange(-2000, 3000, dtype=np.int64) * 7
    assert sorted(perfect_hash.slots(perfect_hash.build(keys), keys)) == list(range(5000))


def test_merges_equal_the_library(docs, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], merge_pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in merge_pieces.encode_and_decode(docs, merge_pieces.model_bytes()).join(docs.select("doc_id", "text"), "doc_id").collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded == library.decode(ids)
    assert merge_pieces.encode_and_decode(empty, merge_pieces.model_bytes()).count() == 0


def test_personal_data():
    def spans(text):
        return [(k, text[a:b]) for k, a, b, _ in personal_data.find_spans(text)]

    text = "x a.b@c.org, 1.2.3.400 10.0.0.1, 4539 1488 0343 6467, 4539148803436468, +1 (269) 555-3296 GB82 WEST 1234 5698 7654 32"
    assert spans(text) == [("email", "a.b@c.org"), ("ip", "10.0.0.1"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (269) 555-3296"),
                           ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert spans("call 269-555-3296") and not spans("order 269-555-3296") and not spans("9" * 50_000)


def test_account_numbers_before_other_words():
    # Published example numbers, in sentences made up for this test.
    accounts = ["BE68 5390 0754 7034", "ES9121000418450200051332", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947",
                "MT84MALT011000012345MTLCAST001S", "DE89 3704 0044 0532 0130 00"]
    for account in accounts:
        for text in ("{}", "to {} BIC GEBABEBB", "{} EUR", "{} 1234 5", "{}.", "DE00 {} AB12", "{} {} EUR"):
            found = [(k, text.format(account, account)[a:b]) for k, a, b, _ in personal_data.find_spans(text.format(account, account), personal_data.WEIGHED)]
            assert found == [("iban", account)] * text.count("{}"), text
    assert not personal_data.find_spans("BE69 5390 0754 7034 BIC, ZZ68 5390 0754 7034", personal_data.WEIGHED)


def test_languages_of_held_out_texts(spark, empty):
    rng = random.Random(5)
    letters = {"aa": "abcde", "bb": "defgh"}
    rows = [(i, sentence(rng, 30, letters[x]), x) for i in range(200) for x in [("aa", "bb")[i % 2]]]
    models = language_id.train_models([(x, t) for _, t, x in rows[:100]])
    odd = [(900, None, "aa"), (901, "12 .,", "aa"), (902, sentence(rng, 60, "xyzw"), "aa")]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(rows[100:] + odd, "doc_id long, text string, lang string"), models).collect()}
    assert np.mean([found[i].lang_pred == x for i, _, x in rows[100:]]) > 0.98
    assert [found[i].lang_pred for i in (900, 901)] == ["und", "und"] and all(found[i].rejected for i in (900, 901, 902))
    assert language_id.identify(empty, language_id.train_models([])).count() == 0


def test_identifying_twice_replaces_the_columns(spark):
    rows = spark.createDataFrame([(1, "abc abc", "clash", 1)], "doc_id long, text string, score string, lang long")
    models = language_id.train_models([("aa", "abc abd")] * 9)
    once = language_id.identify(rows, models)
    assert rows.columns == ["doc_id", "text", "score", "lang"] and once.columns == ["doc_id", "text", "lang", "lang_pred", "score", "rejected"]
    assert language_id.identify(once, models).collect() == once.collect()


def test_long_labelled_texts_are_passed_over(spark):
    rows = [(i, "a" * (30_000 if i % 10 else 5), "aa") for i in range(5000)]
    sample = language_id.labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 400)
    assert len(sample) == 400 and all(text == "aaaaa" for _, text in sample)


def test_outliers_by_language_and_source(spark):
    """Texts full of symbols are rejected, in a source too small for estimates of its own too."""
    rng = random.Random(8)
    rows = []
    for i in range(330):
        text = sentence(rng, 80)
        rows.append((i, text if i % 40 else text.replace("a", "#$%"), "en", "small" if i >= 320 else "large"))
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i].n_symbols == sum(c in "#*$%&|<>" for c in text) for i, text, _, _ in rows)
    assert {i for i, r in found.items() if not r.kept} == {i for i in range(330) if i % 40 == 0}


def test_text_statistics(docs, empty):
    rows = {(r.doc_id, r.text) for r in docs.collect()}
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in rows:
        words = WORDS.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        many = {w for w in windows if windows.count(w) > 1} if len(windows) < 1000 else set(windows)
        covered = {k + j for k, w in enumerate(windows) if w in many for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality_rules.judge_quality(empty).count() == 0


def test_recall_of_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((3000, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.search(table, table.where("vec_id % 100 = 0")).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = []
    for q, near in found.items():
        scores = points @ points[q]
        scores[q] = -np.inf
        hits.append(len(near.keys() & set(np.argsort(-scores)[:20].tolist())) / 20)
        assert all(abs(points[v] @ points[q] - s) < 1e-9 for v, s in near.items())
    assert len(found) == 30 and np.mean(hits) >= 0.9


def test_windows_widen_to_the_first_width_that_is_enough():
    rng = np.random.default_rng(2)
    loose, centre = rng.standard_normal((1500, 16)), rng.standard_normal(16)
    points = np.vstack([loose, np.tile(loose[0], (600, 1)), centre + rng.standard_normal((600, 16)) / 50])
    lengths = np.sqrt((points ** 2).sum(axis=1))
    index = vector_search.CollisionIndex(points, lengths.max())
    scaled = points / lengths.max()
    values = np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))[:, None]]) @ index.directions
    queries = np.vstack([loose[:20], points[1500:1502], points[-2:]])
    for query, rows in zip(queries, index.candidates(queries), strict=True):
        at, width = query / np.sqrt((query ** 2).sum()) @ index.directions[:-1], index.width
        while len(near := np.flatnonzero((np.abs(values - at) <= width).sum(axis=1) >= 0.6 * 96)) < 400:
            width *= 1.3
        assert rows.tolist() == near.tolist()


def test_windows_are_laid_out_only_for_widths_that_matter(monkeypatch):
    points = np.random.default_rng(3).standard_normal((3000, 16))
    points /= np.sqrt((points ** 2).sum(axis=1))[:, None]
    index, widths = vector_search.CollisionIndex(points, 1.0), []
    lay_out = index.windows
    monkeypatch.setattr(index, "windows", lambda at, width: widths.append(width) or lay_out(at, width))
    assert len(list(index.candidates(points[:100]))) == 100
    assert len(widths) <= 5


def test_nearest_vectors_of_repeated_rows_and_ids(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 6)] + [1.0]) for i in range(60)]
    rows += [rows[0], rows[1], (2, rows[3][1]), (70, rows[4][1]), (None, rows[5][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.search(table, table.where("vec_id < 5 or vec_id is null"), 7).collect()
    expected = []
    for q in range(5):
        asked = {tuple(v) for i, v in rows if i == q}
        best = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i) for v in asked for i, w in rows if i not in (q, None))
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best[:7], 1)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.search(table.limit(0), table).count() == vector_search.search(table, table.limit(0)).count() == 0


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(1, "http://WWW.Bad.net/x.html?utm_source=a#b"), (2, "http://bad.net/y"), (3, "https://a.b.org/es/1"),
                                   (4, "https://org/x"), (5, None), (6, "no address"), (1, "http://bad.net/x/")], "page_id long, url string")
    listed = spark.createDataFrame([("bad.net/x",), (None,), ("bad.net/x",)], "address string")
    rules = [("allow", "org", "/"), ("block", "b.org", "/es/")]
    found = url_filter.judge_urls(pages, listed, rules)
    assert sorted((r.page_id, r.rule, r.verdict) for r in found.collect() if r.page_id != 5) == [
        (1, None, "block"), (1, None, "block"), (2, None, "allow"), (3, "b.org/es/", "block"), (4, "org/", "allow"), (6, None, "allow")]
    assert {r.verdict for r in url_filter.judge_urls(pages, listed.limit(0), []).collect()} == {"allow"}

