"""The stages of the corpus pipeline on odd rows. All texts are made up for these tests."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"aa": "abcde", "bb": "fghij"}


def clean_texts():
    """Different texts of three lines, half of them in each language."""
    rng = random.Random(8)
    return [(i, "\n".join(sentence(rng, 20, LETTERS[x]) for _ in range(3)), x, "s", None)
            for i in range(60) for x in [("aa", "bb")[i % 2]]]


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame(clean_texts(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def kept(stage, spark, docs):
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    return sorted(tuple(r) for r in out.collect())


def with_odd(spark, clean, *rows):
    return clean.unionByName(spark.createDataFrame(list(rows), SCHEMA))


def test_documents_without_a_known_language_go(spark, clean, none):
    rows = clean_texts()
    odd = [(100, None, "aa", None, None), (101, "", None, None, None), (102, "12 . 34", None, None, 7), (None, rows[0][1], None, None, None), rows[1]]
    found = kept(corpus_pipeline.known_language, spark, with_odd(spark, clean, *odd).where("doc_id is not null"))
    assert found == sorted([*rows, rows[1]])
    assert kept(corpus_pipeline.known_language, spark, none) == []


def test_later_passages_go_and_clean_documents_stay(spark, clean, none):
    rows = clean_texts()
    copy, more = (100, rows[0][1], "aa", None, None), (101, rows[1][1] + "\nand a line of its own", "bb", "s", 3)
    found = kept(corpus_pipeline.unrepeated_passages, spark, with_odd(spark, clean, copy, more, (102, None, None, None, None), (103, " \n", None, None, None)))
    assert [r[:4] for r in found if r[0] < 100] == [r[:4] for r in rows] and all(r[4] == len(r[1]) for r in found)
    assert [r[1].strip() for r in found if r[0] == 101] == ["and a line of its own"] and not [r for r in found if r[0] == 100]
    assert kept(corpus_pipeline.unrepeated_passages, spark, none) == []


def test_one_near_duplicate_stays(spark, clean, none):
    rows = clean_texts()
    near, other = (100, rows[0][1] + " once more", "aa", "s", None), (101, None, None, None, None)
    assert kept(corpus_pipeline.one_of_each_group, spark, with_odd(spark, clean, near, other)) == [*rows, other]
    assert kept(corpus_pipeline.one_of_each_group, spark, none) == []


def test_personal_data_is_masked(spark, clean, none):
    found = {r[0]: r[1] for r in kept(corpus_pipeline.without_personal_data, spark, with_odd(
        spark, clean, (100, "write to a.b@example.org today", None, None, None), (101, "", None, None, None)))}
    assert {i: found[i] for i in range(60)} == {r[0]: r[1] for r in clean_texts()}
    assert "example.org" not in found[100] and found[100].startswith("write to ") and found[100].endswith(" today") and found[101] == ""
    assert kept(corpus_pipeline.without_personal_data, spark, none) == []


def test_all_documents_are_packed(spark, clean, none):
    docs = with_odd(spark, clean, (100, None, None, None, None))
    assert {r.doc_id for r in corpus_pipeline.packed_sequences(spark, docs, "").collect()} == {r.doc_id for r in docs.collect()}
    assert corpus_pipeline.packed_sequences(spark, none, "").count() == 0


def test_stages_run_one_after_another(spark, clean, tmp_path):
    clean.unionByName(clean).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(60))
