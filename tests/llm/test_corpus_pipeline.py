"""Each stage of the corpus pipeline on small texts made up for these tests."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the of and to in that it was for on are with as his they at be this from have".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()


def prose(rng, words, n=60):
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", "n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return [prose(rng, ENGLISH if i % 2 else GERMAN) for i in range(40)]


def table(spark, texts, lang=None):
    rows = [(i, x, lang[i] if lang else None, "made up", len(x) if x is not None else None)
            for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def kept(found):
    assert found.columns == list(pipeline.COLUMNS)
    return {r.doc_id: r.text for r in found.collect()}


def test_texts_without_language_go(spark, texts):
    odd = [None, "", "12 34 !?"]
    lang = ["en" if i % 2 else "de" for i in range(40)] + [None] * 3
    found = kept(pipeline.keep_known_languages(spark, table(spark, texts + odd, lang), ""))
    assert found == dict(enumerate(texts))


def test_without_labels_all_texts_stay(spark, texts):
    assert kept(pipeline.keep_known_languages(spark, table(spark, [*texts, None]), "")) == dict(
        enumerate([*texts, None]))


def test_repeated_lines_go_and_lengths_follow(spark, texts):
    shared = texts[0] + "\n" + texts[1]
    docs = table(spark, [shared, "own line\n" + shared, shared, None, ""])
    found = pipeline.drop_repeated_lines(spark, docs, "")
    assert kept(found) == {0: shared, 1: "own line", 3: None, 4: ""}
    assert found.where("doc_id = 1").first().n_chars == len("own line")


def test_one_of_each_group_stays(spark, texts):
    edited = texts[3].rsplit(" ", 2)[0] + " other end"
    docs = table(spark, [texts[3], texts[5], edited, texts[3].upper(), None, None])
    assert kept(pipeline.keep_one_of_near_duplicates(spark, docs, "")) == {
        0: texts[3], 1: texts[5], 4: None, 5: None}


def test_texts_with_benchmark_passages_go(spark, texts, workdir):
    items = spark.createDataFrame([(1, texts[7]), (2, None)], "item_id long, text string")
    items.write.parquet(f"{workdir}/benchmark.parquet")
    docs = table(spark, [texts[8], "before " + " ".join(texts[7].split()[5:20]) + " after", None])
    assert kept(pipeline.drop_benchmark_leaks(spark, docs, workdir)) == {0: texts[8], 2: None}


def test_whole_run_packs_what_is_left(spark, texts, workdir):
    lang = ["en" if i % 2 else "de" for i in range(40)]
    table(spark, [*texts, texts[0], None], [*lang, "de", None]).write.parquet(f"{workdir}/documents.parquet")
    (spark.createDataFrame([(1, texts[9])], "item_id long, text string")
     .write.parquet(f"{workdir}/benchmark.parquet"))
    found = pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in found} == set(range(40)) - {9}
    assert all(len(r.ids) == r.length for r in found)
    for doc_id in (0, 20):
        mine = [r for r in found if r.doc_id == doc_id]
        assert sum(r.length for r in mine) == mine[0].doc_tokens
