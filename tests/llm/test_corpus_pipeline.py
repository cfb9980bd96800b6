"""Each stage of the corpus pipeline on a few documents. All texts are made up."""

import random

import pytest

import corpus_pipeline

WORDS = {"en": "the of and that with from which were there because".split(), "de": "der die und nicht werden über schließlich zwischen".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rejected_id long, copies string, repeated_id int"


def prose(seed, n, lang="en"):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice("abcdefgh") * pick.randint(0, 2) for _ in range(n))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    texts = {k: prose(k, 60, "de" if k % 2 else "en") for k in range(1, 13)}
    texts |= {20: None, 21: "123 456 -- 789", 22: texts[2], 23: texts[3] + " ende", 24: f"{prose(50, 40)} {prose(99, 30)} {prose(51, 40)}", 25: prose(52, 40) + " password = hunter2222"}
    rows = [(k, text, None if text is None else "de" if k in (1, 3, 5, 7, 9, 11, 23) else "en", "ab"[k % 2], len(text or ""), 1, "own", 2) for k, text in texts.items()]
    rows += [rows[3], rows[3], (None, prose(60, 30), "en", "a", 9, 1, "own", 2)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(99, 30))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_drop_what_they_look_for(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    gone = {"language": {20, 21}, "near copies": {22, 23}, "benchmark leaks": {24}, "secrets": {25}}
    every = {row.doc_id for row in docs.collect()}
    for name, keep in corpus_pipeline.STAGES[:-1]:
        found = keep(spark, docs, data_dir)
        assert found.columns == docs.columns
        rows = found.collect()
        assert {row.doc_id for row in rows} == every - gone[name], name
        assert len(rows) == (len(every) if name == "near copies" else docs.count()) - len(gone[name]), name


def test_whole_pipeline(spark, data_dir):
    found = corpus_pipeline.run(spark, data_dir)
    rows = found.collect()
    assert found.columns == [*spark.read.parquet(f"{data_dir}/documents.parquet").columns, "mix_copies"]
    ids = [row.doc_id for row in rows]
    assert len(ids) == len(set(ids)) and set(ids) <= {None, *range(1, 13)}
    assert all(row.copies == "own" and row.mix_copies in (1, 2) for row in rows)
