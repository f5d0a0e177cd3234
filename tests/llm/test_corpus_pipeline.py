"""Every stage on documents with repeated, NULL and shared ids, made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "kept") for i, t in rows], SCHEMA)


def _left(df):
    assert {r.score for r in df.select("score").collect()} <= {"kept"}
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(1)
    a, b, c = (_text(rng, 100) for _ in range(3))
    near = b + " more"
    rows = [(1, a), (1, a), (3, a), (None, a), (5, a), (5, b), (7, near), (None, c), (None, c), (8, None), (8, None), (9, "")]
    got = _left(corpus_pipeline.drop_near_duplicates(spark, _docs(spark, rows), ""))
    assert got == sorted([(1, a), (5, b), (None, c), (8, None), (8, None), (9, "")], key=repr)


def test_repeated_lines_go_but_documents_without_words_stay(spark):
    rng = random.Random(2)
    line, own = _text(rng, 12), _text(rng, 12)
    rows = [(1, line), (2, line), (3, f"{own}\n{line}"), (4, None), (5, " "), (5, " ")]
    df = corpus_pipeline.drop_repeated_lines(spark, _docs(spark, rows), "")
    assert _left(df) == sorted([(1, line), (3, own), (4, None), (5, " "), (5, " ")], key=repr)
    assert df.where("doc_id = 3").first().n_chars == len(own)


def test_toxic_and_contaminated_documents_go(spark, tmp_dir):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(200):
        words = _text(rng, 60).split()
        if i % 2:
            words[10] = words[40] = "zwoxq" + rng.choice("abc")  # a made-up toxic word
        rows.append((i, " ".join(words)))
        labels.append((i, i % 2))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    item = " ".join(rows[0][1].split()[20:50])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    odd = [(None, rows[2][1]), (2, rows[2][1]), (300, None)]
    got = _left(corpus_pipeline.drop_toxic(spark, _docs(spark, rows + odd), tmp_dir))
    assert len(set(got) ^ {r for r in rows + odd if r[0] is None or r[0] % 2 == 0}) <= 4
    got = _left(corpus_pipeline.drop_contaminated(spark, _docs(spark, rows + odd), tmp_dir))
    assert got == sorted(rows[1:] + odd, key=repr)


@pytest.mark.parametrize("stage", ["drop_repeated_lines", "drop_near_duplicates", "pack_sequences"])
def test_empty_tables_pass(spark, stage):
    docs = _docs(spark, []).where(F.lit(True))
    assert getattr(corpus_pipeline, stage)(spark, docs, "").count() == 0
