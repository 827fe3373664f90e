"""The stages from raw documents to token ids, on a small made-up corpus whose columns
are named like those that the operators use themselves."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from lakeshore.session import materialize

CLASHING = ["_id", "_text", "_times", "_copy", "_n", "_odds", "_score", "document", "of", "times", "host", "first"]


def corpus(spark, root):
    dice = random.Random(2)
    words = ["".join(dice.choices("abcdefghij", k=5)) for _ in range(400)]
    texts = [" ".join(dice.choices(words, k=60)) + "." for _ in range(40)]
    shared = "\nthe same first line\nthe same second line"
    rows = [(i, text + (shared if i % 10 == 0 else ""), "en", f"s{i % 3}", 0) for i, text in enumerate(texts)]
    rows += [rows[5], (90, texts[7], "en", "s1", 0), (91, None, None, None, None), (92, "", "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns(
        {c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in CLASHING}
    ).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{root}/labels.parquet")
    return spark.read.parquet(f"{root}/documents.parquet"), texts


def test_stages_keep_columns_and_drop_copies(spark, lake_root):
    docs, texts = corpus(spark, lake_root)
    kept = materialize(corpus_pipeline.keep_good_documents(spark, docs, lake_root), "kept")
    assert kept.columns == docs.columns and kept.count() == docs.count()
    cleaned = materialize(corpus_pipeline.remove_repeated_lines(spark, kept, lake_root), "cleaned")
    assert cleaned.columns == docs.columns
    left = {r.doc_id: r for r in cleaned.collect()}
    assert "second line" in left[0].text and left[10].text == texts[10] and left[91].text is None
    assert all(left[i][c] == f"{c}{i}" for i in (0, 10, 91) for c in CLASHING)
    single = corpus_pipeline.keep_one_of_each_group(spark, cleaned, lake_root)
    assert sorted(r.doc_id for r in single.collect()) == [*range(40), 91]
    mixed = corpus_pipeline.mix_sources(spark, single, lake_root)
    assert mixed.columns == docs.columns
    assert all(r["_id"] == f"_id{r.doc_id}" for r in mixed.collect())


def test_the_whole_run_gives_token_ids(spark, lake_root):
    docs, _ = corpus(spark, lake_root)
    rows = corpus_pipeline.run(spark, lake_root).collect()
    assert {r.doc_id for r in rows} <= set(range(41)) and len(rows) > 20
    assert all(r.n_tokens == len(r.ids) > 50 for r in rows)
