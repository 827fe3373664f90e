"""Text operators against plain definitions, on small rows made up for the tests."""

import hashlib
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import (byte_bpe, line_chunks, mixing, passages, quality_model, quality_rules,
                           secrets, simhash)
from lakeshore.llm.hot_keys import look_up
from lakeshore.llm.words import words_of

SCHEMA = "doc_id bigint, text string, source string, lang string, size string, n_chars bigint"


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(7)
    vocabulary = ["".join(dice.choices("aeiounst", k=dice.randint(1, 10))) for _ in range(400)]
    passage = " ".join(dice.choices(vocabulary, k=60))
    rows = [None, "", " \n\t ", "one", passage, passage, "word " * 90, "née 日本 😀\x1fa b"]
    for _ in range(40):
        body = ["\n".join(" ".join(dice.choices(vocabulary, k=9)) + "." for _ in range(8))]
        if dice.random() < 0.4:
            body.insert(dice.randint(0, 1), passage)
        rows.append(" ".join(body))
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "en", "clash", 1)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_ids_follow_the_merge_rule_and_decode_to_the_text(spark, docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    bpe = byte_bpe.ByteBpe(spark)
    encoder = byte_bpe.encoder_of(bpe.ranks.value)
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN,
                                 mergeable_ranks=encoder.ranks, special_tokens={})
    rows = (docs.select("doc_id", bpe.encode(docs.text).alias("ids"))
            .select("*", bpe.decode("ids").alias("back"))
            .join(docs.select("doc_id", bpe.round_trip(docs.text).alias("trip")), "doc_id")
            .collect())
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == expected.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
        assert tuple(row.trip) == (len(row.ids), *(hashlib.sha256(data).hexdigest() for data in (
            " ".join(map(str, row.ids)).encode(), text.encode())))


def test_an_edited_text_gets_the_table_of_a_new_one(spark):
    encoder = byte_bpe.encoder_of(byte_bpe.ByteBpe(spark).ranks.value)
    dice = random.Random(3)
    for _ in range(500):
        text = "".join(dice.choices("ab '\n 1é!rethin", k=dice.randrange(40)))
        a, b = sorted(dice.choices(range(len(text) + 1), k=2))
        new = text[:a] + "".join(dice.choices("ab \n'", k=3)) + text[b:]
        table = encoder.last_tokens(new)
        assert encoder.update(text, encoder.last_tokens(text), new) == table
        assert encoder.read_ids(table) == encoder.encode(new)


def test_exactly_the_repeated_windows_are_removed(docs, texts):
    words = [words_of(text) for text in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    for row in passages.remove_repeats(docs).collect():
        w = words[row.doc_id]
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1
                for k in range(i, i + 35)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)


def test_fingerprints_within_two_bits_are_linked(spark, docs, texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint_of(text) for i, text in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints
                        if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: r.component_id for i, r in rows.items()} == group
    assert all(r.fingerprint % (1 << 64) == prints[i] for i, r in rows.items())


def test_later_copies_of_several_lines_go_and_single_lines_stay(spark):
    lines = [f"Line number {i} of a page made up here." for i in range(40)]
    page = "\n".join(lines)
    rows = [(1, page), (2, "A new start.\n" + page + "\nAnd an end."), (3, lines[3]), (4, None)]
    out = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (out[1].text, out[3].text, out[4].text) == (page, lines[3], None)
    assert out[2].n_removed_lines > 25
    assert out[2].text.startswith("A new start.") and out[2].text.endswith("And an end.")


def test_chunks_of_lines_hold_their_cuts_when_lines_are_put_in(spark):
    lines = [f"Line {i} of a text made up here." for i in range(60)]
    texts = ["\n".join(lines), "\n".join([*lines[:20], "A new line.", *lines[20:]])]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        line_chunks.chunks_of(F.col("text")).alias("chunks")).collect()
    one, other = ([c.text for c in r.chunks] for r in rows)
    for text, chunks in zip(texts, (one, other), strict=True):
        assert "\n".join(chunks) == text and all("\n" in c for c in chunks) and len(chunks) > 12
    assert len(set(one) - set(other)) <= 3


def test_rows_of_a_hot_key_are_found_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("lakeshore.llm.hot_keys.HOT_PART", 3)
    rows = spark.createDataFrame([(i, 7 if i % 2 else i) for i in range(200)], "id bigint, key bigint")
    counted = rows.where("key < 100").groupBy("key").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("n"))
    found = look_up(rows, counted, "key", F.xxhash64("id")).collect()
    assert len(found) == 200
    for row in found:
        least = {7: 1}.get(row.key, row.key if row.key < 100 else None)
        assert (row.found and row.found.least) == least


def test_chunks_with_equal_hashes_but_other_texts_are_no_copies(spark):
    chunks = spark.createDataFrame(
        [(1, "a\nb", 1), (1, "a\nb", 2), (2, "c\nd", 3), (2, "e\nf", 4), (3, "g\nh", 5)],
        "code bigint, text string, place int").withColumn("pairs", F.array(F.lit(1), F.lit(2)))
    assert [tuple(r) for r in line_chunks.repeated_chunks(chunks).collect()] == [(1, 1, 2)]


def test_every_two_lines_that_stood_together_before_are_removed(spark):
    dice = random.Random(4)
    rows = [(i or None, "\n".join(dice.choice(["", " \t", f"line {dice.randrange(25)}"])
                                  for _ in range(dice.randrange(20)))) for i in range(60)]
    out = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(
        spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()}
    first = {}
    for i, text in rows:
        lines = [line for line in text.split("\n") if line.strip()]
        gone = set()
        for k in range(1, len(lines)):
            doc, at = first.setdefault((lines[k - 1], lines[k]), (i, k))
            if doc != i or k > at + 1:
                gone |= {k - 1, k}
        assert out[i].n_removed_lines == len(gone)
        assert [line for line in out[i].text.split("\n") if line.strip()] == [
            line for k, line in enumerate(lines) if k not in gone]
        assert gone or out[i].text == text


def test_the_mix_meets_its_targets(docs, texts):
    rows = mixing.plan_mix(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    total = sum(len(words_of(t)) for t in texts)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= mixing.BLOCK_WORDS
    assert all(0 <= r.taken <= 3 * r.size and r.size == len(words_of(texts[r.doc_id]))
               for r in rows)
    assert sorted(map(tuple, rows), key=str) == sorted(
        map(tuple, mixing.plan_mix(docs).collect()), key=str)


def test_long_documents_are_mixed_at_the_rate_of_their_source(spark):
    rows = [(i, "a", 60_000) for i in range(60)]
    rows += [(i, "bc"[i % 2], 1_000) for i in range(60, 1860)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int").selectExpr(
        "doc_id", "source", "n", "repeat('word ', n) AS text")
    target = {r.source: r.target for r in mixing.plan_mix(docs).collect()}
    mixed = {r.source: r.n for r in mixing.mix_documents(docs).groupBy("source").agg(
        {"n": "sum"}).toDF("source", "n").collect()}
    assert all(mixed[s] == pytest.approx(target[s], rel=0.25) for s in target), (mixed, target)


def test_random_strings_are_found_beside_known_shapes(spark):
    # All secrets here are made up for the test.
    dice = random.Random(5)
    prose = [" ".join("".join(dice.choices("etaoinshr", k=6)) for _ in range(30)) for _ in range(300)]
    keys = ["".join(dice.choices(string.ascii_letters + string.digits, k=40)) for _ in range(300)]
    rows = [(i, f"{p} {k} {p}") for i, (p, k) in enumerate(zip(prose, keys, strict=True))]
    rows += [(1000, 'password = "abcd1234" token: short'), (1001, None)]
    out = {r.doc_id: r.spans for r in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    random_kind = secrets.KINDS.index("random")
    assert sum(any(s["kind"] == random_kind for s in out[i]) for i in range(300)) > 200
    assert [tuple(s) for s in out[1000]] == [(0, 0, 20)]
    assert out[1001] == []


def test_few_random_strings_are_found_among_many_ordinary_ones(spark):
    # All secrets here are made up for the test.
    dice = random.Random(6)
    vocabulary = ["".join(dice.choices("eeettaaooiinnsshhrrdlucmfw", k=dice.randint(2, 9)))
                  for _ in range(3000)]
    rows = []
    for i in range(3000):
        words = [w.title() if dice.random() < 0.1 else w for w in dice.choices(vocabulary, k=60)]
        path = dice.choice("/-_").join(dice.choices(vocabulary, k=dice.randint(8, 14)))
        rows.append((i, " ".join([*words, path])))
    for i in range(5):
        key = "".join(dice.choices(string.ascii_letters + string.digits, k=48))
        rows.append((3000 + i, f"the key {key} is new"))
    found = {r.doc_id for r in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect() if r.spans}
    assert len(found & set(range(3000, 3005))) >= 3
    assert len(found & set(range(3000))) <= 1


def test_every_ordinary_word_begins_a_decoy(spark):
    # Invented words, some with capitals and digits.
    dice = random.Random(8)
    texts = [" ".join("".join(dice.choices("etaoinETAOIN0123xyz", k=dice.randint(1, 9))) for _ in range(n))
             for n in (0, 3, 40, 400)]
    counts = secrets.decoys_of(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"), [0, 7])
    for size, length in ((0, 20), (7, 48)):
        for j, joint in enumerate(secrets.JOINTS):
            wanted = np.zeros(secrets.SCORE_STEPS + 1, dtype=int)
            for words in map(str.split, texts):
                for i in range(len(words)):
                    piece = (joint.join(words[i:]) + joint)[:length]
                    if len(piece) == length:
                        wanted[secrets.scores(np.frombuffer(piece.encode(), dtype=np.uint8)[None])[0]] += 1
            assert counts[size, j].tolist() == wanted.tolist()


def test_rules_judge_the_whole_text_and_then_what_is_left(docs, texts):
    rows = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    assert rows[6].n_repeat_words == 90 and rows[6].base_failed and not rows[6].kept
    assert rows[0].n_words == 0 and rows[0].base_failed
    assert rows[10].kept and rows[10].cleaned == texts[10]
    menu = "\n".join("Home | News | About | Contact | Help" for _ in range(3))
    good = " ".join(f"word{i}" for i in range(60))
    assert quality_rules.judge(f"{good}\n{menu}")[8] == good
    bars = " | ".join(f"item{i}" for i in range(60))
    assert not quality_rules.judge(bars)[6]


def test_unseen_documents_are_judged_like_the_labelled_ones(spark):
    dice = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(dice.choices("etaoinshr", k=dice.randint(2, 8))) for _ in range(60)]
        good = dice.random() < 0.7
        rows.append((i, " ".join(words) + "." if good else "$$ ".join(words), None, "en", "x", 1))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = quality_model.train(docs, spark.createDataFrame(labels[:300], "doc_id long, quality int"))
    judged = {r.doc_id: r.quality_score for r in quality_model.judge(docs, model).collect()}
    held_out = [(judged[i] >= 0.5) == bool(good) for i, good in labels[300:]]
    assert len(judged) == 600 and sum(held_out) / len(held_out) > 0.97


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for found in (passages.remove_repeats(empty), simhash.near_duplicates(empty),
                  line_chunks.remove_repeated_chunks(empty), mixing.plan_mix(empty),
                  secrets.find_secrets(empty), quality_rules.apply_rules(empty),
                  quality_model.judge(empty, quality_model.train(empty, labels))):
        assert found.collect() == []
