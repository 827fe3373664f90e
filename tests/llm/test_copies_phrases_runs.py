"""Exact copies, phrases and periodic runs against plain definitions, on rows made up
for the tests: NULLs, empty and long texts, repeated rows, clashing extra columns."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeshore.llm import exact_copies, periodic_runs, phrases, queries
from lakeshore.llm.words import words_of

SCHEMA = "doc_id bigint, text string, lang string, n bigint, place string, digest string"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, 1, "x", "y") for i, text, lang in rows],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(11)
    vocabulary = ["of", "the", "The", "a", "née", "ÉTÉ", "\x1fodd"] + [
        "".join(dice.choices("aeiounst", k=dice.randint(2, 5))) for _ in range(25)]
    rows = [(0, None, "en"), (1, "", None), (2, " \n\t.", "en"), (3, "word " * 3000, "en"),
            (4, "New York city! " * 40, None), (None, "Alone.", "en")]
    for i in range(5, 160):
        words = dice.choices(vocabulary, k=dice.randint(1, 90))
        if dice.random() < 0.4:
            words += dice.choices(vocabulary, k=dice.randint(1, 6)) * dice.randint(2, 30)
        rows.append((i, "".join(w + dice.choice([" "] * 9 + [". ", "\n", "\t"]) for w in words),
                     dice.choice(["en", "en", "fr", None])))
    rows += [(i + 1000, text.upper(), lang) for i, text, lang in rows[5:] if text and i and i % 3 == 0]
    return rows + [rows[3], rows[20], rows[20]]


def test_the_greatest_id_of_equal_texts_stays_once(spark, rows):
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[(text or "").encode().lower()].append(i)
    found = exact_copies.find_copies(table(spark, rows)).collect()
    expected = Counter((i, max((x for x in ids if x is not None), default=None), len(ids),
                        hashlib.sha256(text).digest()) for text, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in found) == expected
    kept = Counter(bytes(r.digest) for r in found if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_golomb_codes_give_the_numbers_back():
    dice = np.random.default_rng(2)
    for top, n in [(5, 5), (1 << 40, 1), (1 << 40, 3000), (4000, 3000), (1, 1)]:
        numbers = np.unique(dice.integers(0, top, n))
        low_bits, high, low = exact_copies.golomb(numbers)
        assert (exact_copies.degolomb(len(numbers), low_bits, high, low) == numbers).all()
    assert len(high) + len(low) <= 4


def test_phrases_score_as_defined(spark, rows):
    found = Counter()
    for _, text, lang in rows:
        for sentence in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = [w for w in re.split(rb"[ \t]", sentence) if w]
            for k in range(1, 4):
                found.update((lang or "und", *words[i:i + k]) for i in range(len(words) - k + 1))
    total = Counter()
    for (lang, *words), n in found.items():
        total[lang] += n if len(words) == 1 else 0
    around = Counter()
    for (lang, *words), n in found.items():
        if len(words) == 3 and n >= 10:
            for part in (words[:2], words[1:]):
                around[lang, *part] = max(around[lang, *part], n)
    expected = defaultdict(list)
    for (lang, *words), a in found.items():
        if len(words) > 1 and a >= 10 and 100 * around[lang, *words] < 50 * a:
            score, _, left, right = min(
                (1_000_000 * a * a // (found[lang, *words[:k]] * found[lang, *words[k:]]), k,
                 found[lang, *words[:k]], found[lang, *words[k:]]) for k in range(1, len(words)))
            expected[lang].append((-score, -a, b" ".join(words), left, right, total[lang]))
    answer = phrases.collocations(table(spark, rows), top=40).collect()
    assert sorted((r.lang, r["rank"], -r.score, -r.a, r.phrase.encode(), r.l, r.r, r.n)
                  for r in answer) == sorted(
        (lang, i + 1, *row) for lang, mine in expected.items() for i, row in enumerate(
            sorted(mine)[:40]))


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3 * 10**12 + 1, 7 * 10**13 + 3, 3 * 10**12 + 2
    row = spark.range(1).selectExpr(f"{a}L as a", f"{left}L as l", f"{right}L as r")
    assert row.select(phrases.exact_score()).first()[0] == 1_000_000 * a * a // (left * right)


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((s, m, q) for (s, m), q in found.items())


def test_every_run_is_found_with_its_smallest_period(spark, rows):
    digests = {r.doc_id: r for r in queries.run_report(table(spark, rows)).collect()}
    for row in periodic_runs.find_runs(table(spark, rows)).collect():
        text = next(t for i, t, _ in rows if i == row.doc_id)
        words = words_of(text)
        runs = plain_runs(words)
        gone = {k for s, m, q in runs for k in range(s + q, s + m)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.kept.encode() == kept
        report = digests[row.doc_id]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0]), default=(None,) * 3)
        assert (report.n_runs, report.start, report.length, report.period) == (len(runs), *best)
        assert report.exponent_milli == (runs and 1000 * best[1] // best[2] or None)
        assert report.runs_sha256 == hashlib.sha256(
            "".join(f"{s},{m},{q}\n" for s, m, q in runs).encode()).hexdigest()
        assert report.collapsed_sha256 == hashlib.sha256(kept).hexdigest()


def test_long_texts_are_searched_in_blocks(monkeypatch):
    dice = random.Random(1)
    monkeypatch.setattr(periodic_runs, "SHARED_GRID_WORDS", 0)
    monkeypatch.setattr(periodic_runs, "GRID_BLOCK", 50)
    for _ in range(300):
        words = [w for _ in range(dice.randint(1, 5)) for w in
                 dice.choices(range(1, 4), k=dice.randint(1, 15)) * dice.randint(1, 9)]
        assert list(map(tuple, periodic_runs.runs_of(np.array(words)).tolist())) == plain_runs(words)


def test_empty_tables_have_no_copies_phrases_or_runs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for found in (exact_copies.find_copies(empty), phrases.collocations(empty),
                  periodic_runs.find_runs(empty), queries.run_report(empty)):
        assert found.collect() == []
