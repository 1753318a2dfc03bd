"""Importance resampling against a plain version of its formulas."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from tidepool.llm import resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [(900, None), (901, ""), (902, " .,- "), (903, "One"), (904, "É2 é2, " * 12), (905, "same again " * 15), (905, "same again " * 15)]


def runs_of(text):
    words = WORD.findall((text or "").encode().lower())
    return len(words), words + [b" ".join(pair) for pair in zip(words, words[1:])]


def made_up(seed, count):
    rng = random.Random(seed)
    return ", ".join(rng.choice(["Sea", "tide", "pool", "crab", "ebb", "flow", "Ärmel", "x1"]) for _ in range(count))


def table(spark, rows):
    return spark.createDataFrame([(i, t, 0, 0.5) for i, t in rows], "doc_id long, text string, rank int, score double")


def expected(rows, target):
    documents = Counter(crc32(run) % 10_000 for _, text in rows for run in runs_of(text)[1])
    wanted = Counter(crc32(run) % 10_000 for text in target for run in runs_of(text)[1])
    all_documents, all_wanted = sum(documents.values()) + 10_000, sum(wanted.values()) + 10_000
    found = []
    for number, text in rows:
        words, runs = runs_of(text)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * all_documents / ((documents[b] + 1) * all_wanted)))
            for b in (crc32(run) % 10_000 for run in runs)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"7:{number}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        found.append([number, words, len(runs), weight, weight + noise, None])
    longer = sorted((row for row in found if row[1] >= 20), key=lambda row: (-row[4], row[0]))
    for rank, row in enumerate(longer[: len(longer) * 25 // 100], 1):
        row[5] = rank
    return sorted(map(tuple, found), key=str)


def test_weights_scores_and_ranks_equal_the_formulas(spark):
    rows = ODD + [(i, made_up(i % 50, 10 + i % 40)) for i in range(120)]
    target = ["tide pool, tide pool", None, "Crab flow"]
    found = resampling.resample(table(spark, rows), table(spark, list(enumerate(target))))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, target)


def test_documents_like_the_target_are_drawn_more_often(spark):
    rows = [(i, ("tide pool " if i % 2 else "dry desert ") * 15) for i in range(400)]
    found = resampling.resample(table(spark, rows), table(spark, [(0, "tide pool " * 50)]))
    drawn = [row.doc_id % 2 for row in found.where("rank IS NOT NULL").collect()]
    assert len(drawn) == 100 and sum(drawn) > 90


@pytest.mark.parametrize("longest", [1, 3])
def test_checksums_of_runs(longest):
    words = b"to be or not to be".split()
    runs = [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    assert resampling.checksums(words, longest) == [crc32(run) for run in runs]


def test_empty_tables_and_null_ids(spark):
    assert resampling.resample(table(spark, []), table(spark, [])).count() == 0
    assert resampling.resample(table(spark, [(None, "a b")]), table(spark, [])).first().n_words == 2
