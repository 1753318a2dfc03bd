"""Merkle manifests against a tree built in plain Python."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tidepool.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def path(levels, place):
    """The digests before and after each node on the way up."""
    for level in levels[:-1]:
        start = place - place % 8
        yield level[start:place], level[place + 1 : start + 8]
        place //= 8


def expected(rows):
    rows = sorted(rows, key=lambda row: (row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0, row[2], row[3]))
    groups = [list(members) for _, members in groupby(rows, key=lambda row: row[1])]
    trees = [tree([row[2] for row in members]) for members in groups]
    top = tree([levels[-1][0] for levels in trees])
    for number, members in enumerate(groups):
        for place, (doc_id, _, leaf, folded) in enumerate(members):
            steps = [*path(trees[number], place), *path(top, number)]
            for before, after in steps:
                folded = digest(*before, folded, *after)
            siblings = "".join(other for before, after in steps for other in before + after)
            yield doc_id, leaf, trees[number][-1][0], top[-1][0], siblings, folded, folded == top[-1][0]


def leaf_rows(sizes):
    rows = []
    for group, size in sizes.items():
        for number in range(size):
            leaf = digest(f"{group}{number}")
            rows.append((len(rows) * 7 % 1009, group, leaf, leaf if number % 3 else digest("changed", leaf)))
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 1},
        {"a": 1, None: 1, "b": 9},
        {"a": 8, "é": 65, "z": 600, "": 3, None: 17},
        {f"g{i}": 1 + i % 10 for i in range(70)},
    ],
)
def test_every_row_climbs_to_the_root(spark, sizes):
    rows = leaf_rows(sizes)
    table = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, group string, leaf string, received string, tree int")
    limit = spark.conf.get(manifest.ROW_LIMIT)
    found = manifest.verify(table)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))
    assert spark.conf.get(manifest.ROW_LIMIT) == limit


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    leaf = digest("x")
    rows = [(None, None, leaf, leaf), (5, "a", leaf, leaf), (5, "a", leaf, leaf)]
    schema = "doc_id long, group string, leaf string, received string"
    found = manifest.verify(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)
    assert manifest.verify(spark.createDataFrame([], schema)).count() == 0


def test_field_digests_tell_nulls_from_texts(spark):
    rows = spark.createDataFrame([(1, "é"), (1, None), (None, "-")], "n long, text string")
    found = [row[0] for row in rows.select(manifest.digest([F.col("n"), F.col("text")])).collect()]
    assert found == [digest("1:1", "2:é"), digest("1:1", "-"), digest("-", "1:-")]
