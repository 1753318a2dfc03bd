"""Global ranks against a brute-force count, including a key on a third of the rows."""

from collections import Counter

from tidepool.operators.ordering import rank_by


def _expected(keys):
    counts = Counter(keys)
    ranks, seen = {}, 0
    for k in sorted(counts):
        ranks[k] = seen + 1
        seen += counts[k]
    return ranks


def test_ranks_with_a_hot_key(spark):
    keys = [7] * 100 + list(range(200)) + [3, 3, 250, -5, 7]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row long, k long")
    ranked = rank_by(df, "k", partitions=4)
    assert ranked.columns == ["row", "k", "rank"]
    got = ranked.collect()
    assert sorted(r.row for r in got) == list(range(len(keys)))
    expected = _expected(keys)
    assert all(r.rank == expected[r.k] for r in got)


def test_unique_keys_rank_by_position(spark):
    keys = [5, -1, 40, 12, 0, 99, 3]
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k long, label string")
    got = sorted((r.rank, r.k, r.label) for r in rank_by(df, "k", partitions=3, unique=True).collect())
    assert got == [(i + 1, k, str(k)) for i, k in enumerate(sorted(keys))]


def test_more_partitions_than_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k long")
    assert sorted((r.k, r.rank) for r in rank_by(df, "k", partitions=8).collect()) == [(1, 1), (1, 1), (2, 3)]
