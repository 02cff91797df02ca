"""The mix against targets and quotas computed step by step in plain Python."""

from collections import Counter, defaultdict

import pytest

from termlens.llm.mixing import _quotas, mix_sources, mixed_documents, source_targets


def shared_out(sizes, weights, most):
    """Targets by sharing again and again what exceeds the caps."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        total, given = sum(weight[s] for s in open_), left
        left = 0.0
        for s in list(open_):
            target[s] += given * weight[s] / total
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                open_.discard(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, None: 5}, {"a": 1, "b": 1, "c": 1}, {"x": 0, "y": 40, "": 4, "z": 900, "é": 3}, {"a": 0},
])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table).collect()}
    assert found == pytest.approx(shared_out(sizes, (1, 2, 3), 3))


def test_quotas_are_the_highest_quotients(spark):
    shares = {"a": 5300.0, "b": 2400.0, "c": 1800.0, "d": 480.0, "e": 20.0, "f": 0.0}
    cells = spark.createDataFrame([(0, s, int(v)) for s, v in shares.items()], "shard long, source string, shard_size long")
    targets = spark.createDataFrame([(s, int(v), v) for s, v in shares.items()], "source string, source_size long, target double")
    seats = dict.fromkeys(shares, 0)
    for _ in range(100):
        seats[max(shares, key=lambda s: shares[s] / (2 * seats[s] + 1))] += 1
    assert {r.source: r.quota for r in _quotas(cells, targets, 100).collect()} == seats


def test_mix_comes_near_its_targets(spark):
    # Made up: a source with most of the rows, a null one, repeated rows, one very long text.
    rows = [(i, "word " * (i % 50), "big" if i % 3 else ["s", "t", None][i % 9 // 3], "x") for i in range(3000)]
    rows += [(5, "same text here", "big", "x")] * 300 + [(None, None, "s", "x"), (9999, "long " * 20000, "big", "x"), (3, "", "empty", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(4)
    found = mix_sources(docs, ["doc_id", "source"], shard_words=20_000).collect()
    assert len(found) == len(rows)
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.row.source] += r.taken
        target[r.row.source] = r.target
    assert taken == pytest.approx(target, rel=0.02)
    again = mix_sources(docs.repartition(7), ["doc_id", "source"], shard_words=20_000).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    mixed = mixed_documents(docs, shard_words=20_000)
    assert mixed.columns == docs.columns
    # Only whole documents come out, each as often as it is taken, rounded up or down.
    copies = Counter((r.doc_id, r.text, r.source, r.size) for r in mixed.collect())
    assert copies.keys() <= set(rows)
    exact = defaultdict(float)
    for r in found:
        exact[r.row.doc_id, r.row.source] += r.taken / max(1, r.size)
    for (doc_id, _, source, _), n in copies.items():
        times = rows.count((doc_id, "same text here", "big", "x")) if doc_id == 5 else 1
        assert abs(n - exact[doc_id, source]) < times + 1
    assert mix_sources(docs.limit(0), ["doc_id"]).count() == 0
