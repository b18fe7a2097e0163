import re

import pytest

from chatdesk.llm.source_mix import mix_sources, repeat_for_mix

SCHEMA = "doc_id long, text string, source string, target string, copies int"


def brute_targets(sizes, weights, cap):
    """Raise all targets in proportion to their weights, fixing those that reach their cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        if not free:
            return fixed
        level = (total - sum(fixed.values())) / sum(w[s] for s in free)
        over = [s for s in free if w[s] * level > cap * sizes[s] + 1e-9]
        if not over:
            return fixed | {s: w[s] * level for s in free}
        fixed |= {s: cap * sizes[s] for s in over}


def rows_of(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 1) for i, t, s in rows], SCHEMA)


@pytest.mark.parametrize("sources", [["a", "b", "c", None], ["big"] * 30 + ["é", "z", "Z", None]])
def test_takes_each_source_to_its_target(spark, sources):
    rows = [(i, "w " * (i * 7 % 23), sources[i % len(sources)]) for i in range(400)]
    rows += [(400, None, "a"), (401, "", None), (402, "long " * 5000, sources[0]), (403, "", "empty")]
    got = mix_sources(rows_of(spark, rows)).collect()
    source = {i: s for i, _, s in rows}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    sizes = {s: sum(size[i] for i in source if source[i] == s) for s in set(source.values())}
    want = brute_targets(sizes, (1, 2, 3), 3)
    assert len(got) == len(rows)
    for r in got:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(want[source[r.doc_id]], abs=1e-6)
        assert 0 <= r.taken <= 3 * r.size
    for s in sizes:
        assert sum(r.taken for r in got if source[r.doc_id] == s) == pytest.approx(want[s], abs=1)


def test_agrees_between_runs_and_partitions(spark):
    rows = rows_of(spark, [(i, "w " * (i % 9), f"s{i % 4}") for i in range(200)])
    assert sorted(mix_sources(rows).collect()) == sorted(mix_sources(rows.repartition(7)).collect())


def test_empty_and_wordless_tables(spark):
    assert mix_sources(rows_of(spark, [])).collect() == []
    assert [r.taken for r in mix_sources(rows_of(spark, [(1, None, None), (2, " ", "a")])).collect()] == [0, 0]


def test_repeated_rows_share_the_threshold(spark):
    got = mix_sources(rows_of(spark, [(1, "a b c d", "a")] * 3 + [(2, "a", "b")])).collect()
    assert sum(r.taken for r in got if r.doc_id == 1) <= 12 and len(got) == 4


def test_mixed_corpus_repeats_and_drops_whole_documents(spark):
    docs = rows_of(spark, [(i, f"text {i} " * 3, "a" if i < 90 else "b") for i in range(100)])
    mixed = repeat_for_mix(docs)
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert mixed.columns == docs.columns
    assert all(counts.get(i) == 3 for i in range(90, 100))
    assert 0 < sum(i in counts for i in range(90)) < 90
