import numpy as np

from chatdesk.llm.permutation_index import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, queries, count=5):
    usable = {i: np.array(v, np.float64) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for q in queries:
        if q in usable:
            cosine = lambda v: float((v * usable[q]).sum() / np.sqrt((v * v).sum()) / np.sqrt((usable[q] ** 2).sum()))
            near = sorted((-round(cosine(v), 12), i) for i, v in usable.items() if i != q)
            found[q] = [i for _, i in near[:count]]
    return found


def collect(table):
    found = {}
    for r in sorted(table.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(found[r.query_id])
    return found


def test_odd_vectors_and_ties(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(60)]
    rows += [(i, rows[0][1]) for i in range(100, 130)]
    rows += [(200, None), (201, [0.0] * 8), (202, [None] + [1.0] * 7), (203, [float("nan")] + [1.0] * 7), (204, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    assert collect(nearest_vectors(table, table)) == brute(rows, [i for i, _ in rows])
    few = table.where("vec_id < 3")
    assert {len(x) for x in collect(nearest_vectors(few, few)).values()} == {2}
    assert nearest_vectors(table.limit(0), table.limit(0)).collect() == []


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(10, 32))
    rows = [(i, (centres[i % 10] + rng.normal(size=32)).astype(np.float32).tolist()) for i in range(12_000)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = collect(nearest_vectors(table, table.where("vec_id % 100 = 0")))
    want = brute(rows, range(0, 12_000, 100))
    assert sum(len(set(got[q]) & set(want[q])) for q in want) / (5 * len(want)) >= 0.95


def test_repeated_rows_count_once(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(30)]
    near = (50, [x + 1e-3 for x in rows[0][1]])
    vectors = spark.createDataFrame(rows + [near] * 8, "vec_id long, embedding array<double>")
    got = nearest_vectors(vectors, vectors.where("vec_id = 0")).collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5] and len({r.vec_id for r in got}) == 5 and got[0].vec_id == 50
