import hashlib
import random

from pyspark.sql import functions as F

from chatdesk.llm import paragraph_sketch as sketches


def test_differences_are_recovered_exactly(spark):
    rng = random.Random(5)
    pairs = [([], []), ([1], []), ([1], [1])]
    for n in (3, 20, 300, 3000):
        pool = rng.sample(range(10**9), 2 * n)
        pairs.append((pool[: n + n // 2], pool[n // 2 :]))
    lines = lambda own: "start\n" + "\n".join(f"line {x}" for x in own)
    table = spark.createDataFrame([(lines(a), lines(b)) for a, b in pairs], "a string, b string")
    own, other = F.col("own"), F.col("other")
    digests = table.select(sketches.paragraph_digests(F.col("a")).alias("own"), sketches.paragraph_digests(F.col("b")).alias("other"))
    dealt = digests.withColumn("bits", sketches.sketch_bits(own)).select(
        "*", *[sketches.text_sketch(F.col(k), F.col("bits")).alias(f"{k}_cells") for k in ("own", "other")]
    )
    found = sketches.with_differences(dealt, "apart", "own", "other", "bits", ("own_cells", "other_cells")).select(
        F.array_sort(F.flatten("apart")).alias("found"),
        F.array_sort(F.concat(F.array_except(own, other), F.array_except(other, own))).alias("wanted"),
    ).collect()
    assert all(r.found == r.wanted for r in found)


def test_short_text_before_a_long_one_is_unlike_it(spark, tmp_path):
    lines = lambda name, n: "\n".join(f"{name} {x}" for x in range(n))
    rows = [(1, lines("short", 3)), (2, lines("long", 4000)), (3, lines("other", 3) + "\n" + lines("long", 4000))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.near_next for r in sketches.version_fingerprints(spark, str(tmp_path)).collect()}
    assert got[1] == 0 and got[3] == 0 and abs(got[2] - (1 - 3 / 8003)) < 1e-9


def test_lists_are_compared_where_sketches_stay_full(spark):
    own, other = F.sequence(F.lit(1), F.lit(20)), F.sequence(F.lit(11), F.lit(6000))
    digests = lambda numbers: sketches.paragraph_digests(F.array_join(F.transform(numbers, lambda x: x.cast("string")), "\n"))
    dealt = spark.range(1).select(digests(own).alias("own"), digests(other).alias("other"), F.lit(0).alias("bits")).select(
        "*", *[sketches.text_sketch(F.col(k), F.col("bits")).alias(f"{k}_cells") for k in ("own", "other")]
    )
    row = sketches.with_differences(dealt, "apart", "own", "other", "bits", ("own_cells", "other_cells")).first()
    assert set(row.apart[0]) == set(row.own) ^ set(row.other)


def test_versions_follow_ascending_ids(spark, tmp_path):
    rng = random.Random(3)
    text = lambda: " ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(rng.randint(0, 80)))
    rows = [(i * i, text()) for i in range(60)] + [(-5, None), (-4, ""), (99999, "last é one"), (7, "same text"), (8, "same text")]
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, next_text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in sketches.version_fingerprints(spark, str(tmp_path)).collect()}
    ordered = sorted((i, t or "") for i, t in rows)
    assert len(got) == len(rows)
    for (i, own), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1 and (got[i].near_edited == 1 or own != edited)
    assert got[7].fingerprint == got[8].fingerprint != got[99999].fingerprint and got[7].near_next == 1
