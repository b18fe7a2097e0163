"""Cuts against a line-by-line reading of the text, and exact round trips."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from chatdesk.llm.fill_in_middle import Layout, fill_in_middle, restored

TEXTS = [
    "one line", "one\n", "\n", "\n\n\n", "a\nb\nc", "a\nb\nc\n", "\n a\r\n\tb", "é\n日本\n👩‍👧\n" * 5, "ends with <\nS>\n<", "$1 \\E\n\\Q\n",
    "has <S> inside\nx", "", None, "x" * 300_000, "line\n" * 200_000, " \n \u2028 \x0b\x0c\n",
]


def by_hand(doc_id, text, share, suffix_first):
    """The same result by cutting a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    word = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(word[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("share,suffix_first", [(100, 50), (60, 0), (0, 50)])
def test_cuts_and_round_trips(spark, share, suffix_first):
    rows = [(None if i == 7 else i % 40, t, "x") for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = fill_in_middle(docs, Layout(share=share, suffix_first=suffix_first))
    got = got.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = lambda row: tuple((x is None, x) for x in row)
    want = [(i, *by_hand(i, t, share, suffix_first), t or "") for i, t, _ in rows]
    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)
    assert {r.form for r in got} <= {"plain", "psm", "spm"} and (share == 0) == ({r.form for r in got} == {"plain"})


def test_other_markers_and_units(spark):
    layout = Layout(unit=r"\S*+\s|\S++", prefix="[(", suffix="|.*|", middle="$")
    docs = spark.createDataFrame([(i, "some words, and more (of them)" * 3) for i in range(20)], "doc_id string, text string")
    rows = fill_in_middle(docs, layout).withColumn("back", restored(F.col("output"), F.col("form"), layout)).collect()
    assert {r.form for r in rows} == {"psm", "spm"} and {r.back for r in rows} == {"some words, and more (of them)" * 3}
    assert all(r.n == 16 and r.output.count("|.*|") == 1 for r in rows)
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_restoring_searches_for_markers_without_patterns(spark):
    """A pattern would be matched against the whole text again for every part of it."""
    docs = spark.createDataFrame([(i, "a\nb<\nS>c\n" * i) for i in range(40)], "doc_id long, text string")
    back = fill_in_middle(docs).select("doc_id", restored(F.col("output"), F.col("form")).alias("text"))
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "split(" not in plan and "regexp" not in plan
    assert sorted(back.collect()) == sorted(docs.collect())
