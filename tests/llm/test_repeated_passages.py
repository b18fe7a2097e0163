import random

import numpy as np

from chatdesk.llm.repeated_passages import _shingled, compact_windows, cut_repeats, repeated_passages, shared_runs

SCHEMA = "doc_id long, text string, key string, n_chars long"


def test_windows_match_brute_force():
    rng = np.random.default_rng(2)
    for n, least in ((40, 4), (300, 7), (60, 46), (5, 9)):
        hashes = rng.permutation(n).astype(np.uint64) << np.uint64(40)
        rows = np.sort(rng.integers(0, 3, n))
        want = set()
        for i in range(n):
            for j in range(i + least - 1, n):
                if rows[i] == rows[j]:
                    c = i + int(hashes[i : j + 1].argmin())
                    left = max([k + 1 for k in range(c) if hashes[k] < hashes[c] or rows[k] != rows[c]], default=0)
                    right = min([k - 1 for k in range(c, n) if hashes[k] < hashes[c] or rows[k] != rows[c]], default=n - 1)
                    want.add((c, left, right))
        assert set(map(tuple, compact_windows(hashes, rows, least).tolist())) == want


def test_finds_planted_passages_and_cuts_later_copies(spark):
    rng = random.Random(4)
    words = lambda n: [" ".join("".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 7))) for _ in range(n))]
    passage, edited, short = words(70)[0], None, words(30)[0]
    parts = passage.split()
    parts[35] = "edited"
    edited = " ".join(parts)
    texts = {i: words(rng.randint(0, 300))[0] for i in range(40)}
    for i in range(5, 25):
        texts[i] += "\n" + (edited if i % 4 == 3 else passage) + "\n" + words(20)[0]
    for i in range(25, 35):
        texts[i] += " " + short
    texts |= {50: None, 51: "", 52: "same " * 30_000, 53: "same " * 400}
    rows = [(i, t, "x", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + [(None, texts[5], "x", 1), rows[5]], SCHEMA)
    found = repeated_passages(docs).collect()
    own = [r for r in found if r.doc_id < 50]
    assert {r.doc_id for r in own} == set(range(6, 25))
    assert all(5 <= r.first_id < r.doc_id for r in own)
    to_first = [r for r in own if r.first_id == 5]
    assert {r.doc_id for r in to_first} == set(range(6, 25))
    for r in to_first:
        assert texts[r.doc_id][r.start : r.end] == (edited if r.doc_id % 4 == 3 else passage)
        assert texts[5][r.first_start : r.first_end] == passage
    cut = {r.doc_id: r for r in cut_repeats(docs).collect() if r.doc_id is not None}
    assert cut[6].text == texts[6].replace(passage, "") and cut[6].n_chars == len(cut[6].text)
    assert all(cut[i].text == texts[i] for i in [*range(6), *range(25, 40), 50, 51, 52])


def test_finds_passages_next_to_each_other(spark):
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choice("abcdefghijkl") for _ in range(6)) for _ in range(n))
    a, b, long = words(60), words(60), words(120)
    first = f"{' '.join(a.split()[:8])} {words(40)} {b} {words(80)} {a} {words(90)} {long} {words(20)}"
    laters = [(a, b), (b, a), (a, a), (long, a), (b, long), (a, b, long)]
    rows = [(0, first)] + [(i, " ".join([words(30), *parts, words(30)])) for i, parts in enumerate(laters, 1)]
    spans = {i: set() for i in range(1, len(rows))}
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        spans[r.doc_id].update(range(r.start, r.end))
    for i, parts in enumerate(laters, 1):
        text, joined = rows[i][1], " ".join(parts)
        start = text.index(joined)
        gaps = {k for k in range(start, start + len(joined)) if text[k] != " "} - spans[i]
        assert not gaps and spans[i] <= set(range(start, start + len(joined)))


def test_finds_passages_among_many_shared_phrases(spark):
    """Made-up texts from 150 phrases of 8 to 30 words that all share; every pair of texts is compared by hand."""
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("abcdefghijkl") for _ in range(6)) for _ in range(n))
    phrases = [words(rng.randint(8, 30)) for _ in range(150)]
    mixed = lambda n: " ".join(p for _ in range(n) for p in (rng.choice(phrases), words(rng.randint(1, 12))))
    texts = [mixed(12) for _ in range(400)]
    for _ in range(150):
        passage = " ".join(rng.sample(phrases, 4))
        for i in rng.sample(range(400), rng.choice([2, 2, 3])):
            texts[i] += f" {words(5)} {passage} {words(5)}"
    sets = [_shingled(t) for t in texts]
    want = {}
    for i in range(400):
        found = set()
        for j in range(i):
            for a, b, *_ in shared_runs(sets[i][0], sets[j][0], 0.8):
                found.update(range(a, b + 1))
        want[i] = found
    got = {i: set() for i in range(400)}
    for r in repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        begins, ends = sets[r.doc_id][1:]
        got[r.doc_id].update(np.flatnonzero((begins >= r.start) & (ends <= r.end)).tolist())
    total = sum(map(len, want.values()))
    recall = sum(len(want[i] & got[i]) for i in want) / total
    assert total > 5000 and all(got[i] <= want[i] for i in want) and recall >= 0.9, recall


def test_finds_every_verbatim_passage_of_shared_phrases(spark):
    """Made-up texts that all hold the same 30 phrases; only two or three hold two of them side by side."""
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choice("abcdefghijkl") for _ in range(6)) for _ in range(n))
    phrases = [words(25) for _ in range(30)]
    texts = [" ".join(p + " " + words(3) for p in rng.sample(phrases, 30)) for _ in range(150)]
    planted = []
    for _ in range(150):
        passage = " ".join(rng.sample(phrases, 2))
        holders = sorted(rng.sample(range(150), rng.choice([2, 3])))
        for i in holders:
            texts[i] += f" {passage} {words(3)}"
        planted += [(i, passage) for i in holders[1:]]
    spans = {}
    for r in repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        spans.setdefault(r.doc_id, []).append((r.start, r.end))
    missed = []
    for i, passage in planted:
        start = texts[i].index(passage)
        if not any(a <= start and start + len(passage) <= b for a, b in spans.get(i, [])):
            missed.append(i)
    assert not missed, len(missed) / len(planted)


def test_texts_travel_packed_to_the_documents_they_are_compared_with(spark):
    docs = spark.createDataFrame([(0, "a b"), (1, "a b")], "doc_id long, text string")
    plan = repeated_passages(docs)._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "Join [first_id" in line)
    columns = plan[at + 1 :]
    moved = next(i for i, line in enumerate(columns) if "Exchange hashpartitioning(first_id" in line)
    assert "packed" in next(line for line in columns[moved:] if "MapInArrow" in line)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert repeated_passages(docs).collect() == [] and cut_repeats(docs).columns == docs.columns
