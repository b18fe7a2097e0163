import random

from chatdesk.llm.near_duplicates import keep_one_of_each, near_duplicate_classes

SCHEMA = "doc_id long, text string, bands string, a int"


def shingle_set(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_classes(texts, least=0.8):
    sets = {i: shingle_set(t or "") for i, t in texts.items()}
    root = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] | sets[b])
            if b < a and ((texts[a] or "") == (texts[b] or "") or both and len(sets[a] & sets[b]) / both >= least):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_classes_match_brute_force(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    texts = {}
    for base in range(40):
        words = [word() for _ in range(rng.randint(60, 300))]
        for copy in range(rng.choice([1, 1, 2, 5])):
            own = list(words)
            for _ in range(copy and len(own) // rng.choice([8, 100, 1000])):
                own[rng.randrange(len(own))] = word()
            texts[base * 10 + copy] = " ".join(own)
    texts |= {900: None, 901: "", 902: " ", 903: "two words", 904: "two words", 905: "long text " * 30_000, 906: "other"}
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + [(None, "no id", "x", 1), rows[0]], SCHEMA)
    got = near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == brute_classes(texts)
    assert len(got) == len(texts)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(brute_classes(texts).values()) | {None}


def test_finds_pairs_within_a_large_template_group(spark):
    """Made-up texts: one template fills most of each, and every second one repeats part of the rest of the one before."""
    rng = random.Random(3)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    template, texts = words(254), []
    for _ in range(1500):
        shared = words(10)
        texts += [f"{template} {shared} {words(14)}" for _ in range(2)]
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA)).collect() == []
