"""Toxicity, quality and language on texts made up for these tests."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from chatdesk.llm.language_profiles import fit_profiles, predict_language
from chatdesk.llm.quality_ranking import fit_ranking, keep_good, score_quality
from chatdesk.llm.tables import in_fold
from chatdesk.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string"
LETTERS = {"aa": "abcdeilnorst", "bb": "aeiouäöükzwß", "cc": "дежзиклмно"}
INSULTS = ["grumbal", "snorkwit", "fleptard"]


def word(rng, lang):
    return "".join(rng.choice(LETTERS[lang]) for _ in range(rng.randint(2, 8)))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(600):
        lang = rng.choice(list(LETTERS))
        words = [word(rng, lang) for _ in range(rng.randint(30, 150))]
        toxic, good = i % 4 == 0, i % 5 != 1
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        if not good:
            words = [w + "|$%" for w in words] if i % 2 else words[:1] * 80
        docs.append((i, " ".join(words), lang, "s", "x"))
        labels.append((i, int(good), int(toxic and good)))
    odd = [(1000, None, None, None, None), (1001, "", "aa", None, None), (1002, "12 34 !", "zz", None, None), (1003, "abc " * 40_000, None, None, None)]
    return (
        spark.createDataFrame(docs + odd + odd[:1], SCHEMA),
        spark.createDataFrame(labels + [(1001, None, None)], "doc_id long, quality int, toxic int"),
        {i: (d[2], g, t) for d, (i, g, t) in zip(docs, labels)},
    )


def test_toxicity_on_unseen_documents(corpus):
    docs, labels, truth = corpus
    model = fit_toxicity(docs, labels.where("doc_id < 400"))
    got = score_toxicity(docs, model).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    unseen = [(r.predicted, truth[r.doc_id][2]) for r in got if 400 <= r.doc_id < 600 and truth[r.doc_id][1]]
    assert sum(a == b for a, b in unseen) / len(unseen) > 0.95
    assert fit_toxicity(docs, labels.where("toxic = 0")) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_toxicity_learns_from_every_labelled_document(spark):
    """Made-up texts: one insult is in only 200 of 4,200 toxic texts, those with the largest hashes."""
    ids = [r.id for r in spark.range(8400).orderBy(F.xxhash64("id")).collect()]
    toxic = [i for i in ids if i % 2]
    rng = random.Random(3)
    said = dict.fromkeys(toxic[:4000], "grumbal") | dict.fromkeys(toxic[4000:], "snorkwit")
    docs = [(i, " ".join([word(rng, "aa") for _ in range(6)] + [said.get(i, "hello")]), "aa") for i in ids]
    unseen = [(-1, "hello snorkwit hello", "aa"), (-2, "hello hello", "aa")]
    schema = "doc_id long, text string, lang string"
    model = fit_toxicity(spark.createDataFrame(docs, schema), spark.createDataFrame([(i, i % 2) for i in ids], "doc_id long, toxic int"))
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(unseen, schema), model).collect()}
    assert got[-1] > 0.5 and got[-2] < 0.2, got


def test_quality_on_unseen_documents(corpus):
    docs, labels, truth = corpus
    ranking = fit_ranking(docs, labels.where("doc_id < 400"))
    got = score_quality(docs, ranking).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    unseen = [(r.predicted, truth[r.doc_id][1]) for r in got if 400 <= r.doc_id < 600]
    assert sum(a == b for a, b in unseen) / len(unseen) > 0.97
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    kept_ids = {r.doc_id for r in kept.collect()}
    assert sum(i in kept_ids for i in truth if truth[i][1]) >= 0.99 * sum(g for _, g, _ in truth.values())
    assert keep_good(docs, labels.limit(0)).count() == docs.count()


def test_quality_learns_from_every_labelled_document(spark):
    """Made-up texts: shouting is bad, but only in 600 of 10,600 bad texts, those with the largest hashes."""
    ids = [r.id for r in spark.range(21_200).orderBy(F.xxhash64("id")).collect()]
    bad = [i for i in ids if i % 2]
    rng = random.Random(3)
    texts = {i: " ".join(word(rng, "aa") for _ in range(12)) for i in ids}
    texts |= {i: " ".join(texts[i].split()[:2] * 6) for i in bad[:10_000]} | {i: texts[i].upper() for i in bad[10_000:]}
    unseen = " ".join(word(rng, "aa") for _ in range(12))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in ids], "doc_id long, quality int")
    ranking = fit_ranking(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), labels)
    docs = spark.createDataFrame([(1, unseen), (2, unseen.upper())], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_quality(docs, ranking).collect()}
    assert got[1] > 0.7 and got[2] < 0.3, got


def test_quality_reads_order_and_repetition_of_fluent_words(spark):
    """The same words and marks throughout: only their order, or saying one thing again and again, is bad."""
    rng = random.Random(4)
    who, what, where = ["the cat", "a small dog", "my old friend"], ["looked at", "ran after", "thought about"], ["the green tree", "some warm bread", "a quiet river"]
    docs, kinds = [], {}
    for i in range(900):
        sentences = [" ".join(map(rng.choice, (who, what, where))) for _ in range(rng.randint(8, 30))]
        kinds[i] = ("good", "good", "shuffled", "repeated")[i % 4]
        if kinds[i] == "repeated":
            sentences = sentences[:2] * (len(sentences) // 2)
        words = " ".join(sentences).split()
        if kinds[i] == "shuffled":
            rng.shuffle(words)
        docs.append((i, " ".join(words)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k == "good")) for i, k in kinds.items() if i < 600], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_ranking(docs, labels)).collect()}
    unseen = {k: [scores[i] for i in range(600, 900) if kinds[i] == k] for k in set(kinds.values())}
    for bad in ("shuffled", "repeated"):
        ahead = [g > b for g in unseen["good"] for b in unseen[bad]]
        assert sum(ahead) / len(ahead) > 0.95, bad


def test_held_out_ids_are_told_by_their_checksum(spark):
    ids = [0, 1, 7, 10**12, -5, None]
    got = spark.createDataFrame([(i,) for i in ids], "doc_id long").select("doc_id", in_fold("doc_id", 4, 2).alias("held")).collect()
    assert {r.doc_id: r.held for r in got} == {i: i is not None and zlib.crc32(str(i).encode()) % 4 == 2 for i in ids}


def test_language_on_unseen_documents(corpus):
    docs, _, truth = corpus
    profiles = fit_profiles(docs.where("doc_id < 400"))
    got = {r.doc_id: r for r in predict_language(docs, profiles).collect()}
    plain = [i for i in range(400, 600) if truth[i][1]]
    assert sum(got[i].lang_pred == truth[i][0] for i in plain) / len(plain) > 0.97
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in predict_language(docs, {}).collect()} == {"und"}
