import hashlib
import os

import pytest
import sentencepiece

from chatdesk.llm.pieces import Encoder, Normalizer, encode_documents, rules_of

TEXTS = [
    "", " ", "   ", "a", " a  b ", "Two\nlines\tand  tabs \n", "é é ﬁ ① Ａ½ ㍿", "日本語 テキスト", "emoji 👩‍👩‍👧 done", "x" * 3000,
    "a b　c", "▁under ▁", "nul\x00 byte\x07", "<s> </s> <unk> <0x41>", "ﷺ trailing  ", "…",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_spans_match_the_library(model_file):
    with open(model_file, "rb") as file:
        own = Encoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text, (ids, starts, ends) in zip(TEXTS, own.encode(TEXTS)):
        assert ids.tolist() == library.encode(text, add_eos=True)
        raw = text.encode()
        assert b"".join(raw[s:e] for s, e in zip(starts, ends)) == raw
        assert all(a <= b for a, b in zip(starts, ends)) and all(a <= b for a, b in zip(ends, starts[1:]))


@pytest.mark.parametrize("rule", ["identity", "nfkc", "nmt_nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("prefix,extra", [(True, True), (False, True), (True, False)])
def test_character_map_matches_the_library(rule, prefix, extra):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=prefix, remove_extra_whitespaces=extra, escape_whitespaces=True
    )
    own = Normalizer(rules_of(library.serialized_model_proto())._replace(dummy_prefix=prefix, remove_extra_spaces=extra))
    for text in TEXTS:
        assert own(text)[0] == library.normalize(text), repr(text)


def test_documents_keep_every_row(spark, model_file):
    rows = [(1, "same"), (1, "same"), (None, "no id"), (3, None), (4, "long word " * 20_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    got = encode_documents(docs, model_file).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    digest = lambda ids: hashlib.sha256(str(ids).encode()).hexdigest()
    assert sorted((str(r.doc_id), digest(r.ids)) for r in got) == sorted(
        (str(i), digest(library.encode(t or "", add_eos=True))) for i, t in rows
    )
    assert all(r.decoded == library.decode(r.ids) for r in got)
    assert encode_documents(docs.limit(0), model_file).collect() == []
