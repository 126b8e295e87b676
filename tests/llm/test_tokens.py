import base64
import hashlib
import os
import random

import pytest
import tiktoken

from marquee.llm import tokens
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_the_library(path, library):
    picked = random.Random(2)
    alphabets = ["ab e\n'st1#é漢", "etaoin", "abcdefghijklmnopqrstuvwxyz", " \t\n　x"]
    texts = ["".join(picked.choices(picked.choice(alphabets), k=picked.randrange(300))) for _ in range(1500)]
    texts += [t or "" for t in ODD_TEXTS] + ["<|endoftext|>", "the" * 4000, "a" * 129, " " * 900 + "x", "🙂" * 200]
    texts += ["".join(f"a{chr(c)}b " for c in range(start, start + 64)) for start in range(0, 0xD800, 64)]
    encoder = tokens.read_vocabulary(path)
    found = encoder.encode(texts)
    assert [f.tolist() for f in found] == [library.encode_ordinary(t) for t in texts]
    assert [encoder.decode(f) for f in found] == [t.encode() for t in texts]


def test_pieces_are_learned_anew_when_too_many(path, library, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 3)
    encoder = tokens.read_vocabulary(path)
    for text in ("one two three four five", "two six", "one two", ""):
        assert encoder.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_report_is_a_round_trip(spark, path, library):
    rows = tokens.token_report(documents(spark, ODD_TEXTS).selectExpr("*", "1 as ids", "2 as bytes"), tokens.read_vocabulary(path))
    found = {r.doc_id: r for r in rows.collect()}
    assert len(found) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert tokens.token_report(documents(spark, []), tokens.read_vocabulary(path)).count() == 0


def test_columns_of_ids_decode_to_their_texts(spark, path, library):
    encoder = tokens.read_vocabulary(path)
    texts = documents(spark, ODD_TEXTS)
    ids = texts.select("doc_id", tokens.encoded(texts["text"], encoder).alias("ids"))
    found = ids.select("doc_id", "ids", tokens.decoded(ids["ids"], encoder).alias("bytes")).collect()
    assert {r.doc_id: r.ids for r in found} == {i: library.encode_ordinary(t or "") for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: bytes(r.bytes) for r in found} == {i: (t or "").encode() for i, t in enumerate(ODD_TEXTS)}
