"""Piece encoding against the library that defines it."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from flowstats.llm.pieces import Normaliser, PieceModel, encode_pieces, read_character_map, wire_fields

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up to hit white space, marks, byte pieces and characters that have other forms.
LETTERS = "ab the  \n\t▁éßñ漢字😀\x00<>/s0x41́‍.,1234 ｶﾞﬁ①Ａ"
ODD = ["", " ", "  a  b ", "\n\n x\ty", "▁", "a▁b", "<s>hi</s>", "<0x41>", "�", "   " * 50 + "x", "a" * 3000, "\n" * 3000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def _texts(n: int) -> list[str]:
    rng = random.Random(3)
    return ODD + ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_ids_and_places_are_the_librarys(library):
    model = PieceModel(MODEL)
    for text in _texts(4000):
        ids, bounds = model.encode(text)
        expected = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in expected], text
        assert bounds.tolist() == [0, *[p.end for p in expected]], text


def test_any_ids_decode_like_the_librarys(library):
    model, rng = PieceModel(MODEL), random.Random(4)
    for _ in range(5000):
        ids = [rng.choice([0, 1, 2, rng.randrange(3, 259), 229, 153, 132, 259, 28705, rng.randrange(259, 32000)]) for _ in range(rng.randrange(7))]
        assert model.decode(ids) == library.decode(ids), ids


@pytest.mark.parametrize("rule", ["nmt_nfkc", "identity"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_normalised_text_and_its_sources(rule, squeeze):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=squeeze)
    rules = {k: v for f, part in wire_fields(library.serialized_model_proto()) if f == 3 for k, v in wire_fields(part)}
    normalise = Normaliser(read_character_map(rules.get(2, b"")), True, squeeze)
    for text in _texts(2000):
        expected, places = library.normalize(text, with_offsets=True)
        found, origin = normalise(text)
        assert found == expected, text
        assert origin.tolist() == [len(text[:i].encode()) for i in places], text


def test_long_texts_are_encoded_in_parts(library, monkeypatch):
    monkeypatch.setattr("flowstats.llm.pieces._CHUNK", 50)
    monkeypatch.setattr("flowstats.llm.pieces._CACHED", 500)
    model, text = PieceModel(MODEL), " ".join(_texts(200))
    assert model.encode(text)[0].tolist() == library.encode(text)


def test_every_row_is_encoded(spark, library):
    rows = [(1, "Hello world"), (1, "Hello world"), (None, "a  b"), (3, None), (4, ""), (5, "x" * 100_000)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, ids string")
    found = sorted(map(tuple, encode_pieces(frame, MODEL).select("id", "ids", "decoded").collect()), key=repr)
    assert found == sorted([(i, library.encode(t or ""), t or "") for i, t in rows], key=repr)
    assert encode_pieces(frame.limit(0), MODEL).count() == 0
