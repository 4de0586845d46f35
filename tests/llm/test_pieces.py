import pytest

from martkit.llm import pieces

TEXTS = ["", " ", "Hello  world ", "é 😀 数学\n\ttab", "<s> </s> <unk> <0x41>", "x" * 30_000, "a\x00b", "the the the", "   lead", "don't stop"]


def test_encoding_equals_the_original_library_and_restores_texts(spark):
    model = pieces.model_content()
    pieces.verify_parity(model, [*TEXTS, "▁ marker"])
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*TEXTS, None, "▁"])], "id long, text string, restored int")
    coded = pieces.encode_texts(df, model, at_once=20)
    got = sorted(pieces.decode_texts(coded, model).collect())
    assert [r.decoded for r in got][: len(TEXTS)] == TEXTS
    assert [r.restored for r in got] == [True] * len(TEXTS) + [None, False]
    assert got[0].piece_ids == [] and got[-2].piece_ids is None and got[-2].decoded is None
    assert pieces.encode_texts(df.limit(0), model).count() == 0


def test_whole_documents_keep_parity(spark, sf_small):
    texts = [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    pieces.verify_parity(pieces.model_content(), texts)


def _message(*fields):
    """A protobuf message of strings, floats (as bytes) and numbers under 128."""
    out = b""
    for number, value in fields:
        if isinstance(value, int):
            out += bytes([number << 3, value])
        elif len(value) == 4 and number == 2:
            out += bytes([number << 3 | 5]) + value
        else:
            out += bytes([number << 3 | 2, len(value)]) + value
    return out


def test_unigram_model_takes_the_best_scored_pieces():
    from struct import pack

    scored = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("a", -2.0, 1), ("b", -2.0, 1), ("ab", -1.0, 1), ("▁a", -2.5, 1)]
    parts = [(1, _message((1, p.encode()), (2, pack("<f", s)), (3, k))) for p, s, k in scored]
    model = _message(*parts, (2, _message((3, 1))), (3, _message((3, 1), (4, 0))))
    pieces.verify_parity(model, ["ab", "a b", "abab ba", "c"])


def test_other_kinds_of_models_are_refused():
    with pytest.raises(ValueError):
        pieces.PieceModel.parse(_message((2, _message((3, 3)))))
