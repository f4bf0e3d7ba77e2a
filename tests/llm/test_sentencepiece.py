"""Normalised unigram and pair models give the library's own ids."""

import itertools
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from adresreg.llm.sentencepiece_transducer import compile_model, encode_and_decode, normalisation_rules

TABLES = os.path.join(os.path.dirname(sentencepiece.__file__), "package_data")


def invented_model(kind, table, trim):
    """A small model made up for the test: short strings as pieces, with random scores."""
    model, draw = proto.ModelProto(), random.Random(3)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = kind, True
    model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.escape_whitespaces = True
    model.normalizer_spec.remove_extra_whitespaces = trim
    if table:
        with open(os.path.join(TABLES, table), "rb") as file:
            model.normalizer_spec.precompiled_charsmap = file.read()
    kinds = proto.ModelProto.SentencePiece
    for piece, kind_ in (("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)):
        model.pieces.add(piece=piece, score=0, type=kind_)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=kinds.BYTE)
    pairs = ["".join(p) for n in (2, 3, 4) for p in itertools.product("▁abé", repeat=n) if "▁" not in "".join(p).lstrip("▁")]
    for piece in [*"▁abé1fi", *draw.sample(pairs, 60), "ﬁ", "fi"]:
        # Eighths add up without rounding, in the library too.
        model.pieces.add(piece=piece, score=-draw.randint(8, 96) / 8, type=kinds.NORMAL)
    return model.SerializeToString()


@pytest.mark.parametrize("table", ["", "nmt_nfkc.bin", "nfkc_cf.bin"])
@pytest.mark.parametrize("trim", [False, True])
@pytest.mark.parametrize("kind", [proto.TrainerSpec.UNIGRAM, proto.TrainerSpec.BPE])
def test_ids_are_those_of_the_library(kind, trim, table):
    model, draw = invented_model(kind, table, trim), random.Random(5)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), compile_model(model)
    letters = ["a", "b", "é", "é", "A", " ", " ", "　", "\n", "\t", "ﬁ", "①", "ｱﾞ", "漢", "😀", "▁", "​", "\xad", "한", "하"]
    texts = ["", " ", "  a  ", "▁", " ▁ "] + ["".join(draw.choices(letters, k=draw.randint(1, 40))) for _ in range(2000)]
    for text in texts:
        ids = memoryview(own.encode(text)).cast("i").tolist()
        assert ids == library.encode(text), text
        normal = own.normalise(text).replace("▁", " ")
        assert own.decode(ids) == normal, text
        if not normal.startswith(" "):  # the library drops some of the spaces there
            assert own.decode(ids) == library.decode(ids), text


def test_rules_of_a_table():
    with open(os.path.join(TABLES, "nfkc.bin"), "rb") as file:
        rules = normalisation_rules(file.read())
    assert (rules["ﬁ"], rules["é"], rules["①"]) == ("fi", "é", "1") and "a" not in rules
    assert normalisation_rules(b"") == {}


def test_a_unigram_model_encodes_documents(spark):
    model = invented_model(proto.TrainerSpec.UNIGRAM, "nmt_nfkc.bin", True)
    docs = spark.createDataFrame([(1, " ab  ﬁ "), (2, None), (3, "\n"), (3, "\n"), (4, "aé" * 5000)], "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = sorted((r.doc_id, r.n_tokens, r.ids, r.text) for r in encode_and_decode(docs, model).collect())
    texts = {1: "ab fi", 2: "", 3: "", 4: "aé" * 5000}
    assert rows == [(k, len(library.encode(texts[k])), library.encode(texts[k]), texts[k]) for k in (1, 2, 3, 3, 4)]
