"""The transducer against the reference library, on real and odd texts."""

from __future__ import annotations

import os
import random

import sentencepiece
from pyspark.sql import functions as F

from vitrine.llm import sentencepiece as own

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_the_library(spark, data_root):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    transducer = own.Transducer(own.read_model())
    rng = random.Random(2)
    texts = ["", " ", "  a  b ", "Hello  world é\n 💡x\t", "\x00 ", "a" * 300, "=" * 70, "don't 12345.67 ßẞ 漢字かな"]
    texts += ["".join(rng.choice("abehilnorst  ABÉüñ.,1💡") for _ in range(60)) for _ in range(400)]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(60).collect()]
    for text in texts:
        ids = transducer.encode(text).tolist()
        assert ids == library.encode(text)
        assert transducer.decode(ids) == library.decode(ids) == text


def test_unigram_model_takes_the_most_likely_path():
    spec = own.model_file.ModelProto()
    spec.trainer_spec.model_type = 1
    spec.normalizer_spec.add_dummy_prefix = True
    spec.normalizer_spec.remove_extra_whitespaces = False
    pieces = [("<unk>", 0.0, 2), ("▁", -2.0, 1), ("a", -3.0, 1), ("b", -3.0, 1), ("ab", -4.0, 1), ("▁a", -3.5, 1), ("bb", -7.0, 1)]
    for piece, score, kind in pieces:
        spec.pieces.add(piece=piece, score=score, type=kind)
    data = spec.SerializeToString()
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    transducer = own.Transducer(data)
    for text in ("ab", "abb", "aabbab b", "ba ab"):
        assert transducer.encode(text).tolist() == library.encode(text)


def test_documents_with_nulls_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, 0), (None, "x y", 1), (3, "▁", 2)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (len(r.token_ids), r.n_tokens, r.round_trip) for r in own.encode_documents(docs, own.read_model(MODEL)).collect()}
    assert got[1] == (0, 0, True) and got[None] == (2, 2, True) and got[3][2] is False
    assert own.encode_documents(docs.filter(F.lit(False)), own.read_model(MODEL)).count() == 0
