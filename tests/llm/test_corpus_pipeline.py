"""The corpus pipeline on small made-up documents, each planted for one stage."""

from __future__ import annotations

import random

import corpus_pipeline
from adspark.llm import sentencepiece_codec as codec


def _text(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 9))) for _ in range(words))


def test_each_stage_takes_effect(spark, tmp_path):
    secret = "password = qX7vTz9LmK2pRw4s"  # invented for this test
    texts = {1: _text(1), 2: _text(1), 3: "too short", 4: _text(4) + " " + secret + " end\nof text", 5: None, 6: "", 7: _text(7)}
    rows = [(i, t, "en", "b" if i == 7 else "a", len(t or ""), "own") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, piece_ids string"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "piece_ids", "piece_ids_"]
    found = {r.doc_id: r for r in out.collect()}
    assert set(found) <= {1, 4, 7} and 7 in found and len(found) > 1
    pieces = codec.load_pieces(codec.default_model())
    decoder = codec.Codec(pieces, "bpe")
    for i, row in found.items():
        want = texts[i].replace(secret, "[SECRET]")
        assert row.text == want and row.piece_ids == "own" and decoder.decode(row.piece_ids_) == want


def test_empty_documents_give_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
