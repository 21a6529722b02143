"""Piece ids against the SentencePiece library, brute force and exact round trips."""

from __future__ import annotations

import hashlib
import itertools

import sentencepiece

from adspark.llm import queries
from adspark.llm import sentencepiece_codec as codec

ODD = ["a  b\n\n c\t", "日本語 🎉🎉 x", "aaaa bbbb    ", "<s> <0x0A> </s> <unk>", "é \x00 ﬁ", " " * 30 + "deep     x", "====== ..,,,, ((("]


def test_ids_equal_the_library_and_decode_exactly(make_docs, odd_texts):
    texts = [*odd_texts, *ODD]
    pieces = codec.load_pieces(codec.default_model())
    library = sentencepiece.SentencePieceProcessor(model_file=codec.default_model())
    docs = make_docs(texts)
    encoded = codec.encode_documents(docs, pieces)
    assert encoded.columns == [*docs.columns, "piece_ids"]
    rows = codec.decode_documents(encoded, pieces).collect()
    assert {r.doc_id: r.piece_ids for r in rows} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert all(r.decoded == (r.text or "") for r in rows)


def test_job_decodes_every_document(make_docs, odd_texts, tmp_path, spark):
    texts = [*odd_texts, *ODD]
    make_docs(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.piece_ids(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {
        i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}


def test_unigram_finds_the_best_segmentation():
    pieces = [("<unk>", 0.0), ("▁", -2.0), ("a", -3.0), ("b", -3.5), ("ab", -4.0), ("ba", -4.5), ("aba", -7.9), ("▁a", -4.1), ("bab", -6.0)]
    scores = dict(pieces[1:])
    own = codec.Codec(pieces, "unigram")
    for length in range(1, 8):
        for letters in itertools.product("ab", repeat=length):
            word = "▁" + "".join(letters)
            cuts = itertools.product([0, 1], repeat=len(word) - 1)
            splits = ["".join(c + "|" * k for c, k in zip(word, [*cut, 0])).split("|") for cut in cuts]
            best = max(sum(scores[p] for p in s) for s in splits if all(p in scores for p in s))
            ids = own.encode([word[1:]])[0]
            assert abs(sum(pieces[i][1] for i in ids) - best) < 1e-9


def test_empty_table(make_docs):
    assert codec.encode_documents(make_docs([None]).limit(0), codec.load_pieces(codec.default_model())).count() == 0
