"""Piece encoding against the SentencePiece library, and the subword model against plain enumeration."""

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playtrail.llm import pieces, subword_model
from tests.llm.test_documents import ODD, frame, prose


@pytest.fixture(scope="module")
def vocabulary(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return pieces.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def unigram_library(v):
    """The library's own unigram encoder, with the same pieces and scores."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for p in model.pieces:
        p.score = v.scores.get(p.piece.replace(pieces.MARKER, " "), 0.0)
    return SentencePieceProcessor(model_proto=model.SerializeToString())


TEXTS = ["the quick brown fox", " leading", "trailing ", "two  spaces   three", "line\nbreak \n\n x", "Straße über ñandú", "漢字かな", "ᚠᚢ 🙂", "aaaaaaaaaaaa", "internationalisation of the thing"]


def test_best_cuts_score_as_high_as_the_library(vocabulary):
    v, library = vocabulary, unigram_library(vocabulary)
    rng = random.Random(8)
    texts = TEXTS + ["".join(rng.choice(["th", "e", " ", "ing", "tion", "x", "Q", "é", "\n"]) for _ in range(25)) for _ in range(300)]
    for text in texts:
        words = v.word.findall(" " + text)
        cuts = dict(pieces.best_cuts(sorted(set(words)), v.scores, v.longest, v.unknown))
        own = sum(v.scores.get(p, v.unknown) for w in words for p in cuts[w])
        theirs, spelled = 0.0, b""
        for i in library.encode(text):
            if library.is_byte(i):
                spelled += v.spelled[i]
                continue
            theirs += v.scores[library.id_to_piece(i).replace(pieces.MARKER, " ")]
        theirs += v.unknown * len(spelled.decode())
        assert own == pytest.approx(theirs, abs=1e-3), text


def test_every_text_decodes_to_itself(spark, vocabulary):
    texts = TEXTS + list(ODD) + [prose(random.Random(9), 3000)]
    encoded = pieces.encode_texts(frame(spark, texts), vocabulary)
    assert encoded.columns == [*frame(spark, []).columns, "piece_ids", "restored"]
    assert all(r.restored for r in encoded.collect())
    decoded = pieces.decode_texts(encoded, vocabulary)
    assert {r.doc_id: r.text for r in decoded.collect()} == {k: t or "" for k, t in enumerate(texts)}
    assert pieces.encode_texts(frame(spark, texts).limit(0), vocabulary).count() == 0


def test_lattice_sums_over_all_segmentations():
    scores = {p: math.log(w) for p, w in {" ": 0.1, "a": 0.2, "b": 0.05, " a": 0.1, "ab": 0.15, "bab": 0.02, " ab": 0.01, "ba": 0.07}.items()}
    spelled = [math.log(0.001)] * 256

    def total(word):
        if not word:
            return 1.0
        sums = sum(math.exp(s) * total(word[len(p) :]) for p, s in scores.items() if word.startswith(p))
        return sums + (0.001 ** len(word[0].encode()) * total(word[1:]) if word[0] not in scores else 0)

    words = sorted([" ab", " abab", " a", " babé", " b", " éa", " aaab", " ab"])
    for word, score in subword_model.lattice_scores(words, scores, spelled, 3):
        assert score == pytest.approx(math.log(total(word)))


@pytest.mark.parametrize("common", [3, 100_000])
def test_base_scores_follow_the_counts(spark, vocabulary, monkeypatch, common):
    monkeypatch.setattr(subword_model, "COMMON_WORDS", common)
    rng = random.Random(10)
    texts = [t for t in ODD if len(t or "") < 100] + [prose(rng, rng.randrange(1, 60), 90) for _ in range(120)] + ["Unseen wörds here"]
    docs = frame(spark, texts)
    held = lambda k: zlib.crc32(str(k).encode()) % 7 == 2
    split = lambda t: re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["</end>"]
    counts = Counter(w for k, t in enumerate(texts) if not held(k) for w in split(t))
    total, kinds = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in subword_model.score_texts(docs, vocabulary, F.crc32(F.col("doc_id").cast("string")) % 7 != 2).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        tokens = split(text)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert rows[k].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens))
        assert math.isfinite(rows[k].score) and rows[k].score < 0
    plain, noise = rows[20].score / len(texts[20]), rows[len(texts) - 1].score / len(texts[-1])
    assert plain > noise
    assert subword_model.score_texts(docs.limit(0), vocabulary, F.lit(True)).count() == 0
