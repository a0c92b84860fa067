"""Document operators against brute-force versions, on rows made up for the tests."""

import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playtrail.llm import mixing, near_duplicates, private_data, quality, sharding, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, extra=None):
    """Documents with given texts; columns named like the operators' own are added to clash with them."""
    rows = [(k, t, None, f"s{k % 3}" if k % 7 else None, None) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    for name in ("shard", "size", "id", "row", "n_tokens", "source_size", "text_", "kept", "set_key", "spans"):
        docs = docs.withColumn(name, F.lit("clash"))
    return docs


def prose(rng, n, words=400):
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(words)) for _ in range(n))


ODD = ["", None, " ", "\n\t", "one", "one two", "a" * 50_000, "x y " * 20_000, "ünï çødé ▁ 　wide", " ", "a  b\r\n c"]


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(n, links):
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = list(ODD) + ["One", "TWO one", "one"]
    for _ in range(40):
        words = prose(rng, rng.randrange(3, 200)).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(copy) // 20)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[20]] * 30
    sets = [shingle_set(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(len(texts), links)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, texts)).collect()}
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [got[k].component_id for k in range(len(texts))] == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_in_a_crowd_of_edited_copies(spark, monkeypatch):
    # Made-up texts: every variant is 0.77 similar to the original and about 0.6 to the others.
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 100)
    rng = random.Random(5)
    original = [f"w{k}" for k in range(604)]
    texts = [" ".join(original)]
    for v in range(400):
        copy = list(original)
        for at in rng.sample(range(1, 120), 15):
            copy[at * 5] = f"v{v}"
        texts.append(" ".join(copy))
    first = shingle_set(texts[0])
    assert all(100 * len(first & s) >= 75 * len(first | s) for s in map(shingle_set, texts))
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r.component_id for r in got} == {0}
    assert [r.doc_id for r in got if r.kept] == [0]


def test_quoted_passages_join_nothing_and_take_linear_time(spark):
    # Made-up texts: all quote one passage, which makes up four fifths of each; a few are copies with one word changed.
    rng = random.Random(6)
    passage = [f"p{k}" for k in range(160)]
    texts = [" ".join(passage + [f"u{k}x{j}" for j in range(36)]) for k in range(3000)]
    texts += [t.replace("p80 ", f"new{k} ") for k, t in enumerate(rng.sample(texts, 20))]
    groups = Counter(r.component_id for r in near_duplicates.near_duplicates(frame(spark, texts)).collect())
    assert sorted(groups.values())[-21:] == [1] + [2] * 20


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(frame(spark, ["a"]).limit(0)).count() == 0
    rows = near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in rows) == [(-1, -1, True), (-1, -1, True), (3, 3, True), (3, 3, True)]


def test_pipeline_filters_rows_with_null_and_repeated_ids(spark, scratch_dir, monkeypatch):
    # Made-up rows: a null id, a null id that copies an id's text, and an id that repeats with its text and with another.
    rows = [(None, "a b c"), (None, "d e f"), (4, "d e f"), (4, "d e f"), (4, "g h i"), (2, "d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a b c"), (2, "d e f"), (4, "g h i")]

    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline.jobs, "QUALITY_THRESHOLD", 0.5)
    good = corpus_pipeline.keep_good(spark, docs, scratch_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in good) == sorted((k or 0, t) for k, t in rows)


# Made-up identifiers; the patterns are the standard forms as plain regular expressions.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    tests = [
        ("email", EMAIL, lambda m: True),
        ("ip", IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", CARD, lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(*m.span(), k, kind) for k, (kind, pattern, good) in enumerate(tests) for m in re.finditer(pattern, text) if good(m)]
    return [(a, b, kind) for a, b, _, kind in sorted(found, key=lambda x: (x[0], x[2]))]


def test_standard_spans_equal_plain_patterns():
    rng = random.Random(2)
    parts = ["a", "b.", "@", "@x.y", ".", "1", "12", "255", "256", "1.2.3.4", "+", "+1", " ", "-", "(", ")", "é", "4111 1111 1111 1111", "+1 (234) 555-0100", "%", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert private_data.standard_spans(text) == plain_spans(text), text


def test_contexts_reveal_unseen_identifiers(spark):
    rng = random.Random(3)
    texts = [f"{prose(rng, 9)} telephone: +1 (20{k}) 555-01{k:02d} {prose(rng, 9)}" for k in range(10)]
    texts += ["please telephone: 555-0187-22 tomorrow", "part 555-0187-99 in stock", None, "", prose(rng, 100)]
    rows = {r.doc_id: r for r in private_data.find_private_data(frame(spark, texts)).collect()}
    assert [(s.start, s.end, s.kind) for s in rows[10].spans] == [(18, 29, "phone")] and not rows[10].standard
    assert not rows[11].spans and not rows[12].spans and not rows[14].spans
    assert all([tuple(s) for s in rows[k].spans] == plain_spans(texts[k]) for k in range(10))
    masked = {r.doc_id: r.text for r in private_data.mask_private_data(frame(spark, texts)).collect()}
    assert masked[10] == "please telephone: [phone] tomorrow" and masked[11] == texts[11] and masked[12] is None
    assert private_data.find_private_data(frame(spark, texts).limit(0)).count() == 0


def test_contexts_are_whole_words(spark):
    assert private_data.context("see user_id 123 É next", 12, 15) == ["user_id _", "_ É"]
    assert private_data.context("(123), x", 1, 4) == [] and private_data.context("123", 0, 3) == []
    # Made-up numbers: brackets around real phone numbers must not turn every bracketed number into one.
    texts = [f"reach me (+1 20{k} 555 01{k:02d} ) or ( later )" for k in range(10)] + ["made in (555-0187-99) lots", "user_id 555-0187-22 joined"]
    texts += [f"user_id +1 30{k} 555 01{k:02d} joined" for k in range(10)]
    rows = {r.doc_id: r for r in private_data.find_private_data(frame(spark, texts)).collect()}
    assert not rows[10].spans and [s.kind for s in rows[11].spans] == ["phone"]


def test_long_runs_take_linear_time():
    # Made-up texts without a space: a million letters before a sign, and a million brackets.
    started = time.monotonic()
    for text in ("a" * 1_000_000 + "@", "a" * 1_000_000 + "@x.y", "(" * 1_000_000, "1(" * 500_000):
        private_data.loose_spans(text, private_data.standard_spans(text))
    assert time.monotonic() - started < 10


@pytest.mark.parametrize("part", [1 << 26, 10_000])
def test_shards_have_equal_bytes_and_gapless_slots(spark, monkeypatch, part):
    monkeypatch.setattr(sharding, "PART_BYTES", part)
    rng = random.Random(4)
    texts = [t for t in ODD if len(t or "") < 50] + [prose(rng, rng.randrange(5, 60)) for _ in range(3000)] + ["the same text " * 8] * 1500
    docs = frame(spark, texts)
    rows = sharding.shard_by_bytes(docs, 16).collect()
    assert len(rows) == len(texts) and {r.doc_id for r in rows} == set(range(len(texts)))
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 0.02 * max(sizes.values())
    assert sharding.shard_by_bytes(docs.limit(0), 16).count() == 0
    assert sorted(r.slot for r in sharding.shard_by_bytes(docs.limit(1), 16).collect()) == [0]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(5)
    good = lambda: " ".join(prose(rng, 8).capitalize() + "." for _ in range(rng.randrange(2, 20)))
    bad = [lambda: " | ".join(prose(rng, 60).split()), lambda: good().upper().replace(" ", "!! "), lambda: "spam " * rng.randrange(20, 200)]
    texts = [good() if k % 2 else rng.choice(bad)() for k in range(800)] + [None, "", " "]
    labels = spark.createDataFrame([(k, k % 2) for k in range(800)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(frame(spark, texts), labels, F.col("doc_id") % 4 != 2).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    held = [k for k in range(2, 800, 4)] + [k for k in range(3, 800, 4)]
    assert sum((scores[k] >= 0.7) == (k % 2 == 1) for k in held) >= 0.97 * len(held)
    unlabelled = quality.score_quality(frame(spark, texts[:5]), labels.limit(0), F.lit(True)).collect()
    assert [r.score for r in unlabelled] == [0.5] * 5


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    texts = [t for t in ODD if len(t or "") < 50] + [prose(rng, rng.randrange(1, 900)) for _ in range(300)]
    docs = frame(spark, texts).withColumn("source", F.when(F.col("doc_id") % 5 < 3, "big").otherwise(F.when(F.col("doc_id") % 25 == 4, "small").when(F.col("doc_id") % 7 > 0, "mid")))
    rows, taken = mixing.mix_sources(docs)
    words = {r.row: r.n for r in taken.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("n")).collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    by, target = Counter(), {}
    for r in rows.collect():
        assert r.size == len(re.findall("[^\x20\x09-\x0d]+", texts[r.doc_id] or "")) and words.get(r.row, 0) <= 3 * r.size
        by[source[r.doc_id]] += words.get(r.row, 0)
        target[source[r.doc_id]] = r.target
    assert all(abs(by[s] - t) <= 1 for s, t in target.items())
    places = [r.place for r in taken.select("place").distinct().collect()]
    assert len(places) == len(set(places)) > 50
    again = mixing.mixed_documents(docs)
    assert again.columns == docs.columns
    assert sum(len(re.findall("[^\x20\x09-\x0d]+", r.text or "")) for r in again.collect()) == sum(words.values())
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_mix_is_the_same_however_rows_are_dealt(spark):
    rng = random.Random(8)
    docs = frame(spark, [prose(rng, rng.randrange(1, 900)) for _ in range(200)])
    takes = []
    for parts in (1, 5):
        rows, taken = mixing.mix_sources(docs.repartition(parts, "text"))
        words = taken.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("n"))
        takes.append(sorted((r.doc_id, r.n) for r in rows.join(words, "row").collect()))
    assert takes[0] == takes[1]
    texts = [Counter(r.text for r in mixing.mixed_documents(docs.repartition(parts, "text")).collect()) for parts in (1, 5)]
    assert texts[0] == texts[1]


def test_targets_are_capped_and_reshared():
    assert mixing.fill_targets([10, 1000, 990], [1, 2, 3]) == [30.0, 788.0, 1182.0]
    assert mixing.fill_targets([0, 5], [1, 2]) == [0.0, 5.0]


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, tokenizer_dir, name):
    rng = random.Random(7)
    parts = ["a", " ", "  ", "word", "\n", "\t", "'s", "12", "é", "<|endoftext|>", " <|endoftext|> ", "\x85", "\x1c", "　", "!?", "漢字", " "]
    texts = [t for t in ODD if len(t or "") < 60_000] + ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(1500)]
    path = os.path.join(tokenizer_dir, name)
    if name.endswith("model"):
        from sentencepiece import SentencePieceProcessor

        expected = [len(x) for x in SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])]
    else:
        from tokenizers import Tokenizer

        expected = [len(x.ids) for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = {r.doc_id: r for r in token_counts.count_tokens(frame(spark, texts), path).collect()}
    assert [rows[k].n_tokens for k in range(len(texts))] == expected
    assert [rows[k].n_bytes for k in range(len(texts))] == [len((t or "").encode()) for t in texts]
