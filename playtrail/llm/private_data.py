"""Finding personal data: fixed patterns first, then contexts learnt from what they found.

E-mail and IP addresses, card numbers and phone numbers in their standard
forms are seeds.  The words before and after them become lexical patterns.
Patterns and identifiers form a graph in which scores pass back and forth: a
pattern is as good as the share of its occurrences that stand next to known
identifiers, and a string that merely looks like an identifier is as good as
the patterns around it.  Strings that end with a high score are added.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.words import count_words, saved, small_batches, words_of

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 4
LEAST_SEEDS = 3
LEAST_SCORE = 0.75
SPACES = " \t\n\v\f\r"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOOSE = re.compile(r"[0-9(][0-9()\x20./-]*+")
_LOOSE_MAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:\[at\]|\(at\)|@)\x20?[A-Za-z0-9._-]+", re.I)
_NEXT_WORD = re.compile(f"[{SPACES}]+[^{SPACES}]+")

Span = tuple[int, int, str]


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers: every second digit from the right counts double."""
    values = [int(d) for d in reversed(digits)]
    return sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(values)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first, found from each @ outward so that long runs take linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", max(free, at + 1))


def standard_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of identifiers in their standard forms, by start and then kind."""
    found = [(a, b, "email") for a, b in emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def loose_spans(text: str, taken: list[Span]) -> list[Span]:
    """Spans that look like identifiers but not in a standard form, clear of the ``taken`` ones."""
    found: list[Span] = []
    if "@" in text or "at]" in text.lower() or "at)" in text.lower():
        found += [(*m.span(), "email") for m in _LOOSE_MAIL.finditer(text)]
    for m in _LOOSE.finditer(text):
        number = m[0].rstrip("() ./-")
        n = len(digits_of(number)) if len(number) >= 7 else 0
        span = (m.start(), m.start() + len(number))
        if n == number.count(".") + 1 == 4 or re.fullmatch(r"[0-9]+(\.[0-9]+){3}", number):
            found.append((*span, "ip"))
        elif 7 <= n <= 11:
            found.append((*span, "phone"))
        elif 12 <= n <= 19:
            found.append((*span, "card"))
    if not found:
        return []
    clear, k, end = [], 0, 0
    for start, stop, kind in sorted(found):
        while k < len(taken) and taken[k][0] < stop:
            end = max(end, taken[k][1])
            k += 1
        if start >= end:
            clear.append((start, stop, kind))
            end = stop
    return clear


def context(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns around a span: the word before it and the word after it.

    Only whole words count.  Of a bracket or comma that touches the span there
    is no telling how often it occurs elsewhere.
    """
    stop = start
    while stop and text[stop - 1] in SPACES:
        stop -= 1
    first = stop
    while first and stop < start and text[first - 1] not in SPACES:
        first -= 1
    after = _NEXT_WORD.match(text, end)
    left, right = words_of(text[first:stop].encode()), words_of(after[0].encode()) if after else []
    return [f"{w.decode()} _" for w in left] + [f"_ {w.decode()}" for w in right]


def spell(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    near = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("known", pa.bool_()), ("string", pa.string()), ("patterns", pa.list_(pa.string()))]))
    for batch in small_batches(batches):
        spans, seen = [], []
        for text in batch.column(1).to_pylist():
            found = standard_spans(text or "")
            loose = loose_spans(text or "", found)
            spans.append([{"start": a, "end": b, "kind": k} for a, b, k in found])
            seen.append([{"kind": k, "start": a, "end": b, "known": known, "string": " ".join(text[a:b].lower().split()), "patterns": context(text, a, b)} for known, some in ((True, found), (False, loose)) for a, b, k in some])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))), pa.array(seen, near)], names=["id", "standard", "seen"])


def learn_strings(texts: DataFrame, seen: DataFrame) -> DataFrame:
    """Strings (``kind``, ``string``) that patterns learnt from the seeds single out.

    ``seen`` has one row for each occurrence of a known or possible identifier
    and a pattern next to it.  Patterns need three different seeds.  How often
    their words occur in the whole corpus comes from a join with its word
    counts, so the lexicon may grow with the corpus.
    """
    edges = saved(seen.groupBy("kind", "pattern", "string", "known").agg(F.count(F.lit(1)).alias("n")))
    lexicon = edges.where("known").groupBy("kind", "pattern").agg(F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
    word = F.expr("if(startswith(pattern, '_ '), substring(pattern, 3), substring(pattern, 1, length(pattern) - 2))")
    counts = count_words(texts, "text", F.lit(False))
    sized = lexicon.withColumn("word", word).join(counts, "word").select("kind", "pattern", "everywhere")
    graph = saved(edges.join(sized, ["kind", "pattern"]))
    scores = graph.select("kind", "string", F.col("known").cast("double").alias("score")).groupBy("kind", "string").agg(F.max("score").alias("score"))
    for _ in range(ROUNDS):
        trust = graph.join(scores, ["kind", "string"]).groupBy("kind", "pattern").agg((F.sum(F.col("n") * F.col("score")) / (F.max("everywhere") + 1)).alias("trust"))
        doubt = F.exp(F.sum(F.log(F.greatest(F.lit(1e-9), 1 - F.col("trust")))))
        scores = saved(graph.join(trust, ["kind", "pattern"]).groupBy("kind", "string").agg(F.when(F.max("known"), 1.0).otherwise(1 - doubt).alias("score"), F.max("known").alias("known")))
    return scores.where(~F.col("known") & (F.col("score") >= LEAST_SCORE)).select("kind", "string")


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``standard`` and ``spans``.

    Both are arrays of (``start``, ``end``, ``kind``), in code points with an
    exclusive end, ordered by start and then by kind.  ``standard`` holds the
    standard forms; ``spans`` holds these and the ones that contexts revealed.
    Null and empty texts have none; repeated rows get equal results; other
    columns are left out.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    span = "array<struct<start: long, end: long, kind: string>>"
    scanned = texts.mapInArrow(_scan, f"id {kind}, standard {span}, seen array<struct<kind: string, start: long, end: long, known: boolean, string: string, patterns: array<string>>>")
    scanned = saved(scanned.withColumn("row", F.monotonically_increasing_id()))
    seen = scanned.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    learnt = learn_strings(texts, seen.select("kind", "string", "known", F.explode("patterns").alias("pattern")))
    added = seen.where("not known").join(learnt, ["kind", "string"]).groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("added"))
    place = F.expr(f"transform(array_sort(transform(concat(standard, coalesce(added, array())), s -> struct(s.start, array_position(array{KINDS}, s.kind) as at, s.end, s.kind))), s -> struct(s.start as start, s.end as end, s.kind as kind))")
    return scanned.select("row", "id", "standard").join(added, "row", "left").select(F.col("id").alias(id_col), "standard", place.alias("spans"))


def mask_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with every identifier replaced by its kind, such as ``[email]``.

    Overlapping identifiers become one mark, that of the first.  Texts without
    any stay as they are, null included; all columns stay.
    """
    numbered = saved(docs.withColumn("__row", F.monotonically_increasing_id()))
    found = find_private_data(numbered, "__row", text_col).where("size(spans) > 0").select("__row", F.col("spans").alias("__spans"))

    @F.udf("string", useArrow=True)
    def mask(text: str, spans: list) -> str:
        out, end = [], 0
        for s in spans:
            if s["start"] >= end:
                out += [text[end : s["start"]], f"[{s['kind']}]"]
            end = max(end, s["end"])
        return "".join(out) + text[end:]

    marked = numbered.join(found, "__row", "left")
    untouched = marked.where("__spans is null").select(*docs.columns)
    masked = marked.where("__spans is not null").withColumn(text_col, mask(text_col, "__spans"))
    return untouched.unionByName(masked.select(*docs.columns))
