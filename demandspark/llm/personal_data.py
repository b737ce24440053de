"""Personal data in texts, and the words that give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Removing them isn't
enough where a word beside them occurs with hardly anyone else: it still tells who is
meant.  How much a term reveals is estimated from the whole corpus.  With p as a share
of the documents, ``log(p(term, entity) / (p(term) p(entity)))`` is the information that
the term gives about a protected entity, and ``-log p(entity)`` all there is.  Their ratio
is the term's disclosure.  Terms above one threshold are generalised, above a second
one removed, wherever they stand in a document that holds the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.llm.common import documents, identified, stored
from demandspark.llm.words import split_words, text_slices

KINDS = ("email", "ip", "card", "phone", "term")
#: Words to each side of an entity that count as occurring with it.
REACH = 8
GENERALISE_AT, REMOVE_AT = 0.7, 0.9
#: Candidate terms up to this number are sent to all executors; more are joined by a shuffle.
BROADCAST_TERMS = 500_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = re.compile(r"^\W+|\W+$")
_SPAN = "struct<start:int,kind:int,end:int>"
_MARKED = "struct<start:int,kind:int,end:int,disclosure:double>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from the ``@`` backwards, which reads long words once instead of once for each character."""
    last = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            yield start, domain.end()
            last = domain.end()


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _small(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all addresses and numbers, sorted; ``kind`` is a place in ``KINDS``."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def as_term(word: str) -> str:
    """A word without punctuation at its ends, in lower case; '' if no letter is left."""
    word = _EDGES.sub("", word).lower()
    return word if any(map(str.isalpha, word)) else ""


def free_words(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """``(term, start, end)`` of each word, and ``(entity, low, high)`` with the range of words that each span touches.

    Words that belong to a span or have no letter get the term ''.
    """
    words = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    starts = [a for a, _ in words]
    free = np.ones(len(words), bool)
    places = []
    for start, _, end in spans:
        low, high = int(np.searchsorted(starts, start, "right")) - 1, int(np.searchsorted(starts, end))
        free[low:high] = False
        places.append((text[start:end].lower(), low, high))
    return [(as_term(text[a:b]) if f else "", a, b) for (a, b), f in zip(words, free)], places


def neighbours(text: str, spans: list[tuple[int, int, int]], reach: int = REACH) -> dict[str, set[str]]:
    """The terms around each entity of the text."""
    words, places = free_words(text, spans)
    found: dict[str, set[str]] = {}
    for entity, low, high in places:
        around = words[max(0, low - reach):low] + words[high:high + reach]
        found.setdefault(entity, set()).update(term for term, _, _ in around if term)
    return found


_NEAR = "struct<entity:string,terms:array<string>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's spans and its entities with the terms beside them; the text itself only where it has any."""
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    near = pa.struct([("entity", pa.string()), ("terms", pa.list_(pa.string()))])
    for part in text_slices(batches):
        texts = part.column("text").to_pylist()
        spans = [personal_spans(t) for t in texts]
        named = [[dict(zip(("start", "kind", "end"), s)) for s in row] for row in spans]
        beside = [[{"entity": e, "terms": sorted(terms)} for e, terms in neighbours(t, s).items()] if s else []
                  for t, s in zip(texts, spans)]
        kept = [t if s else None for t, s in zip(texts, spans)]
        yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("version"), pa.array(named, pa.list_(span)),
                                          pa.array(beside, pa.list_(near)), pa.array(kept, pa.string())],
                                         ["doc", "version", "base", "near", "text"])


def _spans_of(row: list[dict]) -> list[tuple[int, int, int]]:
    return [(s["start"], s["kind"], s["end"]) for s in row]


def _terms_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, term)`` for each distinct term of a text."""
    for part in text_slices(batches):
        for key, text, base in zip(*(part.column(c).to_pylist() for c in ("id", "text", "base"))):
            terms = sorted({term for term, _, _ in free_words(text, _spans_of(base))[0] if term})
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(terms), pa.int64()), pa.array(terms, pa.string())], ["id", "term"])


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places in a text of the terms in ``telling``."""
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("disclosure", pa.float64())])
    for part in text_slices(batches):
        marked = []
        for text, base, telling in zip(*(part.column(c).to_pylist() for c in ("text", "base", "telling"))):
            told = {t["term"]: t["disclosure"] for t in telling}
            marked.append([{"start": a, "kind": KINDS.index("term"), "end": b, "disclosure": told[term]}
                           for term, a, b in free_words(text, _spans_of(base))[0] if term in told])
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(marked, pa.list_(span))], ["id", "terms"])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a slice's texts each term occurs."""
    for part in text_slices(batches):
        words = split_words(part.column("text"))
        terms: dict[str, int] = {}
        code = np.array([terms.setdefault(as_term(w), len(terms)) for w in words.distinct.to_pylist()], np.int64)
        if len(code):
            text = np.repeat(np.arange(part.num_rows), np.diff(words.starts))
            pairs = np.unique(text * len(terms) + code[words.codes])
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(terms)), pa.array(np.bincount(pairs % len(terms), minlength=len(terms)))], ["term", "n"])


def disclosures(near: DataFrame, entities: DataFrame, texts: DataFrame) -> DataFrame:
    """``(entity, term, disclosure, with_entity)`` of all terms that stand beside an entity, be it in a single document.

    ``near`` has a row for each text, entity and term beside it, ``entities`` the number
    of texts ``with_entity``.
    """
    together = stored(near.groupBy("entity", "term").agg(F.count("*").alias("both")), "together")
    terms = together.select("term").distinct()
    if together.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS:
        terms = F.broadcast(terms)
    counted = (texts.select("text").mapInArrow(_document_counts, "term string, n long").join(terms, "term", "left_semi")
               .groupBy("term").agg(F.sum("n").alias("with_term")))
    total = F.lit(float(max(texts.count(), 2)))
    gained = F.log(F.col("both") * total / (F.col("with_term") * F.col("with_entity")))
    return together.join(counted, "term").join(entities, "entity").select(
        "entity", "term", (gained / F.greatest(F.log(total / F.col("with_entity")), F.lit(1e-9))).alias("disclosure"), "with_entity")


def revealing_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", generalise_at: float = GENERALISE_AT,
                    ) -> DataFrame:
    """``(id, version, base, terms)`` for every row with an id, repeated ids included; ``version`` is a hash of the text.

    ``base`` has the ``(start, kind, end)`` of addresses and numbers.  A word that stands
    beside an entity in any document and discloses at least ``generalise_at`` of it is
    revealing wherever a document holds that entity: ``terms`` has the
    ``(start, kind, end, disclosure)`` of all its occurrences there, however far from the
    entity.  Places count characters.  Missing and empty texts have neither.
    """
    texts = identified(docs, id_col, text_col)
    scanned = texts.select(F.col("id").alias("doc"), F.xxhash64("text").alias("version"), "text").mapInArrow(
        _scan, f"doc long, version long, base array<{_SPAN}>, near array<{_NEAR}>, text string")
    # From here on, id numbers the rows, as several may have the same document id.
    found = stored(scanned.withColumn("id", F.monotonically_increasing_id()), "personal-data")
    held = found.select("id", F.explode("near").alias("n")).select("id", "n.*")
    near = held.select("id", "entity", F.explode("terms").alias("term"))
    entities = held.groupBy("entity").agg(F.count("*").alias("with_entity"))
    telling = stored(disclosures(near, entities, texts).filter(F.col("disclosure") >= generalise_at), "revealing-terms")

    # A term can also be found beside an entity in one document and stand far from it in another.  These are joined by
    # the term, which is rare if it reveals anything, and not by the entity, which may be in very many documents.
    shared = telling.filter("with_entity > 1")
    elsewhere = (found.join(held.join(shared.select("entity").distinct(), "entity", "left_semi").select("id").distinct(), "id", "left_semi")
                 .select("id", "text", "base").mapInArrow(_terms_of_texts, "id long, term string")
                 .join(shared, "term").join(held.select("id", "entity"), ["id", "entity"], "left_semi"))
    own = (near.join(telling, ["entity", "term"]).select("id", "term", "disclosure")
           .union(elsewhere.select("id", "term", "disclosure"))
           .groupBy("id", "term").agg(F.max("disclosure").alias("disclosure"))
           .groupBy("id").agg(F.collect_list(F.struct("term", "disclosure")).alias("telling")))
    terms = (found.filter("text IS NOT NULL").select("id", "text", "base").join(own, "id")
             .mapInArrow(_mark, f"id long, terms array<{_MARKED}>"))
    return (found.select("id", "doc", "version", "base").join(terms, "id", "left")
            .select(F.col("doc").alias("id"), "version", "base", F.coalesce("terms", F.array()).alias("terms")))


def sanitised(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              remove_at: float = REMOVE_AT) -> DataFrame:
    """``(id, text)`` with all spans of ``revealing_spans`` taken out.

    Addresses and numbers give way to their kind in brackets, revealing terms to
    ``[number]``, ``[name]`` or ``[word]``, and those above ``remove_at`` to nothing.
    Every row with an id stays, repeated ones too.
    """
    def general(word: str) -> str:
        return "[number]" if any(map(str.isdigit, word)) else "[name]" if word[:1].isupper() else "[word]"

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            out = []
            for text, base, terms in zip(*(part.column(c).to_pylist() for c in ("text", "base", "terms"))):
                parts, at = [], 0
                for s in sorted([*base, *terms], key=lambda s: (s["start"], s["kind"])):
                    start = max(at, s["start"])
                    if s["end"] <= at:
                        continue
                    new = f"[{KINDS[s['kind']]}]" if "disclosure" not in s else \
                        "" if s["disclosure"] > remove_at else general(text[s["start"]:s["end"]])
                    parts += [text[at:start], new]
                    at = s["end"]
                out.append("".join([*parts, text[at:]]))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(out, pa.string())], ["id", "text"])

    texts = identified(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    return texts.join(spans.dropDuplicates(["id", "version"]), ["id", "version"]).mapInArrow(rewrite, "id long, text string")


def _written(spans: Column) -> Column:
    """``kind:start:end`` of all spans, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much personal data of each kind it has and where, revealing terms included."""
    found = revealing_spans(documents(spark, tables_dir))
    plain = F.transform("terms", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select(
        F.col("id").alias("doc_id"),
        *(_count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:4])),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.concat("base", plain)).alias("spans"),
        F.size("terms").cast("long").alias("n_terms"))
