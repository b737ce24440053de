"""Collocations, fingerprints and the filter audit against brute force on small made-up texts."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from demandspark.llm import collocations, filter_audit, fingerprints

WORDS = [a + b for a in "ba ce di fo gu ha".split() for b in "na pe ri so".split()]
ODD = [None, "", " \t\n", "one", ". , ;", "É é é \x00 \x1c", "x" * 50_000, "a b\x0ba b", "$ " * 300]


def texts(seed: int, n: int) -> list:
    """Made-up texts with frequent phrases, punctuation and capitals."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        words = [rng.choice(WORDS) if rng.random() < 0.7 else "new york city" for _ in range(rng.randrange(60))]
        out.append("".join(w + rng.choice([" ", "  ", "\t", ". ", ", ", "\n", " "]) for w in words).replace("na ", "NA "))
    return out


def all_collocations(rows, least, longest):
    n, found = Counter(), defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, count in found.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= 100 * frequent[p[i:i + k]]}
        for p in frequent.keys() - inside:
            score, k = min((1000 * count[p] * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            yield lang, " ".join(p), count[p], count[p[:k]], count[p[k:]], n[lang], score


def test_collocations_equal_brute_force(spark):
    rows = [(lang, t) for lang, t in zip(itertools.cycle(["en", "de", None]), texts(1, 90) + ODD)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, word int")
    got = collocations.collocations(df, least=5)
    want = sorted(all_collocations(rows, 5, 5))
    assert len(want) > 20 and sorted(map(tuple, got.collect())) == want
    best = collocations.best_per_lang(got, most=5).collect()
    for lang in ("en", "de", "und"):
        order = sorted((w for w in want if w[0] == lang), key=lambda w: (-w[6], -w[2], w[1].encode()))[:5]
        assert [(r["phrase"], r["rank"]) for r in sorted(best, key=lambda r: r["rank"]) if r["lang"] == lang] \
            == [(w[1], k + 1) for k, w in enumerate(order)]
    assert collocations.collocations(df.limit(0)).count() == 0


def test_tiles_count_the_same_as_sorting():
    rng = np.random.default_rng(5)
    ids = rng.integers(1, 2**63, 3000).astype(np.uint64)
    left, right = (ids[np.minimum(rng.geometric(0.01, 200_000), 2999)] for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist()))
    for ranked in (ids[:collocations.RANKED], ids[:0]):
        assert Counter(dict(((a, b), n) for a, b, n in zip(*map(np.ndarray.tolist, collocations.count_pairs(left, right, ranked))))) == want


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    n, a, left, right = 987_654_321_987, 123_456_789_013, 223_456_789_019, 323_456_789_017
    one = spark.createDataFrame([(1, "en", "w", left, [left], [left], n)],
                                "id long, lang string, phrase string, a long, firsts array<long>, lasts array<long>, n long")
    two = spark.createDataFrame([(2, "en", "w v", a, [left, a], [right, a], n, 1, 3)],
                                "id long, lang string, phrase string, a long, firsts array<long>, lasts array<long>, n long, "
                                "left long, right long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: [one, two])
    assert collocations.collocations(one, longest=2).first()["score"] == 1000 * a * n // (left * right)


def test_fingerprints_of_edited_texts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(fingerprints, "ROWS_PER_BUCKET", 7)
    rows = list(enumerate(texts(2, 80) + ODD + ["same text again"] * 3 + ["Ⅷ𝔸é" * 40], 5))
    random.Random(1).shuffle(rows)
    spark.createDataFrame([(*r, 0) for r in rows] + [(None, "no id", 0)], "doc_id long, text string, lent int").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (i, text), (j, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        r = got[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r["same_until"] == len(os.path.commonprefix([text, edited]))
        assert r["near_next"] == fingerprints.likeness(r["fingerprint"], got[j]["fingerprint"])
        assert (r["fingerprint"] == got[j]["fingerprint"]) == (text == following)
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (text == edited)
        if len(text) > 100 and text != edited:
            assert 0.1 < r["near_edited"] < 1 and r["near_edited"] > r["near_next"]


@pytest.mark.parametrize("rows", [[], [(3, "alone")]])
def test_fingerprints_of_few_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert [r["near_next"] for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()] == [1.0] * len(rows)


def test_spans_are_equal_where_their_texts_are():
    text = "abcabcabdabcabcabdabc" * 3
    hashes = fingerprints.PrefixHashes(np.array(list(map(ord, text)), np.uint64))
    pairs = np.array(list(itertools.product(range(len(text)), repeat=2)))
    most = len(text) - pairs.max(1)
    want = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairs]
    assert hashes.common_extension(pairs[:, 0], pairs[:, 1], most).tolist() == want


def test_word_counts_of_texts():
    rows = ["", " ", "a a b", "x" * 40 + " " + "x" * 40 + " " + "x" * 20 + "y" + "x" * 19, "É É é \x00 \x00 a\x0bb",
            "abcdefgh abcdefgh abcdefghi", *texts(3, 40), *filter(None, ODD)]
    got = filter_audit.text_counts(pa.array(rows))
    for k, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert [int(got[c][k]) for c in ("words", "distinct", "capitals", "points", "symbols")] == [
            len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))]


def test_filter_interactions_equal_brute_force(spark, tmp_path):
    rng = random.Random(4)
    long = [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.choice([150, 250, 900]))) + rng.choice(["", " $", " ABCDEFG" * 9])
            for _ in range(30)]
    rows = [(i, rng.choice(["web", "", None, "news"]), t) for i, t in enumerate(long + rng.choices(long, k=30) + ODD)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 70, 2)]
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, fails int").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    good, toxic, first, failing = {i for i, q, _ in labels if q}, {i for i, _, x in labels if x}, {}, {}
    for i, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing[i] = {f for f, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text), first.setdefault(text, i) < i)) if bad}
    want, shapley = {}, Counter()
    for part in {p or "" for _, p, _ in rows}:
        ids = {i for i, p, _ in rows if (p or "") == part}
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(ids)
            for step, f in enumerate(order, 1):
                fails = {i for i in ids if f in failing[i]}
                gone = left & fails
                want[part, order, step] = [len(left - gone), len(gone), len(fails - left), sum(failing[i] == {f} for i in ids),
                                           len(gone & good), len(gone & toxic)]
                shapley[part, f] += len(gone)
                left -= gone
    got = filter_audit.filter_interactions(spark, str(tmp_path)).collect()
    assert {tuple(r[:3]): list(r[3:9]) for r in got} == want and len(got) == len(want)
    assert all(r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]] for r in got)
