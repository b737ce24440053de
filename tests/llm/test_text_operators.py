"""The text operators on small made-up rows, against brute force, round trips and known answers."""

import base64
import hashlib
import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandspark.llm import (decontamination, exact_dedup, language_model, near_dedup, personal_data, pieces,
                             token_store, toxicity, url_filter, warc)

WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "na pe ri so tu va we".split()]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def frame(spark, rows, extra=True):
    """Documents with further columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({"id": F.lit("x"), "digest": F.lit(1), "n": F.lit(None).cast("int")}) if extra else df


ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "é İ ß 　 \x00"), (904, "one two"), (None, "no id"), (905, "x" * 70000)]


def test_exact_groups(spark):
    rows = [(k, "Same Text" if k % 2 else "SAME text") for k in range(60)] + [(100, "É"), (101, "é"), *ODD]
    got = {r["id"]: r for r in exact_dedup.exact_groups(frame(spark, rows), counters=8).collect()}
    assert {got[k]["keep_id"] for k in range(60)} == {59} and got[3]["group_size"] == 60
    assert got[100]["keep_id"] == 100 and got[900]["keep_id"] == 901 and None not in got
    kept = exact_dedup.drop_exact_duplicates(spark, frame(spark, rows), "")
    assert kept.columns == frame(spark, rows).columns and kept.count() == len(rows) - 60
    assert exact_dedup.exact_groups(frame(spark, [])).count() == 0


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(3)
    empty = near_dedup.parity_sketch(np.zeros(0, np.uint64))
    assert len(empty) == near_dedup.SKETCH_WORDS and not empty.any()
    for size in (1, 5, 100, 3000):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        b = np.unique(np.concatenate([a[size // 5:], rng.integers(0, 2**63, size // 4).astype(np.uint64)]))
        bits = sum(int(x).bit_count() for x in (near_dedup.parity_sketch(a) ^ near_dedup.parity_sketch(b)).view(np.uint64))
        apart = len(np.setxor1d(a, b))
        assert bits <= apart and (size > 100 or bits >= 0.9 * apart)


def test_near_groups_equal_brute_force(spark):
    rows, base = [], prose(1, 120)
    for k in range(60):
        copy = list(base)
        for at in random.Random(k).sample(range(120), k % 8):
            copy[at] = f"new{k}x{at}"
        rows.append((k, " ".join(copy)))
    rows += [(100 + k, " ".join(prose(k, 80))) for k in range(20)] + [(200, rows[0][1].upper()), *ODD]
    texts = {i: near_dedup.shingle_set(t or "") for i, t in rows if i is not None}
    root = {i: i for i in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in texts.items():
        for j, b in texts.items():
            if i < j and a & b and 100 * len(a & b) >= 75 * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
    got = near_dedup.near_groups(frame(spark, rows)).collect()
    assert {r["id"]: r["component_id"] for r in got} == {i: find(i) for i in texts}
    assert {r["id"]: r["n_shingles"] for r in got} == {i: len(t) for i, t in texts.items()}
    assert near_dedup.near_groups(frame(spark, [])).count() == 0


def test_benchmark_passages(spark):
    items = [(k, " ".join(prose(50 + k, 20 + k))) for k in range(8)] + [(8, None), (9, "too short")]
    one_word_off = items[7][1].split()
    one_word_off[2] = "other"
    rows = [(1, " ".join(prose(3, 50) + items[2][1].upper().split() + prose(4, 50))), (2, " ".join(prose(5, 200))),
            (3, " ".join(one_word_off)), (4, " ".join(items[5][1].split()[:12])), *ODD]
    found = decontamination.benchmark_passages(
        frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["id"], r["item_id"]) for r in found} == {(1, 2), (3, 7)}
    assert next((r["start"], r["length"], r["similarity"]) for r in found if r["id"] == 1) == (50, 22, 1.0)


def test_long_texts_and_repeated_ids_meet_a_benchmark_too_large_to_send(spark, monkeypatch):
    items = [(k, " ".join(prose(50 + k, 20 + k))) for k in range(8)]
    rows = [(1, " ".join(prose(3, 20000) + items[2][1].split() + prose(4, 300))), (1, items[4][1]), (1, items[4][1]),
            (2, " ".join(prose(5, 200) + items[6][1].split()[:-1])), *ODD]
    found = []
    for limit in (decontamination.BROADCAST_ROWS, 0):
        monkeypatch.setattr(decontamination, "BROADCAST_ROWS", limit)
        found.append(sorted(map(tuple, decontamination.benchmark_passages(
            frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect())))
    assert found[0] == found[1] and [r[:2] for r in found[0]] == [(1, 2), (1, 4), (2, 6)]


def test_repeated_ids_keep_their_own_personal_data(spark):
    # invented addresses
    rows = [(1, "ask the beekeeper at ann@mail.example.org"), (1, "no address"), (1, "or bob@mail.example.org"), (1, "no address")]
    docs = frame(spark, rows + [(k, " ".join(prose(k, 9))) for k in range(2, 9)] + ODD)
    spans = personal_data.revealing_spans(docs)
    assert sorted(len(r["base"]) for r in spans.filter("id = 1").collect()) == [0, 0, 1, 1]
    clean = personal_data.sanitised(docs, spans)
    assert spans.count() == clean.count() == docs.filter("doc_id IS NOT NULL").count()
    texts = [r["text"] for r in clean.filter("id = 1").collect()]
    assert texts.count("no address") == 2 and sum("[email]" in t for t in texts) == 2


def test_personal_data_and_revealing_terms(spark):
    # invented addresses, numbers and names
    text = "Call +49 (30) 1234567 or mail a.b@c.example.org, 10.0.0.255 but not 1.2.3.256; card 4111 1111 1111 1111."
    kinds = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.personal_spans(text)]
    assert kinds == [("phone", "+49 (30) 1234567"), ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111 1111 1111")]
    rows = [(k, f"the beekeeper wrote to zed@mail.example.org number {k}") for k in range(4)]
    rows += [(10 + k, f"the note {k} was wrote to number " + " ".join(prose(k, 9))) for k in range(60)] + ODD
    docs = frame(spark, rows)
    spans = personal_data.revealing_spans(docs)
    terms = {r["id"]: [rows[r["id"]][1][t["start"]:t["end"]] for t in r["terms"]] for r in spans.filter("id < 4").collect()}
    assert terms[0] == ["beekeeper"]
    clean = {r["id"]: r["text"] for r in personal_data.sanitised(docs, spans).collect()}
    assert clean[1] == "the  wrote to [email] number 1" and clean[900] == "" and clean[10] == rows[4][1]


def test_an_entity_in_one_document_has_revealing_terms(spark):
    # invented address and name
    rows = [(0, "the beekeeper wrote to ann@mail.example.org today")]
    rows += [(k, "the note was wrote to all today " + " ".join(prose(k, 9))) for k in range(1, 60)]
    terms = personal_data.revealing_spans(frame(spark, rows)).filter("size(terms) > 0").collect()
    assert [(r["id"], [rows[0][1][t["start"]:t["end"]] for t in r["terms"]]) for r in terms] == [(0, ["beekeeper"])]


def test_revealing_terms_are_marked_far_from_their_entity(spark):
    # invented address and name
    far = "the note was wrote to all today " * 3
    rows = [(0, f"Beekeeper {far} the beekeeper wrote to ann@mail.example.org today {far} (beekeeper)"),
            (1, f"ann@mail.example.org {far} beekeeper"), (2, f"{far} beekeeper")]
    rows += [(k, far + " ".join(prose(k, 9))) for k in range(3, 200)]
    docs = frame(spark, rows)
    spans = personal_data.revealing_spans(docs)
    found = {r["id"]: [rows[r["id"]][1][t["start"]:t["end"]] for t in r["terms"]] for r in spans.filter("id < 3").collect()}
    assert found == {0: ["Beekeeper", "beekeeper", "(beekeeper)"], 1: ["beekeeper"], 2: []}
    clean = {r["id"]: r["text"] for r in personal_data.sanitised(docs, spans).filter("id < 3").collect()}
    assert "eekeeper" not in clean[0] + clean[1] and clean[2] == rows[2][1]


@pytest.mark.parametrize("frequent, part", [(4_000_000, 2_000_000), (4_000_000, 300), (20, 300)])
def test_backoff_model_equals_brute_force_and_adds_up_to_one(spark, monkeypatch, frequent, part):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(language_model, "PART_TOKENS", part)
    corpus = [(k, " ".join(random.Random(k).choices(WORDS[:12], range(12, 0, -1), k=40))) for k in range(60)]
    chains = [["<s>", *t.split(), "</s>"] for _, t in corpus]
    singles = Counter(w for c in chains for w in c[1:])
    pairs = Counter(p for c in chains for p in zip(c, c[1:]))
    assert min(pairs.values()) == 1
    before, total = Counter(w for c in chains for w in c[:-1]), sum(singles.values())

    def kept(n, counts):
        seen = Counter(counts.values())
        ratio = (n + 1) * seen[n + 1] / (n * seen[n])
        return n * ratio if n <= language_model.DISCOUNTED and 0 < ratio < 1 else n

    p = {w: kept(n, singles) / (total + 1) for w, n in singles.items()}
    p["unseen"] = 1 - sum(p.values())

    def after(first, word):
        own = {w: kept(n, pairs) / (before[first] + 1) for (f, w), n in pairs.items() if f == first}
        return own[word] if word in own else p[word] * (1 - sum(own.values())) / (1 - sum(p[w] for w in own))

    assert all(abs(sum(after(first, w) for w in p) - 1) < 1e-9 for first in before)
    probes = [(0, ""), (1, "unseen"), *((k + 2, " ".join([*prose(k, 3), WORDS[k]])) for k in range(12)), *corpus[40:]]
    probes = [(k, " ".join(w if w in singles else "unseen" for w in t.split())) for k, (_, t) in enumerate(probes)]
    learned = [(k + 1000, t) for k, t in corpus]
    probes += [(2000, ""), (2000, ""), (2000, probes[3][1])]  # repeated ids, one of them with another text
    rows = language_model.text_scores(frame(spark, learned + probes), F.col("doc_id").between(1000, 1999)).collect()
    assert Counter(r["id"] for r in rows) == Counter(k for k, _ in learned + probes)
    twice = sorted(r["score"] for r in rows if r["id"] == 2000)
    probes = probes[:-3]
    got = {r["id"]: r for r in rows}
    assert np.allclose(twice, sorted([got[0]["score"], got[0]["score"], got[3]["score"]]))
    for k, text in probes:
        chain = ["<s>", *text.split(), "</s>"]
        assert abs(got[k]["score"] - sum(np.log10(after(a, b)) for a, b in zip(chain, chain[1:]))) < 1e-6
        base = sum(np.log10((singles[w] + 0.5) / (total + 0.5 * (len(singles) + 1))) for w in chain[1:])
        assert abs(got[k]["base_score"] - base) < 1e-6
    assert got[1]["n_known"] == 1 and got[1]["n_tokens"] == 2 and got[1]["train_tokens"] == total
    empty = language_model.text_scores(frame(spark, ODD), F.lit(False)).collect()
    assert all(r["n_known"] == 0 and r["score"] == 0 for r in empty) and len(empty) == 6


def test_toxicity_learns_and_handles_odd_texts(spark):
    # made-up insult among made-up words
    rows = [(k, " ".join(prose(k, 30) + (["grumblefink"] if k % 4 == 0 else []))) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    scores = {r["id"]: r["score"] for r in toxicity.toxicity_scores(frame(spark, rows + ODD), labels).collect()}
    assert all((scores[k] >= toxicity.THRESHOLD) == (k % 4 == 0) for k in range(400))
    assert scores[900] == scores[901] < 0.5
    none = toxicity.toxicity_scores(frame(spark, rows[:5]), labels.limit(0)).collect()
    assert [r["score"] for r in none] == [0.0] * 5


def test_url_rules_and_name_splitting(spark):
    assert url_filter.split_name("cheappills", {"cheap": 50, "pills": 30, "heap": 40, "a": 90}, 1000) == ["cheap", "pills"]
    pages = spark.createDataFrame([
        (1, "http://A.Example.com/en/x?q#f", "cheap pills"), (2, "http://www.example.com/en/", None), (3, "https://b.net/es/1", ""),
        (4, None, "x"), (5, "no scheme", "x"), (6, "http://b.org", "x"), (7, "http://notexample.com/en/", "x")],
        "page_id long, url string, html string").withColumn("host", F.lit(1))
    got = {r["id"]: (r["host"], r["path"], r["rule"]) for r in url_filter.judged_urls(pages).collect()}
    assert got == {1: ("a.example.com", "/en/x", "example.com/en/"), 2: ("www.example.com", "/en/", "www.example.com/en/"),
                   3: ("b.net", "/es/1", "net/es/"), 4: ("", "", None), 5: ("", "", None), 6: ("b.org", "", None),
                   7: ("notexample.com", "/en/", "com/")}


def test_url_words_are_counted_by_themselves(spark):
    # badipa and lekiru are made-up words whose 64-bit hashes agree in their lowest 16 bits
    urls = [f"http://a.net/es/{'badipa' if k < 20 else 'x'}" for k in range(25)]
    urls += [f"http://a.com/{'lekiru' if k < 5 else 'x'}" for k in range(25)]
    urls += ["http://b.org/badipa", "http://b.org/lekiru"]
    pages = spark.createDataFrame([(k, url, "a b com net org") for k, url in enumerate(urls)], "page_id long, url string, html string")
    got = {r["path"]: r["verdict"] for r in url_filter.judged_urls(pages).filter("rule IS NULL").collect()}
    assert got == {"/badipa": "block", "/lekiru": "allow"}


def test_archive_round_trip_and_damage(spark):
    records = [warc.response_record(k, f"http://a.org/{k}\r\n", (f"<p>{k}</p>" * 50).encode()) for k in range(300)]
    file = io.BytesIO()
    writer = warc.ArchiveWriter(file, records)
    for record in records:
        writer.add(record)
    data = file.getvalue()
    assert [r.payload for r in warc.read_archive(io.BytesIO(data))] == [(f"<p>{k}</p>" * 50).encode() for k in range(300)]
    with pytest.raises(ValueError, match="cut off"):
        list(warc.read_archive(io.BytesIO(data[:-5])))
    with pytest.raises(ValueError, match="long"):
        warc.parse_record(records[0][:-1])
    assert warc.record_number(warc.record_id(-7)) == -7


def test_archived_pages_refer_to_the_largest_id(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é"), (None, "u", "x")],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"])
           for r in warc.read_archives(warc.write_archives(pages, str(tmp_path / "a"))).collect()}
    assert got == {1: (4, "revisit", 2), 2: (4, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None),
                   5: (2, "response", None)}


def test_pages_with_one_id_get_a_record_each(spark, tmp_path):
    rows = [(1, "u", "same"), (1, "u", "other"), (2, "u", "same"), (2, "u", "same"), (3, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, str(tmp_path / "a"))).collect()
    digests = {t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in ("same", "other")}
    assert sorted((r["page_id"], r["payload_digest"], r["refers_to"] or 0) for r in got) == sorted(
        [(1, digests["same"], 2), (1, digests["other"], 3), (2, digests["same"], 0), (2, digests["same"], 0), (3, digests["other"], 0)])


@pytest.mark.parametrize("planes", [token_store.BYTE_PLANES, token_store.BIT_PLANES])
def test_token_file_round_trip(planes):
    random_ids = np.random.default_rng(0)
    docs = [random_ids.integers(0, 2**32, n, dtype=np.uint32) for n in (0, 5, 300, 1, 0, 64)]
    sink = pa.BufferOutputStream()
    writer = token_store.TokenWriter(sink, block=64, planes=planes)
    for k, ids in enumerate(docs):
        writer.add(np.array([k]), np.array([len(ids)]), ids)
    total = writer.close()
    read = list(token_store.TokenReader(pa.BufferReader(sink.getvalue())))
    assert total == 370 and [k for k, _, _ in read] == list(range(6)) and [s for _, s, _ in read] == [0, 0, 5, 305, 306, 306]
    assert all((a == b).all() for a, (_, _, b) in zip(docs, read))


def test_token_ids_equal_the_tokenizer(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [r for r in ODD if r[0]] + [(1, "It's  a\n\n test ,\x1c x　　y 12\t3 "), (2, " lead"), (3, "don't  \n z"),
                                    (4, "a <|endoftext|> b"), (5, "<|endoftext|><|endoftext|>  x<|endoftext|"), (6, "it  <|endoftext|>'s")]
    plain, expected, start = Tokenizer.from_file(path), [], 0
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, token_store.END_ID], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    files = token_store.write_tokens(frame(spark, rows), path, str(tmp_path / "t"))
    assert list(map(tuple, token_store.read_tokens(files).orderBy("start").collect())) == expected


def test_pieces_restore_every_text_and_are_best(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [r for r in ODD if r[0]] + [(1, "  two  spaces \n\n▁ mark 你好 🙂")]
    got = pieces.encode_pieces(frame(spark, rows), path).collect()
    assert len(got) == len(rows) and all(r["restored"] for r in got)
    vocabulary = pieces.PieceVocabulary(path)
    score = dict(zip((vocabulary.bytes[i].decode() for i in vocabulary._ids), vocabulary._scores))

    def best(word):
        sums = [0.0]
        for end in range(1, len(word) + 1):
            sums.append(max(sums[a] + score.get(word[a:end], -1e9) for a in range(end)))
        return sums[-1]

    words = [" " + w for w in ("international", "grumblefink", "the", "aaaaaaa")]
    for word, ids in zip(words, vocabulary.segment(words)):
        assert abs(sum(score[vocabulary.bytes[i].decode()] for i in ids) - best(word)) < 1e-9
