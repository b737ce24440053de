"""Judging urls: by rules where one fits, else by the words in the host's name and the path.

Host names run words together.  The likeliest way to split a name into words is found
by Viterbi search, with each word's frequency in the texts of the pages.  A multinomial
naive Bayes model then compares how often words occur in allowed and in blocked urls;
it learns from the urls that the rules decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandspark.llm.common import stored
from demandspark.sources.tables import read_table


class Rule(NamedTuple):
    """Covers ``host`` and its subdomains, where the path starts with ``path``."""
    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)
#: Longer words are not looked for; a host label has 63 characters at most.
LONGEST_WORD = 20
#: Models of up to this many words are sent to all executors; larger ones are joined by a shuffle.
BROADCAST_WORDS = 500_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without a ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, lower), F.regexp_extract(url, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` of the words in the column ``html``, without tags."""
    plain = F.regexp_replace(F.lower(F.coalesce(F.col("html").cast("string"), F.lit(""))), "<[^>]*>", " ")
    return (texts.select(F.explode(F.split(plain, r"[^\p{L}\p{N}]+")).alias("word"))
            .filter((F.col("word") != "") & (F.length("word") <= LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n")))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words that make up ``name``.  An unknown word is ten times rarer for each further character."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[start][0] + (math.log(counts[word] / total) if (word := name[start:end]) in counts
                                           else -math.log(total) - (end - start) * math.log(10)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented_hosts(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``(host, words)`` of distinct hosts; ``counts`` has how often each word occurs."""
    labels = hosts.select("host", F.explode(F.split("host", r"[^\p{L}\p{N}]+")).alias("label")).filter("label <> ''")
    names = stored(labels.select("label").distinct(), "host-labels")
    parts = (names.withColumn("start", F.explode(F.sequence(F.lit(1), F.length("label"))))
             .withColumn("size", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("label") - F.col("start") + 1))))
             .select("label", F.expr("substring(label, start, size)").alias("word")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1
    known = (names.join(parts.join(counts, "word").groupBy("label").agg(F.collect_set(F.struct("word", "n")).alias("known")),
                        "label", "left"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [split_name(label, {w["word"]: w["n"] for w in known or ()}, total)
                     for label, known in zip(batch.column("label").to_pylist(), batch.column("known").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(words, pa.list_(pa.string()))], ["label", "words"])

    return (labels.join(known.mapInArrow(split, "label string, words array<string>"), "label")
            .groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words")))


def judged_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """``(id, host, path, rule, verdict, words)`` for every row.

    ``verdict`` is that of the longest fitting rule, else the class for which the url's
    words are likelier; ties and urls without words go by the classes' frequency, and to
    ``allow`` where that is equal too.  A url that is missing or has no ``://`` has no
    host, path or rule.
    """
    host, path = url_parts(F.col(f"`{url_col}`"))
    urls = stored(pages.select(F.col(f"`{id_col}`").cast("long").alias("id"), host.alias("host"), path.alias("path"))
                  .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)), "urls")
    counts = stored(word_counts(pages.select(F.col(f"`{html_col}`").alias("html"))), "page-words")
    hosts = segmented_hosts(urls.select("host").distinct(), counts)
    path_words = F.filter(F.split(F.regexp_replace(F.lower("path"), r"\p{N}+", "0"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    worded = stored(urls.join(hosts, "host", "left").withColumn(
        "words", F.concat(F.coalesce("words", F.array().cast("array<string>")), path_words)), "url-words")

    taught = worded.filter("fit IS NOT NULL").select((F.col("fit.verdict") == "block").cast("long").alias("block"))
    blocked, allowed = taught.agg(F.coalesce(F.sum("block"), F.lit(0)), F.coalesce(F.sum(1 - F.col("block")), F.lit(0))).first()
    # The words of undecided urls belong to the vocabulary too, with both counts 0.
    block = F.when(F.col("fit").isNotNull(), (F.col("fit.verdict") == "block").cast("long"))
    seen = stored(worded.select(block.alias("block"), F.explode("words").alias("word")).groupBy("word").agg(
        F.coalesce(F.sum("block"), F.lit(0)).alias("block"), F.coalesce(F.sum(1 - F.col("block")), F.lit(0)).alias("allow")), "url-model")
    all_block, all_allow, distinct = seen.agg(
        F.coalesce(F.sum("block"), F.lit(0)), F.coalesce(F.sum("allow"), F.lit(0)), F.greatest(F.count("*"), F.lit(1))).first()
    prior = math.log((blocked + 1) / (allowed + 1))
    sizes = math.log((all_allow + distinct) / (all_block + distinct))
    weights = seen.select("word", (F.log((F.col("block") + 1) / (F.col("allow") + 1)) + sizes).alias("weight"))
    odds = (worded.filter("fit IS NULL").select("host", "path", "words").distinct()
            .select("host", "path", F.explode("words").alias("word"))
            .join(F.broadcast(weights) if distinct <= BROADCAST_WORDS else weights, "word")
            .groupBy("host", "path").agg(F.sum("weight").alias("odds")))
    learned = F.when(F.coalesce("odds", F.lit(0.0)) + prior > 0, "block").otherwise("allow")
    return (worded.join(odds, ["host", "path"], "left")
            .select("id", "host", "path", "fit.rule", F.coalesce("fit.verdict", learned).alias("verdict"), "words"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every page its url's host and path, the rule that fits, and whether it is allowed or blocked."""
    return judged_urls(read_table(spark, tables_dir, "pages")).withColumnRenamed("id", "page_id")
