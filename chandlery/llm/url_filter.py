"""Judge web addresses by a rule list and, beyond it, by the words they hold.

Host names run words together ("cheappills"). A unigram model splits each name
into its likeliest words (Viterbi), and a multinomial naive Bayes model scores
the words of host and path.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.workspace import stored
from chandlery.sources.tables import read_table

# Verdict, host and path prefix of each rule.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Words that mark a host as unwanted in the training sample.
UNWANTED = ("adult", "ads", "bet", "bets", "casino", "gambling", "pills", "poker", "porn", "spam", "viagra", "xxx")

# Most addresses that the classifier is fitted on.
SAMPLE_URLS = 50_000
# Longer runs of letters are never one word; they are split.
LONGEST_WORD = 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple) -> Column:
    """The longest fitting rule as a struct of ``length``, ``rule`` and
    ``verdict``, or null. A rule fits its host and every subdomain of it, on
    paths that start with the rule's. ``rules`` is a short list."""
    fits = [
        F.when(
            ((host == name) | host.endswith("." + name)) & path.startswith(prefix),
            F.struct(
                F.lit(len(name + prefix)).alias("length"), F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")
            ),
        )
        for verdict, name, prefix in rules
    ]
    return F.array_max(F.array(*fits))


def split_words(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The likeliest words of ``name``. A piece outside the vocabulary costs
    ``unknown`` for each character, so known words win where they fit."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            cost = costs.get(word)
            options.append((best[start][0] + (unknown * (len(word) + 1) if cost is None else cost), start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


class UrlModel:
    """Word costs and the log-odds of each word for unwanted addresses.

    ``other_words`` is the number of counted words that ``word_counts`` leaves out.
    """

    def __init__(self, word_counts: Counter, urls: list[tuple[str, str]], other_words: int = 0):
        total = sum(word_counts.values()) + other_words + 1
        self.costs = {w: math.log(total / n) for w, n in word_counts.items()}
        self.unknown = math.log(total) + 1
        self._split: dict[str, list[str]] = {}
        by_class = {True: Counter(), False: Counter()}
        sizes = Counter()
        for host, path in urls:
            words = self.words(host, path)
            unwanted = not set(UNWANTED).isdisjoint(words)
            by_class[unwanted].update(words)
            sizes[unwanted] += 1
        vocabulary = set(by_class[True]) | set(by_class[False])
        mass = {c: sum(n.values()) + len(vocabulary) + 1 for c, n in by_class.items()}
        self.odds = {
            w: math.log((by_class[True][w] + 1) / mass[True]) - math.log((by_class[False][w] + 1) / mass[False])
            for w in vocabulary
        }
        self.prior = math.log((sizes[True] + 1) / (sizes[False] + 1))
        self._split = {}

    def words(self, host: str, path: str) -> list[str]:
        found = []
        # The last label is the registry's, not the site's.
        for part in [*re.split(r"[.-]+", host.rpartition(".")[0]), *re.split(r"[^a-z]+", path.lower())]:
            if not part:
                continue
            if part not in self._split:
                if len(self._split) > 100_000:
                    self._split.clear()
                self._split[part] = split_words(part, self.costs, self.unknown)
            found += self._split[part]
        return found

    def score(self, host: str, path: str) -> float:
        """Log-odds that the address is unwanted; only words seen in training count."""
        return self.prior + sum(self.odds.get(w, 0.0) for w in self.words(host, path))


def page_word_counts(pages: DataFrame) -> DataFrame:
    """``word`` and ``count``: how often each word stands in the texts of all pages."""
    text = F.lower(F.regexp_replace("html", "(?s)<[^>]*>", " "))
    words = pages.select(F.explode(F.split(text, "[^a-z]+")).alias("word"))
    return words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count()


def host_word_counts(pages: DataFrame) -> DataFrame:
    """``word`` and ``count`` of the words that hyphens part in the hosts of all addresses."""
    host, _ = host_and_path(F.col("url"))
    site = F.regexp_extract(host, r"^(.*)\.", 1)
    words = pages.where(F.contains(host, F.lit("-"))).select(F.explode(F.split(site, "[.-]+")).alias("word"))
    return words.where(F.length("word").between(2, LONGEST_WORD)).groupBy("word").count()


def _pieces_of_addresses(pages: DataFrame) -> DataFrame:
    """Each ``word`` that a run of letters in some address could hold."""
    host, path = host_and_path(F.col("url"))
    runs = pages.select(F.explode(F.split(F.lower(F.concat_ws("/", host, path)), "[^a-z]+")).alias("run")).distinct()
    pieces = F.expr(
        f"flatten(transform(sequence(1, length(run) - 1), i -> "
        f"transform(sequence(2, least({LONGEST_WORD}, length(run) - i + 1)), n -> substring(run, i, n))))"
    )
    return runs.where(F.length("run") > 1).select(F.explode(pieces).alias("word")).distinct()


def fit_url_model(pages: DataFrame) -> UrlModel:
    """Fit the segmentation on the words of all pages and all hyphenated hosts, and the classifier on at
    most ``SAMPLE_URLS`` addresses, picked by hash. Addresses whose host holds a
    word of ``UNWANTED`` are the positive examples.

    Of the counted words, only those that occur in an address are kept; the
    others can be no part of a split and only add to the total.
    """
    host, path = host_and_path(F.col("url"))
    urls = (
        pages.select(host.alias("host"), path.alias("path")).orderBy(F.xxhash64("host", "path")).limit(SAMPLE_URLS).collect()
    )
    counted = page_word_counts(pages).union(host_word_counts(pages)).groupBy("word").agg(F.sum("count").alias("count"))
    counted = stored(counted, "page-words")
    total = counted.agg(F.sum("count")).first()[0] or 0
    counts = Counter(dict(map(tuple, counted.join(_pieces_of_addresses(pages), "word", "left_semi").collect())))
    other_words = total - sum(counts.values())
    counts.update({w: 50 for w in UNWANTED})
    return UrlModel(counts, [tuple(r) for r in urls], other_words)


def judge_urls(pages: DataFrame, model: UrlModel, rules: tuple = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting ``rule`` or null, the
    ``verdict`` (the rule's, else the model's) and the model's ``score``.

    An address that is null or has no ``://`` has an empty host and path, fits
    no rule and is judged by the share of unwanted addresses alone.
    """
    host, path = host_and_path(F.col("url"))
    fitted = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "fit", matching_rule(F.col("host"), F.col("path"), rules)
    )

    @F.pandas_udf("double")
    def unwanted(frames: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in frames:
            yield pd.Series([model.score(h, p) for h, p in zip(hosts, paths)], dtype="float64")

    return fitted.withColumn("score", unwanted("host", "path")).select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"),
        "score",
    )


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the address of every page."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, fit_url_model(pages))
