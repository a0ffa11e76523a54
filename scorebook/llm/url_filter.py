"""URL filtering with rules and an exact cascade of Bloom filters.

A Bloom filter of the listed keys lets some other keys through. As every key of the corpus is
known, these can be found and put into a second filter, the listed keys which that one lets
through by mistake into a third, and so on until no mistake is left. A key is then judged by
the first filter that does not hold it, with no join between the corpus and the list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.staging import staged, table

BITS_PER_KEY, HASHES = 10, 5
#: The largest filter that is sent to all tasks; larger lists are joined instead.
MAX_FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class Rule:
    """A host, with its subdomains, and the start of a path."""

    host: str
    path: str
    verdict: str


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"),
         Rule("example.org", "/en/1", "block"), Rule("com", "/fr/", "allow"),
         Rule("com", "/de/", "block"))
#: Words in host names that mark advertising and spam sites.
SPAM_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "warez")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty without ``://`` or for NULL."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or NULL."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.host + r.path))
    return F.coalesce(*[
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest])


def keys_of(host: Column, path: Column) -> Column:
    """The keys under which a url may be listed: its host, each parent domain, and the page
    itself (host and path)."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.concat(domains, F.array(F.concat(host, path)))))


def _spot(key: Column, level: int, i: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits))


def _filter(keys: DataFrame, level: int, bits: int) -> DataFrame:
    """One row: the filter's bits as an array of 64-bit words."""
    spots = F.explode(F.array(*[_spot(F.col("key"), level, i, bits) for i in range(HASHES)]))
    words = (keys.select(spots.alias("spot"))
             .groupBy(F.shiftright("spot", 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))")).alias("word")))
    empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("word"))
    filled = words.unionByName(empty).groupBy("at").agg(F.bit_or("word").alias("word"))
    return filled.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))),
                                  lambda x: x["word"]).alias("words"))


def _holds(words: Column, key: Column, level: int, bits: int) -> Column:
    found = F.lit(True)
    for i in range(HASHES):
        spot = _spot(key, level, i, bits)
        word = F.get(words, F.shiftright(spot, 6).cast("int"))
        found = found & (F.call_function("getbit", word, (spot % 64).cast("int")) == 1)
    return found


def cascade(listed: DataFrame, universe: DataFrame,
            max_bytes: int = MAX_FILTER_BYTES) -> list[tuple[DataFrame, int]] | None:
    """Filters that tell exactly, for every ``key`` of ``universe``, whether it is in ``listed``:
    each a one-row table and its number of bits. None if one would pass ``max_bytes``."""
    marked = (universe.select("key", F.lit(False).alias("listed"))
              .unionByName(listed.select("key", F.lit(True).alias("listed")))
              .where("key is not null").groupBy("key").agg(F.max("listed").alias("listed")))
    keys = staged(marked, "url-keys")
    filters: list[tuple[DataFrame, int]] = []
    inside, outside = keys.where("listed"), keys.where("not listed")
    while count := inside.count():
        level, bits = len(filters), -(-count * BITS_PER_KEY // 64) * 64
        if bits // 8 > max_bytes:
            return None
        words = staged(_filter(inside, level, bits), "url-filter")
        filters.append((words, bits))
        mistakes = outside.where(_holds(words.scalar(), F.col("key"), level, bits))
        inside, outside = staged(mistakes, "url-mistakes"), inside
    return filters


def _listed(key: Column, filters: Sequence[tuple[Column, int]]) -> Column:
    """Even filters hold listed keys and odd ones unlisted keys; the first that does not hold
    the key decides, else the last one."""
    verdict = F.lit(len(filters) % 2 == 1)
    for level in reversed(range(len(filters))):
        words, bits = filters[level]
        verdict = F.when(_holds(words, key, level, bits), verdict).otherwise(level % 2 == 1)
    return verdict


def judge(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES,
          max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """``pages`` (``url`` and any other columns) with ``host``, ``path``, ``rule`` (host and path
    of the longest rule that fits, or NULL), ``listed`` and ``verdict``.

    A page is listed if its host, a parent domain or the page itself (host and path) is a ``key``
    of ``listed``. The verdict is the rule's; without a rule, listed pages are blocked and others
    allowed. A NULL url, or one without ``://``, has an empty host and path and is allowed. A list
    whose filters would pass ``max_filter_bytes`` is joined instead, with the same result.
    """
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    keys = keys_of(F.col("host"), F.col("path"))
    universe = pages.select("host", "path").distinct().select(F.explode(keys).alias("key"))
    filters = cascade(listed, universe, max_filter_bytes)
    if filters is None:
        hit = (universe.distinct().join(listed, "key", "left_semi").select("key"))
        urls = (pages.select("host", "path").distinct()
                .withColumn("key", F.explode(keys)).join(hit, "key", "left_semi")
                .select(F.col("host").alias("__host"), F.col("path").alias("__path")).distinct())
        judged = (pages.join(urls, (F.col("host") == F.col("__host"))
                             & (F.col("path") == F.col("__path")), "left")
                  .withColumn("listed", F.col("__host").isNotNull()).drop("__host", "__path"))
    else:
        names = [f"__filter{i}" for i in range(len(filters))]
        columns = [(F.col(n), bits) for n, (_, bits) in zip(names, filters)]
        judged = (pages.withColumns({n: f.scalar() for n, (f, _) in zip(names, filters)})
                  .withColumn("listed", F.exists(keys, lambda k: _listed(k, columns)))
                  .drop(*names))
    rule = rule_of(F.col("host"), F.col("path"), rules)
    return judged.withColumn("__rule", rule).withColumns({
        "rule": F.col("__rule.rule"),
        "verdict": F.coalesce("__rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")),
    }).drop("__rule")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allows or blocks every page by its url; the listed hosts are those of the crawl with a
    word of spam sites in their name."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    spam = pages.select(host_of(F.col("url")).alias("key")).where(
        F.col("key").rlike(rf"(^|[.-])({'|'.join(SPAM_WORDS)})([.-]|$)")).distinct()
    return judge(pages, spam).select("page_id", "host", "path", "rule", "verdict", "listed")
