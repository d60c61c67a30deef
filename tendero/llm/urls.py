"""URL filters: rules for hosts and paths, and a Bloom filter cascade of listed
hosts.

The cascade answers whether a host is listed without a join and without error.
Its first level is a Bloom filter of the listed hosts. The next holds the other
hosts of the corpus that the first lets through, the one after that the listed
hosts that the second lets through, and so on, until a level lets no more hosts
through by mistake. Every level is a constant inside the plan, in arrays of
bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.session import materialize

# Words in the names of hosts to be listed as spam.
SPAM_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
# Verdict, host and start of the path; the longest that fits decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
BITS_PER_KEY = 12
HASHES = 4
# 64-bit words of a filter that one array holds: 8 MB.
WORDS_PER_ARRAY = 1 << 20
# Most levels of a cascade; each is about a hundred times smaller than the last
# but one, so a filter that needs more has unequal spellings of a key.
MAX_LEVELS = 40


def _lowered(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z lowered; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(_lowered(host), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def spam_named(host: Column, words: tuple[str, ...] = SPAM_WORDS) -> Column:
    """Whether one of the words stands in a host's name between dots and dashes."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*[F.lit(w) for w in words]))


@dataclass
class Level:
    """One Bloom filter: its 64-bit words as constant arrays, the words in each
    (the last may hold fewer), and the filter's size in bits."""

    arrays: list[Column]
    array_words: int
    bits: int

    def word(self, place: Column) -> Column:
        """The word at a place; only the array that holds it is read."""
        found = F.get(self.arrays[-1], (place % self.array_words).cast("int"))
        for n in reversed(range(len(self.arrays) - 1)):
            found = F.when(place < (n + 1) * self.array_words, F.get(self.arrays[n], (place % self.array_words).cast("int"))).otherwise(found)
        return found


def _places(key: Column, level: int, bits: int) -> list[Column]:
    """Bits of a key: two hashes, salted by the level, combined."""
    a, b = F.xxhash64(key, F.lit(level)), F.xxhash64(F.lit(level), key)
    return [F.pmod(F.shiftright(a, 2) + F.shiftright(b, 2) * F.lit(n), F.lit(bits)) for n in range(HASHES)]


def _build(keys: DataFrame, level: int, bits: int) -> Level:
    """A Bloom filter of column ``key``, put together by bitwise aggregation."""
    place = F.explode(F.array(*_places(F.col("key"), level, bits))).alias("place")
    words = (keys.select(place).select(F.shiftright("place", 6).alias("word"),
                                       F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit"))
             .unionByName(keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bit")))
             .groupBy("word").agg(F.bit_or("bit").alias("bit")))
    words = materialize(words, "level")
    arrays = [words.where(F.col("word").between(at, at + WORDS_PER_ARRAY - 1))
              .agg(F.sort_array(F.collect_list(F.struct("word", "bit"))).getField("bit")).scalar()
              for at in range(0, bits // 64, WORDS_PER_ARRAY)]
    return Level(arrays, WORDS_PER_ARRAY, bits)


def _holds(level: Level, n: int, key: Column) -> Column:
    found = F.lit(True)
    for place in _places(key, n, level.bits):
        word = level.word(F.shiftright(place, 6))
        found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
    return found


def build_cascade(universe: DataFrame) -> list[Level]:
    """Filter levels for a table of all keys: ``key`` (each once) and ``listed``.

    A level takes 12 bits for each key it holds, so the cascade of a list of a
    million hosts takes about 2 MB. Keys that are not in the table may get
    either answer."""
    held = universe.where("key is not null and listed")
    others = universe.where("key is not null and not listed")
    levels: list[Level] = []
    while (count := held.count()) and len(levels) < MAX_LEVELS:
        n = len(levels)
        levels.append(_build(held, n, max(64, -(-count * BITS_PER_KEY // 64) * 64)))
        passed = others.where(_holds(levels[n], n, F.col("key")))
        held, others = materialize(passed, "passed"), held
    if held.count() if levels else 0:
        raise ValueError("the keys of the table are not distinct")
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the cascade's table is listed. The first level that does
    not hold the key decides: an even one for no, an odd one for yes."""
    answer = F.lit(len(levels) % 2 == 1)
    for n in reversed(range(len(levels))):
        answer = F.when(_holds(levels[n], n, key), answer).otherwise(F.lit(n % 2 == 1))
    return answer


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits a host (or a host above
    it) and the start of a path; null if none fits."""
    name = verdict = F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        name, verdict = F.when(fits, domain + start).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES,
               spam_words: tuple[str, ...] = SPAM_WORDS, blocklist: DataFrame | None = None) -> DataFrame:
    """Allow or block every page (page_id, url).

    A fitting rule decides; else listed hosts are blocked and all others
    allowed. ``blocklist`` is a table of hosts (host) of any size; without one,
    hosts named with a spam word are listed. Hosts that no page has take no room
    in the cascade. Case, repeated rows and nulls in the list don't matter. A URL that is null or has no ``://`` has an empty host and path and
    is allowed. Repeated rows get the same answer."""
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = pages.select(F.col("host").alias("key")).distinct()
    if blocklist is None:
        hosts = hosts.withColumn("listed", spam_named(F.col("key"), spam_words))
    else:
        listed = blocklist.select(_lowered(F.col("host")).alias("key")).distinct().withColumn("listed", F.lit(True))
        hosts = hosts.join(listed, "key", "left").select("key", F.coalesce("listed", F.lit(False)).alias("listed"))
    hosts = materialize(hosts, "hosts")
    levels = build_cascade(hosts)
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    listed = F.when(is_listed(F.col("host"), levels), "block").otherwise("allow")
    return pages.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, listed).alias("verdict"))
