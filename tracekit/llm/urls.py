"""URLs judged by rules, each tried only where its rarest word occurs.

A rule is a regular expression with the words that any match must hold. Of these the one that
the fewest URLs hold becomes the rule's entry in an index. The words of a URL fetch the rules
to try; no other rule's expression is run. Everything is built-in column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched against host and path as one string; the match of the highest ``rank`` decides.

    ``words`` are runs of a-z and 0-9, in lower case, that stand whole in every URL that matches.
    ``name`` is None for patterns that are no rule of a site.
    """

    pattern: str
    words: tuple[str, ...]
    verdict: str
    rank: int
    name: str | None = None


def site_rule(site: str, verdict: str) -> Rule:
    """Rule for a host with its subdomains and a start of the path, such as ``example.com/en/``."""
    host, slash, path = site.partition("/")
    whole = re.findall(r"[a-z0-9]+", host) + re.findall(r"(?<=[^a-z0-9])[a-z0-9]+(?=[^a-z0-9])", (slash + path).lower())
    literal = re.sub(r"([^A-Za-z0-9/])", r"\\\1", site)
    return Rule(rf"^([^/]*\.)?{literal}", tuple(whole), verdict, len(site), site)


def word_rule(word: str) -> Rule:
    """Block every URL with this word, unless a site's rule decides."""
    return Rule(rf"(?i)(^|[^a-z0-9]){word}([^a-z0-9]|$)", (word,), "block", 0)


SITE_RULES = [
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
]
# Words of spam and adult sites.
SPAM_RULES = [word_rule(w) for w in ("spam", "pills", "casino", "viagra", "porn", "xxx", "adult", "bets", "poker", "ads")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty if the URL is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), CAPITALS, CAPITALS.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def words_of(text: Column) -> Column:
    lower = F.translate(text, CAPITALS, CAPITALS.lower())
    return F.array_distinct(F.regexp_extract_all(lower, F.lit("([a-z0-9]+)"), F.lit(1)))


def rarest_words(urls: DataFrame, rules: list[Rule]) -> dict[Rule, str]:
    """For each rule the one of its words that the fewest URLs hold. ``urls`` has a column ``words``."""
    every = sorted({word for rule in rules for word in rule.words})
    found = urls.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, every)))).alias("word"))
    count = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return {rule: min(rule.words, key=lambda word: (count.get(word, 0), word)) for rule in rules}


def judge(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """Columns of ``pages`` (with ``url``) and ``host``, ``path``, ``rule`` and ``verdict``, which replace their like.

    Every rule needs a word. URLs that no rule matches get the verdict ``otherwise``.
    """
    host, path = host_and_path(F.col("url"))
    index: dict[str, list[Column]] = {}
    if rules:
        for rule, word in rarest_words(pages.select(words_of(F.concat(host, path)).alias("words")), rules).items():
            entry = {"rank": rule.rank, "name": rule.name, "verdict": rule.verdict, "pattern": rule.pattern}
            fields = [F.lit(v).cast("int" if k == "rank" else "string").alias(k) for k, v in entry.items()]
            index.setdefault(word, []).append(F.struct(*fields))
    kind = "struct<rank: int, name: string, verdict: string, pattern: string>"
    none = F.array().cast(f"array<{kind}>")
    site = F.concat(F.col("host"), F.col("path"))
    tried = none
    if index:
        held = F.create_map(*(x for word, own in index.items() for x in (F.lit(word), F.array(*own).cast(f"array<{kind}>"))))
        tried = F.flatten(F.transform(words_of(site), lambda word: F.coalesce(F.try_element_at(held, word), none)))
    best = F.array_max(F.filter(tried, lambda rule: F.rlike(site, rule["pattern"])))
    parsed = pages.withColumns({"host": host, "path": path})
    judged = parsed.withColumn("rule", best)
    return judged.withColumns(
        {"verdict": F.coalesce(F.col("rule.verdict"), F.lit(otherwise)), "rule": F.col("rule.name")}
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page: by the site rules, or else by spam words."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge(pages, SITE_RULES + SPAM_RULES).select("page_id", "host", "path", "rule", "verdict")
