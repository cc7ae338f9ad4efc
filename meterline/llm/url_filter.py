"""URL filter: host and path rules, and a weighted vocabulary for the rest.

An Aho-Corasick automaton finds every vocabulary term in a URL in one pass.  A
term counts only between boundaries, so ``win`` is not found in ``window``; a
plural ``s`` may follow it.  A URL is blocked when the weights of its distinct terms reach the limit: one
strict term is enough, soft terms need company.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import tables


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

#: Terms that block a URL by themselves: sexual content, gambling, malicious or pirated software, medicine spam.
STRICT_TERMS = (
    "bdsm", "camgirl", "escort", "fetish", "hentai", "milf", "nude", "porn", "porno", "sex", "sexcam", "xxx",
    "baccarat", "casino", "gambling", "sportsbook",
    "botnet", "cracked", "keygen", "malware", "phishing", "ransomware", "spyware", "warez",
    "cialis", "levitra", "viagra")
#: Terms that block a URL only together, as each also stands in harmless addresses.
SOFT_TERMS = (
    "adult", "dating", "erotic", "girl", "hookup", "hot", "lingerie", "naked", "sexy", "singles", "strip", "webcam",
    "bet", "betting", "bingo", "bonus", "jackpot", "lottery", "odds", "poker", "roulette", "slot", "spin", "wager",
    "win", "winner",
    "crack", "download", "hack", "nulled", "patch", "proxy", "serial", "torrent", "unlock",
    "diet", "drug", "pharmacy", "pill", "steroid",
    "ad", "affiliate", "banner", "cash", "cheap", "click", "clickbait", "coupon", "credit", "crypto", "deal", "discount",
    "doorway", "earn", "farm", "free", "giveaway", "loan", "money", "payday", "popup", "prize", "promo", "replica", "spam",
    "sponsor", "track", "tracker", "traffic")
#: Distinct soft terms that block a URL.
SOFT_LIMIT = 2

LETTERS_AND_DIGITS = frozenset(string.ascii_lowercase + string.digits)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    return F.coalesce(*[F.when(r.fits(host, path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in ordered])


def vocabulary_hits(strict: tuple[str, ...], soft: tuple[str, ...]):
    """A function that counts the distinct strict and soft terms of URLs."""

    @F.pandas_udf("strict int, soft int")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = ahocorasick.Automaton()
        for is_strict, words in ((False, soft), (True, strict)):
            for word in words:
                terms.add_word(word, (word, is_strict))
        terms.make_automaton()
        for urls in batches:
            counts = []
            for url in urls.str.lower():
                found = set()
                for last, (word, is_strict) in terms.iter(url):
                    after = last + 1 + url.startswith("s", last + 1)
                    around = url[last - len(word):last - len(word) + 1] if last >= len(word) else "", url[after:after + 1]
                    if LETTERS_AND_DIGITS.isdisjoint(around):
                        found.add((word, is_strict))
                n_strict = sum(s for _, s in found)
                counts.append((n_strict, len(found) - n_strict))
            yield pd.DataFrame(counts, columns=["strict", "soft"])

    return hits


def judge_urls(pages: DataFrame, url_column: str = "url", rules: tuple[Rule, ...] = RULES,
               strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
               soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Add ``judged``: host, path, the longest fitting rule, the numbers of
    strict and soft terms, and the verdict: the rule's, else the vocabulary's.

    Null and empty URLs have neither host nor terms and are allowed.  A column
    named ``judged`` is replaced, all others are kept.
    """
    url = F.col(f"whole_row.`{url_column}`")
    host, path = split_url(url)
    by_rule = longest_rule(host, path, rules)
    terms = vocabulary_hits(strict, soft)(F.coalesce(url, F.lit("")))
    blocked = (F.col("judged_terms.strict") > 0) | (F.col("judged_terms.soft") >= soft_limit)
    verdict = F.coalesce(by_rule["verdict"], F.when(blocked, "block").otherwise("allow"))
    judged = F.struct(host.alias("host"), path.alias("path"), by_rule["rule"].alias("rule"), verdict.alias("verdict"),
                      F.col("judged_terms.strict").alias("strict_terms"), F.col("judged_terms.soft").alias("soft_terms"))
    kept = [F.col(f"whole_row.`{c}`") for c in pages.columns if c.lower() != "judged"]
    return tables.with_whole_row(pages).withColumn("judged_terms", terms).select(*kept, judged.alias("judged"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may stay, judged by their addresses."""
    return judge_urls(tables.read(spark, folder, "pages").select("page_id", "url")).select("page_id", "judged.*")
