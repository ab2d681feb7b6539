"""Judge URLs by pattern rules that are looked up by their rarest token.

A rule names a host and the start of a path, such as ``example.net/en/``; it
covers the host and its subdomains, and ``*`` in it stands for any characters.
Every rule is filed under one word that each matching URL must contain, the
one that is rarest among the URLs.  The words of a URL fetch the few rules that
can match, and only their regular expressions run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.storage import read

#: Most rules that are sent to every worker.
MOST_RULES = 1_000_000
#: Rules of the page filter: verdict and pattern.
PAGE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORD = re.compile(r"[^\W_]+")
_PARTS = re.compile(r"([^/?#]*)([^?#]*)", re.S)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A to Z in lower case, and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    host, path = _PARTS.match(rest).groups() if mark else ("", "")
    return host.translate(_LOWER), path


def whole_words(rule: str) -> set[str]:
    """The words that every address matching ``rule`` contains as whole words."""
    found = set()
    for m in _WORD.finditer(rule):
        ends = m.end() < len(rule) and rule[m.end()] != "*"
        if ends and (m.start() == 0 or rule[m.start() - 1] != "*"):
            found.add(m[0])
    return found


def rule_pattern(rule: str) -> re.Pattern:
    """The regular expression of a rule, for host and path written together."""
    return re.compile(r"(?:[^/]*\.)?" + ".*".join(map(re.escape, rule.split("*"))), re.S)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """Find the rule and the verdict for every row of ``pages(page_id, url)``.

    ``rules`` are pairs of a verdict and a pattern; of several that match the
    longest wins, then the one listed first.  Returns ``page_id``, ``host``,
    ``path``, ``rule`` (null if none matches) and ``verdict``, which is
    ``otherwise`` without a rule.

    A null URL and one without ``://`` have an empty host and path.  Repeated
    rows are judged alike, and other columns are ignored.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MOST_RULES} can be sent to the workers")
    words = {x for _, rule in rules for x in whole_words(rule)}
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = pd.Series([x for u in batch["url"] for x in set(_WORD.findall("".join(split_url(u)))) & words], dtype="object").value_counts()
            yield pd.DataFrame({"word": seen.index, "n": seen.to_numpy()})

    # One row per word of the rules at most.
    common = {r["word"]: r["n"] for r in urls.select("url").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    filed: dict[str, list[tuple[int, int, str, str]]] = {}
    for place, (verdict, rule) in enumerate(rules):
        rarest = min(whole_words(rule), key=lambda x: (common.get(x, 0), x), default="")
        filed.setdefault(rarest, []).append((-len(rule), place, rule, verdict))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns: dict[str, re.Pattern] = {}
        for batch in batches:
            out = []
            for url in batch["url"]:
                host, path = split_url(url)
                address = host + path
                best = None
                for word in {"", *_WORD.findall(address)}:
                    for found in filed.get(word, ()):
                        if best is None or found < best:
                            rule = found[2]
                            if rule not in patterns:
                                patterns[rule] = rule_pattern(rule)
                            if patterns[rule].match(address):
                                best = found
                out.append((host, path, best[2], best[3]) if best else (host, path, None, otherwise))
            judged = pd.DataFrame(out, columns=["host", "path", "rule", "verdict"])
            judged.insert(0, "page_id", batch["page_id"].astype("Int64"))
            yield judged

    return urls.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page filter's verdict on every page."""
    return judge_urls(read(spark, data_dir, "pages"), PAGE_RULES)
