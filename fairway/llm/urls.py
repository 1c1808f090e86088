"""Judging web addresses by host and path rules and by weighted vocabulary.

A rule names a host and the start of a path and decides for the host and its subdomains;
the longest fitting rule wins. Where none fits, an Aho-Corasick automaton finds the
vocabulary's terms in the address in one pass. A term counts where no letter or digit
touches it. One strict term blocks; soft terms block when enough different ones are found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STRICT = ("adult", "casino", "escort", "malware", "phishing", "porn", "sex", "viagra", "warez", "xxx")
SOFT = ("ads", "betting", "bonus", "cheap", "click", "crack", "deal", "farm", "free", "loan", "pills",
        "poker", "promo", "spam", "track", "win")
SOFT_LIMIT = 2

#: Host and start of path, with the verdict for what they fit.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    scheme = F.substring_index(url, "://", 1)
    rest = F.when(url.contains("://"), F.substr(url, F.length(scheme) + 4)).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"(?s)^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


@cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (term, False))
    for term in strict:
        automaton.add_word(term, (term, True))
    automaton.make_automaton()
    return automaton


def found_terms(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[set[str], set[str]]:
    """Strict and soft terms of the vocabulary that stand alone in ``url``."""
    url = url.lower()
    found: tuple[set[str], set[str]] = (set(), set())
    if len(_automaton(strict, soft)):
        for last, (term, is_strict) in _automaton(strict, soft).iter(url):
            first = last - len(term) + 1
            if not url[max(first - 1, 0):first].isalnum() and not url[last + 1:last + 2].isalnum():
                found[0 if is_strict else 1].add(term)
    return found


def _suffixes(host: str) -> Iterator[str]:
    yield host
    while "." in host:
        host = host.split(".", 1)[1]
        yield host


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, strict: Iterable[str] = STRICT,
               soft: Iterable[str] = SOFT, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """``pages`` with a struct ``judged`` of ``host, path, rule, verdict, strict_terms, soft_terms``.

    ``rule`` is the longest fitting rule or NULL; ``verdict`` is ``allow`` or ``block``. A NULL
    ``url`` or one without ``://`` has an empty host and path, fits no rule and is judged by its
    terms (NULL has none, so it is allowed). Every row is judged by itself.
    """
    strict, soft = tuple(sorted(strict)), tuple(sorted(set(soft) - set(strict)))
    by_host: dict[str, list[tuple[str, str, str]]] = {}
    for rule, verdict in rules.items():
        host, _, path = rule.partition("/")
        by_host.setdefault(host, []).append((f"/{path}", rule, verdict))

    @F.arrow_udf("struct<rule string, verdict string, strict_terms int, soft_terms int>")
    def judge(url: pa.Array, host: pa.Array, path: pa.Array) -> pa.Array:
        judged = []
        for u, h, p in zip(url.to_pylist(), host.to_pylist(), path.to_pylist()):
            fitting = [(len(rule), rule, verdict) for suffix in _suffixes(h)
                       for start, rule, verdict in by_host.get(suffix, ()) if p.startswith(start)]
            hard, mild = map(len, found_terms(u or "", strict, soft))
            _, rule, verdict = max(fitting, default=(0, None, "block" if hard or mild >= soft_limit else "allow"))
            judged.append((rule, verdict, hard, mild))
        columns = list(zip(*judged)) or [()] * 4
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int32()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["rule", "verdict", "strict_terms", "soft_terms"])

    url = F.col("url").cast("string")
    host, path = host_and_path(url)
    result = judge(url, host, path)
    return pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path"), result.alias("by"))).withColumn(
        "judged", F.struct("judged.host", "judged.path", "judged.by.*"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's address."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "judged.*")
