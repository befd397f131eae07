"""Which web pages to keep by their URL: rules for hosts and paths, and a weighted vocabulary.

A URL that no rule decides is searched for terms with an Aho-Corasick automaton, which finds all of
them in one pass. Strict terms stand for what no corpus wants and reject a URL alone. Soft terms are
harmless by themselves, so it takes several different ones. A term counts only where no letter
touches it: "essex" holds no "sex".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wayfarer.llm.corpus import read_table


class Rule(NamedTuple):
    """Decides the URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)
STRICT = tuple("casino casinos porn porno pornhub xxx hentai camgirl camgirls escorts viagra cialis warez spam malware phishing".split())
# The "x" is that of x-rated pages.
SOFT = tuple(
    "adult x sex sexy nude naked erotic dating escort bet bets betting poker slots jackpot lottery gambling win winner bonus free cheap "
    "discount deal deals pills pharmacy drugs loan loans payday credit crypto ads adserver track tracker tracking click clicks farm links "
    "torrent crack keygen download".split()
)
# Different soft terms that reject a URL.
SOFT_HITS = 2
UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
VERDICT = "struct<host:string,path:string,rule:string,verdict:string,n_strict:long,n_soft:long>"


def parted(url: str | None) -> tuple[str, str]:
    """The host, A-Z in lower case, and the path of a URL; both empty if it has no ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(UPPER_TO_LOWER), slash + path


@lru_cache(maxsize=4)
def automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    """Finds all terms at once; a term in both lists is strict."""
    out = ahocorasick.Automaton()
    for term in {**dict.fromkeys(soft, False), **dict.fromkeys(strict, True)}.items():
        out.add_word(term[0], term)
    out.make_automaton()
    return out


def terms(text: str, found_by: ahocorasick.Automaton) -> Iterator[tuple[str, bool]]:
    """The terms that stand in a text with no letter before or after, and whether they are strict."""
    if len(found_by):
        for end, (term, strict) in found_by.iter(text):
            start = end - len(term)
            if not (start >= 0 and text[start].isalpha()) and not (end + 1 < len(text) and text[end + 1].isalpha()):
                yield term, strict


@lru_cache(maxsize=4)
def by_host(rules: Sequence[Rule]) -> dict[str, list[Rule]]:
    out: dict[str, list[Rule]] = {}
    for rule in rules:
        out.setdefault(rule.host, []).append(rule)
    return out


def longest_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule, host and path together, that fits; of equally long ones that of the longer host."""
    fitting, suffix = [], host
    while suffix:
        fitting += [r for r in rules.get(suffix, ()) if path.startswith(r.path)]
        suffix = suffix.partition(".")[2]
    return max(fitting, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


def url_verdict(url: Column, rules: Sequence[Rule] = RULES, strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT, soft_hits: int = SOFT_HITS) -> Column:
    """A struct with a URL's host, path, deciding rule (host and path, or null) and verdict.

    ``n_strict`` and ``n_soft`` count the different terms in its host and path, percent signs
    decoded; a query often names other pages and isn't searched. Null and broken URLs have an empty
    host and path and are allowed. Rules and terms are sent to every task.
    """
    rules, strict, soft = tuple(map(Rule._make, rules)), tuple(strict), tuple(soft)

    @arrow_udf(VERDICT)
    def judged(urls: pa.Array) -> pa.Array:
        words, hosts, rows = automaton(strict, soft), by_host(rules), []
        for url in urls.to_pylist():
            host, path = parted(url)
            rule = longest_rule(host, path, hosts)
            found = set(terms(unquote(host + path).lower(), words))
            n_strict = sum(is_strict for _, is_strict in found)
            n_soft = len(found) - n_strict
            own = "block" if n_strict or n_soft >= soft_hits else "allow"
            rows.append((host, path, rule and rule.host + rule.path, rule.verdict if rule else own, n_strict, n_soft))
        kinds = [pa.string()] * 4 + [pa.int64()] * 2
        names = ["host", "path", "rule", "verdict", "n_strict", "n_soft"]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return judged(url)


def judged_urls(pages: DataFrame) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return pages.select("page_id", url_verdict(F.col("url")).alias("found")).select("page_id", "found.*")


def judged_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URLs of all pages."""
    return judged_urls(read_table(spark, data_dir, "pages"))
