"""URL rules that hold for every address of a page.

A page blocked under one address must not come back under another.  Redirects
and canonical links connect addresses; the connected components of these links
are groups of aliases.  An address with a rule of its own follows that rule.
The others follow their group: allowed if any member is explicitly allowed,
else blocked if any member is blocked, else allowed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from briefkit.llm.common import stored
from briefkit.operators.components import connected_components


@dataclass(frozen=True)
class Rule:
    """``host`` with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))

_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?i)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ORIGIN = r"(?s)^[^/?#]*://[^/?#]*"


def host_of(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _matching(host: Column, path: Column, rules: tuple[Rule, ...], value: str) -> Column:
    """``value`` of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the plan holds ``value`` once however often it is used."""
    return F.transform(F.array(value), use)[0]


def address(url: Column) -> Column:
    """An address without its fragment, which never reaches a server, and with A-Z of
    the scheme and host in lower case, since their case means nothing."""
    origin = F.regexp_extract(url, _ORIGIN, 0)
    return F.concat(F.translate(origin, _UPPER, _LOWER), F.regexp_replace(F.substr(url, F.length(origin) + 1), r"(?s)#.*$", ""))


def _walked(path: Column) -> Column:
    """``path`` with its steps ``.`` and ``..`` carried out."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    kept = F.aggregate(F.slice(steps, 2, 1 << 30), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(step)))))
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def resolve(link: Column, page: Column) -> Column:
    """The address that ``link`` means on the page at ``page``; NULL for a relative
    link on a page whose own address has no ``://``."""
    def joined(page: Column) -> Column:
        origin, path = F.regexp_extract(page, _ORIGIN, 0), path_of(page)
        return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
                .when(origin == "", F.lit(None))
                .when(link.startswith("//"), F.concat(F.regexp_extract(origin, "^[^:]*:", 0), link))
                .when(link.startswith("/"), F.concat(origin, link))
                .when(link.startswith("?"), F.concat(origin, path, link))
                .when(link.startswith("#"), page)
                .otherwise(F.concat(origin, F.when(path == "", "/").otherwise(F.regexp_replace(path, r"[^/]*$", "")), link)))

    def tidy(url: Column) -> Column:
        origin = F.regexp_extract(url, _ORIGIN, 0)
        return _with(path_of(url), lambda path: F.concat(origin, _walked(path), F.substr(url, F.length(origin) + F.length(path) + 1)))

    return _with(_with(page, joined), tidy)


def alias_verdicts(links: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(address, alias_verdict)`` of every address that ``links(from_url, to_url)``
    connect to an address with a rule."""
    pairs = stored(links.select(address(F.col("from_url")).alias("one"), address(F.col("to_url")).alias("other"))
                   .where("one <> other").distinct(), "url-links")
    # Numbers stand for the addresses while components are found; written once, they stay the same.
    nodes = stored(pairs.select(F.explode(F.array("one", "other")).alias("address")).distinct()
                   .withColumn("node", F.monotonically_increasing_id()), "url-nodes")
    numbered = (pairs.join(nodes.select(F.col("address").alias("one"), F.col("node").alias("a")), "one")
                .join(nodes.select(F.col("address").alias("other"), F.col("node").alias("b")), "other").select("a", "b"))
    grouped = (nodes.join(connected_components(numbered), "node", "left")
               .select("address", F.coalesce("component", "node").alias("group")))
    own = _matching(host_of(F.col("address")), path_of(F.col("address")), rules, "verdict")
    # "allow" sorts before "block", so the least verdict gives allow precedence.
    verdicts = grouped.groupBy("group").agg(F.min(own).alias("alias_verdict")).where("alias_verdict is not null")
    return grouped.join(verdicts, "group").select("address", "alias_verdict")


def judge_urls(pages: DataFrame, redirects: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``redirects(from_url, to_url)`` and the canonical links in the pages' html
    connect addresses; relative canonical links count from the page's address or its
    ``<base>``.  A NULL address, or one without ``://``, has an empty
    host and path, fits no rule and is allowed.  Repeated rows stay repeated;
    other columns are ignored; an empty table gives an empty result.
    """
    url = F.col("url")
    html = F.coalesce("html", F.lit(""))
    base = F.regexp_extract(html, _BASE, 1)
    canonical = (pages.select(url, html.alias("html"), F.regexp_extract(html, _CANONICAL, 1).alias("link")).where("link <> ''")
                 .select("url", "link", F.when(base == "", url).otherwise(resolve(base, url)).alias("base"))
                 .select(url.alias("from_url"), resolve(F.col("link"), F.col("base")).alias("to_url"))
                 .where(F.col("to_url").contains("://")))
    aliases = alias_verdicts(redirects.select("from_url", "to_url").unionByName(canonical), rules)
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
    own = {value: _matching(F.col("host"), F.col("path"), rules, value) for value in ("name", "verdict")}
    return (judged.join(stored(aliases, "url-aliases"), "address", "left")
            .select("page_id", "host", "path", own["name"].alias("rule"),
                    F.coalesce(own["verdict"], "alias_verdict", F.lit("allow")).alias("verdict")))
