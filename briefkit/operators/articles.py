"""News articles: recency, outlet and topic filters, top-k and deduplication.

Topic terms and outlet domains are matched with equi-joins, never with a
join on a predicate (which Spark could only run as a nested loop over all
article/term pairs):

* a host is expanded into its dot-suffixes (``www.a.example`` gives
  ``www.a.example``, ``a.example``, ``example``), joined to the domains;
* every phrase of a text that starts and ends on a word (a run of letters
  or digits) and spans up to as many words as the longest term is joined
  to the terms.  A phrase cut at word edges has no letter or digit right
  before or after it, which is exactly the whole-phrase rule.  Terms that
  begin or end with another character (such as 'c++') are matched against
  spans of their own length with the same boundary rule.

The lookups are small, so Spark broadcasts them when their size (which it
estimates from the files) is under the broadcast threshold and shuffles
otherwise; no hint forces a broadcast.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from briefkit.functions.columns import (lit_instant, normalise_title, strip_ws, url_host, url_key,
                                        utc_date)
from briefkit.operators.ordering import with_position

_ALNUM = r"[\p{L}\p{N}]"

LISTED = 1000  # longest list of terms or outlets that is written into a plan
TEXT_FIELDS = ("title", "description", "content")


# -- recency -----------------------------------------------------------------

def filter_recent_articles(articles: DataFrame, as_of_ts: datetime, hours: float = 24,
                           language: str | None = "en") -> DataFrame:
    """Articles in ``language`` published in [as_of_ts - hours, as_of_ts]."""
    start = as_of_ts - timedelta(hours=hours)
    kept = articles.where(F.col("published_at").between(lit_instant(start), lit_instant(as_of_ts)))
    if language is not None:
        kept = kept.where(F.col("language") == F.lit(language))
    return kept


# -- outlets -----------------------------------------------------------------

def outlet_entries(domains: DataFrame) -> DataFrame:
    """Domain entries as written plus their matching form: trimmed and
    lower-cased; empty entries and entries with a blank never match."""
    norm = F.lower(strip_ws(F.col("domain")))
    return (domains.select("domain", norm.alias("match"))
            .where((F.col("match") != F.lit("")) & ~F.col("match").rlike(r"(?U)\s")))


def host_suffixes(host: Column) -> Column:
    """The host and every part of it after a '.'."""
    labels = F.split(host, r"\.", -1)
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), n),
                       lambda i: F.array_join(F.slice(labels, i, n - i + F.lit(1)), "."))


def filter_domains(articles: DataFrame, domains: DataFrame, *carried: Column) -> DataFrame:
    """Articles from an outlet: ``(article_id, host, domain)`` and the ``carried`` columns, where the host
    equals an entry or ends with '.' plus it; when several entries match,
    the longest (trimmed) one, then the smallest as written."""
    hosts = (articles.select("article_id", url_host(F.col("url")).alias("host"), *carried)
             .where(F.col("host").isNotNull()))
    suffixes = hosts.select("*", F.explode(host_suffixes(F.col("host"))).alias("match"))
    matched = suffixes.join(outlet_entries(domains), "match")
    best = F.min(F.struct((-F.length("match")).alias("len"), F.col("domain")))
    return (matched.groupBy(*hosts.columns).agg(best.alias("best"))
            .select("article_id", "host", F.col("best.domain").alias("domain"), *hosts.columns[2:]))


# -- topic terms -------------------------------------------------------------

def topic_terms(terms: DataFrame) -> DataFrame:
    """Watched terms, trimmed and lower-cased, blank ones dropped, with the
    number of words (letter/digit runs) of each, its length, and whether it
    starts and ends with a letter or digit (``regular``)."""
    term = F.lower(strip_ws(F.col("term")))
    words = F.size(F.regexp_extract_all(term, F.lit(rf"{_ALNUM}+"), 0))
    regular = F.col("term").rlike(rf"(?s)^{_ALNUM}(.*{_ALNUM})?$")
    return (terms.select(term.alias("term")).where(F.col("term") != F.lit(""))
            .distinct().withColumn("words", words).withColumn("length", F.length("term"))
            .withColumn("regular", regular))


def _phrase_pattern(words: int) -> str:
    """Regex whose group 1 is the phrase of ``words`` words starting at each
    word start: a lookahead capture, so overlapping phrases are all found.
    Greedy runs make every captured phrase end at a word end."""
    tail = f"(?:[^\\p{{L}}\\p{{N}}]+{_ALNUM}+){{{words - 1}}}" if words > 1 else ""
    return f"(?<!{_ALNUM})(?=({_ALNUM}+{tail}))"


def phrases(text: Column, max_words: int) -> Column:
    """Every phrase of ``text`` (lower-cased) that begins and ends on a word
    and spans 1..max_words words, with the original characters between."""
    lowered = F.lower(text)
    found = [F.regexp_extract_all(lowered, F.lit(_phrase_pattern(k)), 1) for k in range(1, max_words + 1)]
    return F.coalesce(F.concat(*found), F.array().cast("array<string>"))


def _span_pattern(length: int) -> str:
    """Regex whose group 1 is every ``length``-character span with no letter
    or digit right before or after it, for terms that begin or end with
    another character (such as 'c++')."""
    return f"(?s)(?<!{_ALNUM})(?=(.{{{length}}})(?!{_ALNUM}))"


def term_candidates(text: Column, max_words: int, span_lengths: list[int]) -> Column:
    """Every piece of ``text`` (lower-cased) that a watched term could equal
    as a whole phrase: word-bounded phrases up to ``max_words`` words, plus
    bounded spans of the lengths of the irregular terms."""
    lowered = F.lower(text)
    found = [phrases(text, max_words)] if max_words else []
    found += [F.regexp_extract_all(lowered, F.lit(_span_pattern(n)), 1) for n in span_lengths]
    return F.coalesce(F.concat(*found), F.array().cast("array<string>"))


def term_matches(articles: DataFrame, terms: DataFrame, *carried: Column) -> DataFrame:
    """``(article_id, term)`` and the ``carried`` columns for every watched term found as a whole phrase
    in the title, description or content (each field on its own).  The shape
    of the candidates depends on the terms, so the (small, bounded) terms
    table is summarised once: the longest regular term in words and the
    lengths of the irregular ones."""
    watched = topic_terms(terms)
    shape = watched.agg(
        F.max(F.when(F.col("regular"), F.col("words"))).alias("words"),
        F.array_sort(F.collect_set(F.when(~F.col("regular"), F.col("length")))).alias("spans")).first()
    longest, spans = shape["words"] or 0, list(shape["spans"] or [])
    if not longest and not spans:
        return articles.select("article_id", F.lit("").alias("term"), *carried).limit(0)
    candidates = F.array_distinct(F.concat(*[term_candidates(F.col(c), longest, spans) for c in TEXT_FIELDS]))
    found = articles.select("article_id", F.explode(candidates).alias("term"), *carried)
    return found.join(watched.select("term"), "term").select("article_id", *found.columns[1:])


def on_topic(articles: DataFrame, terms: DataFrame, domains: DataFrame) -> DataFrame:
    """Articles of a trusted outlet that mention a watched term, with all their columns.

    Lists of up to ``LISTED`` terms and outlets become arrays, and the articles are
    read once and not shuffled.  Longer ones are joined.
    """
    watched = topic_terms(terms)
    listed = watched.limit(LISTED + 1).collect()
    hosts = [row.match for row in outlet_entries(domains).select("match").distinct().limit(LISTED + 1).collect()]
    if not listed or not hosts:
        return articles.limit(0)
    if max(len(listed), len(hosts)) > LISTED:
        return (articles.join(filter_domains(articles, domains), "article_id", "left_semi")
                .join(term_matches(articles, terms), "article_id", "left_semi"))
    longest = max((row.words for row in listed if row.regular), default=0)
    spans = sorted({row.length for row in listed if not row.regular})
    host = url_host(F.col("url"))
    from_outlet = F.arrays_overlap(host_suffixes(host), F.array(*map(F.lit, hosts)))
    wanted = F.array(*(F.lit(row.term) for row in listed))
    mentions = [F.arrays_overlap(term_candidates(F.col(c), longest, spans), wanted) for c in TEXT_FIELDS]
    found = mentions[0]
    for mention in mentions[1:]:
        found = found | mention
    return articles.where(host.isNotNull() & from_outlet).where(found)


def match_keywords(articles: DataFrame, terms: DataFrame) -> DataFrame:
    """``(article_id, terms)``: articles mentioning a watched term, with the
    number of distinct terms they mention."""
    return (term_matches(articles, terms).groupBy("article_id")
            .agg(F.count_distinct("term").cast("int").alias("terms")))


# -- ranking and deduplication -----------------------------------------------

def newest_first() -> list[Column]:
    return [F.col("published_at").desc(), F.col("article_id").asc()]


def newest_articles(articles: DataFrame, limit: int | None = 40, by=()) -> DataFrame:
    """Rank articles newest first (ties by article_id) per group ``by`` and
    keep ranks 1..limit; ``limit=None`` keeps every article."""
    if not by and limit is None:
        return with_position(articles, newest_first(), "rank")
    rows = articles if by else articles.orderBy(*newest_first()).limit(limit)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*newest_first())))
    return ranked if limit is None else ranked.where(F.col("rank") <= F.lit(limit))


def dedup_articles(articles: DataFrame, by=()) -> DataFrame:
    """One article per ``url_key`` (and group ``by``): the newest, ties to the
    smaller article_id, with all its columns.  Written as an aggregate of the
    minimum (newest-first key, row) so that a key with very many copies is
    reduced map-side instead of being sorted in one task."""
    keyed = articles.withColumn("url_key", url_key(F.col("url")))
    newest = F.coalesce(-F.unix_micros(F.col("published_at")), F.lit(2**63 - 1))
    payload = [c for c in keyed.columns if c not in (*by, "url_key")]
    best = F.min(F.struct(newest.alias("_order"), F.col("article_id").alias("_id"),
                          F.struct(*payload).alias("row")))
    return (keyed.groupBy(*by, "url_key").agg(best.alias("best"))
            .select(*by, "url_key", "best.row.*"))


# -- prompts -----------------------------------------------------------------

ARTICLE_PROMPT = (
    "TITLE\n{title}\n\nTEXT\n{body}\n\n"
    "Watched topics: migration, family memory and local archives.\n"
    "If the text above is about a watched topic, answer with a summary of two sentences; "
    "otherwise answer with only these words: Not relevant.")


def article_body(description: Column, content: Column) -> Column:
    """Description unless NULL or empty (blanks count as text), else content, else ''."""
    return F.when(description.isNull() | (description == F.lit("")),
                  F.coalesce(content, F.lit(""))).otherwise(description)


def render_prompt(template: str, **values: Column) -> Column:
    """Fill ``{name}`` slots of ``template`` with column values, verbatim."""
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        parts.extend([F.lit(head), values[name]])
    parts.append(F.lit(rest))
    return F.concat(*parts)


def article_prompts(articles: DataFrame, template: str = ARTICLE_PROMPT) -> DataFrame:
    title = F.coalesce(F.col("title"), F.lit(""))
    body = article_body(F.col("description"), F.col("content"))
    return articles.select("article_id", title.alias("title"), body.alias("body"),
                           render_prompt(template, title=title, body=body).alias("prompt"))


# -- descriptive reports ------------------------------------------------------

def term_mentions_daily(articles: DataFrame, terms: DataFrame) -> DataFrame:
    matches = term_matches(articles, terms, utc_date(F.col("published_at")).alias("day"), F.col("language"),
                           url_key(F.col("url")).alias("url_key"))
    return (matches.groupBy("day", "language", "term")
            .agg(F.count_distinct("article_id").alias("articles"),
                 F.count_distinct("url_key").alias("keys")))


def syndicated_titles(articles: DataFrame) -> DataFrame:
    """Normalised titles carried under two or more URL keys."""
    norm = normalise_title(F.col("title"))
    titled = (articles.select(norm.alias("title_norm"), url_key(F.col("url")).alias("url_key"),
                              url_host(F.col("url")).alias("host"), "published_at")
              .where(F.col("title_norm").isNotNull() & (F.col("title_norm") != F.lit(""))
                     & (F.col("title_norm") != F.lit("[removed]"))))
    return (titled.groupBy("title_norm")
            .agg(F.count_distinct("url_key").alias("keys"), F.count_distinct("host").alias("hosts"),
                 F.min("published_at").alias("first_published"))
            .where(F.col("keys") >= F.lit(2)))
