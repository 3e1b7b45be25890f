"""Allow and block rules over URLs, found through their rarest literal token.

A rule is a regular expression and the literal tokens that every URL it matches
must contain. The rule is filed under the one of its tokens that is rarest in
the URLs at hand; a URL's own tokens fetch the rules filed under them, and only
those run their expression. Rules without a token run on every URL.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = re.compile("[a-z0-9]+")


class Rule(NamedTuple):
    """``name`` is null for a pattern, which counts only where no named rule fits."""

    name: str | None
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains and all paths that start with ``path``."""
    literal = host + path
    # The last token of the path may go on in the URL ("/en/1" fits "/en/123").
    whole = literal if re.search("[^a-z0-9]$", literal) or not path else re.sub("[a-z0-9]+$", "", literal)
    return Rule(literal, verdict, rf"^(?:[^/]*\.)?{re.escape(literal)}", tuple(TOKEN.findall(whole)))


def phrase_rule(phrase: str, verdict: str = "block") -> Rule:
    """A rule for URLs that contain the words of ``phrase`` in a row, parted by one character each."""
    words = TOKEN.findall(phrase)
    return Rule(None, verdict, "(?<![a-z0-9])" + "[^a-z0-9]".join(words) + "(?![a-z0-9])", tuple(words))


def filter_rule(line: str) -> Rule | None:
    """A rule from a line of a filter list in the syntax of ad blockers; null for comments, empty lines and options.

    ``||`` stands for the start of a host or of a subdomain, ``|`` for the start
    or end of the URL, ``*`` for anything, ``^`` for a separator or the end, and
    ``@@`` in front allows instead of blocking.
    """
    line = line.strip().lower()
    if not line or line[0] in "![" or "##" in line or "$" in line:
        return None
    verdict, body = ("allow", line[2:]) if line.startswith("@@") else ("block", line)
    host, body = body.startswith("||"), body.removeprefix("||")
    start, body = not host and body.startswith("|"), body if host else body.removeprefix("|")
    end, body = body.endswith("|"), body.removesuffix("|")
    special = {"*": ".*", "^": "(?:[^a-z0-9_.%-]|$)"}
    pattern = "".join(special.get(c) or re.escape(c) for c in body)
    front = r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*\.)?" if host else "^" if start else ""
    # A token is sure to be one of the URL's only if the rule says what stands on both its sides.
    framed = ("/" if host or start else "*") + body + ("/" if end else "*")
    tokens = re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", framed)
    return Rule(None, verdict, front + pattern + ("$" if end else ""), tuple(tokens))


def read_rules(spark: SparkSession, path: str) -> list[Rule]:
    """The rules of a filter list, a text file with one rule per line."""
    return [rule for r in spark.read.text(path).collect() if (rule := filter_rule(r[0]))]


# Phrases of gambling, drug, adult and fake-shop addresses.
UNWANTED_PHRASES = (
    "free bets", "online casino", "casino bonus", "sports betting", "poker online", "slots online",
    "cheap pills", "online pharmacy", "buy viagra", "buy cialis", "no prescription",
    "adult dating", "live cams", "xxx", "porn", "porno", "escort service",
    "replica watches", "payday loans", "weight loss pills", "free followers", "cracked software",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(rest, UPPER, LOWER), path


def filed_rules(tokens: DataFrame, rules: list[Rule]) -> list[tuple]:
    """Each rule's ``(token, name, verdict, pattern)``, by its token that is rarest in ``tokens``."""
    literal = sorted({t for r in rules for t in r.tokens})
    counts = {t: 0 for t in literal}
    counts |= {r["token"]: r["count"] for r in tokens.where(F.col("token").isin(literal)).groupBy("token").count().collect()}
    return [(min(r.tokens, key=lambda t: (counts[t], t), default=None), r.name, r.verdict, r.pattern) for r in rules]


def judge_urls(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    Of the named rules that fit, the longest decides and is given in ``rule``.
    Without one, ``rule`` is null and the patterns decide: allow if one that
    allows matches the URL, block if one that blocks does, else ``default``. A null URL, or one without
    ``://``, has an empty host and path and fits no named rule. Repeated rows
    are judged each. ``rules`` is a parameter and goes to every task.
    """
    host, path = host_and_path(F.col(url))
    address = F.coalesce(F.col(url), F.lit(""))
    rows = pages.select(F.col(page_id), address.alias("_url"), host.alias("host"), path.alias("path"))
    lower = F.translate("_url", UPPER, LOWER)
    tokens = rows.select("_url", "host", "path", F.explode(F.array_distinct(F.split(lower, "[^a-z0-9]+"))).alias("token"))
    schema = "token string, name string, verdict string, pattern string"
    # Every URL has the empty token, under which the rules without a token are filed.
    filed = pages.sparkSession.createDataFrame([(t or "", *r) for t, *r in filed_rules(tokens, rules)], schema)
    always = rows.select("_url", "host", "path", F.lit("").alias("token"))
    candidates = tokens.where("token != ''").unionAll(always).join(F.broadcast(filed), "token")
    lower_site = F.when(F.col("name").isNull(), lower).otherwise(F.concat("host", "path"))
    fits = candidates.where(F.rlike(lower_site, F.col("pattern")))
    longest = F.max(F.when(F.col("name").isNotNull(), F.struct(F.length("name").alias("n"), "name", "verdict")))
    matched = lambda verdict: F.bool_or(F.col("name").isNull() & (F.col("verdict") == verdict))
    found = fits.groupBy("_url").agg(longest.alias("_named"), matched("block").alias("_blocked"), matched("allow").alias("_allowed"))
    return rows.join(found, "_url", "left").select(
        page_id,
        "host",
        "path",
        F.col("_named")["name"].alias("rule"),
        F.coalesce(F.col("_named")["verdict"], F.when(F.col("_allowed"), "allow").when(F.col("_blocked"), "block").otherwise(default)).alias("verdict"),
    )
