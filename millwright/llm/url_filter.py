"""Allow and block rules for URLs, applied without running every pattern on every URL.

Each rule is filed under the rarest of its literal tokens, as counted over
the URLs themselves.  A URL's own tokens fetch the few rules filed under
them, and only those run their regular expressions.  The index is a hash
table in a single constant of the query plan, so judging URLs takes no join,
no shuffle and no Python, and hardly more time with many rules than with few.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A named pattern over ``host + path``.

    ``tokens`` are runs of ``[a-z0-9]`` that stand alone in every URL that
    matches; a rule without any is tried on all URLs.  Of the rules that
    match, the one with the greatest ``weight`` decides.
    """

    name: str
    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    weight: int


def prefix_rule(rule: str, verdict: str) -> UrlRule:
    """A rule ``host/path``: it fits the host and its subdomains where the path starts with the rule's."""
    host, slash, path = rule.partition("/")
    pattern = rf"\A(?:[^/]*\.)?{_escaped(host)}{_escaped(slash + path)}"
    whole = rule if re.search(r"[^A-Za-z0-9]\Z", rule) else re.sub(r"[A-Za-z0-9]+\Z", "", rule)
    return UrlRule(rule, pattern, verdict, tuple(re.findall("[a-z0-9]+", whole.lower())), 1000 + len(rule))


def word_rule(word: str, verdict: str) -> UrlRule:
    """A rule that fits wherever ``word`` stands alone in the host; any prefix rule outweighs it."""
    return UrlRule(word, rf"\A(?:[^/]*[^a-z0-9/])?{_escaped(word)}(?![a-z0-9])[^/]*(?:/|\z)", verdict, tuple(re.findall("[a-z0-9]+", word)), len(word))


def _escaped(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    rest = F.substring_index(_after_scheme(url), "/", 1)
    return F.translate(F.substring_index(F.substring_index(rest, "?", 1), "#", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    rest = F.substring_index(F.substring_index(_after_scheme(url), "?", 1), "#", 1)
    return F.when(F.instr(rest, "/") > 0, F.substring(rest, F.instr(rest, "/"), F.length(rest))).otherwise("")


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.translate(address, _UPPER, _LOWER), "[^a-z0-9]+"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], *, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (NULL if none matches) and ``verdict`` to every row.

    A NULL url or one without ``://`` has an empty host and path, which no
    rule matches, so it gets the default verdict.  Ties between rules go to
    the greater name.  Columns of ``pages`` with the names of the added ones
    are replaced.
    """
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    parts = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    address = F.concat("host", "path")

    # One row per token that some rule has: bounded by the rules, not the URLs.
    wanted = {token: [token] for rule in rules for token in rule.tokens}
    uses = {}
    if wanted:
        used = parts.select(F.explode(_fetched(_tokens(address), wanted, "string")).alias("token"))
        uses = {row["token"]: row["count"] for row in used.groupBy("token").count().collect()}

    filed: dict[str, list[dict]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda token: (uses.get(token, 0), token), default="")
        filed.setdefault(rarest, []).append({"weight": rule.weight, "rule": rule.name, "verdict": rule.verdict, "pattern": rule.pattern})
    candidates = _fetched(F.array_append(_tokens(address), F.lit("")), filed, "struct<weight:int,rule:string,verdict:string,pattern:string>")
    best = F.array_max(F.filter(candidates, lambda rule: F.regexp_like(address, rule["pattern"])))
    held = "_" + max(parts.columns, key=len)  # longer than every other name, so it clashes with none
    judged = parts.select("*", best.alias(held))
    return judged.withColumns({"rule": F.col(held)["rule"], "verdict": F.coalesce(F.col(held)["verdict"], F.lit(default))}).drop(held)


def _fetched(tokens: Column, entries: dict[str, list], kind: str) -> Column:
    """All entries filed under any of the tokens, from a hash table that is one constant however large it is."""
    slots: list[list[dict]] = [[] for _ in range(1 << max(1, len(entries)).bit_length())]
    for token, some in sorted(entries.items()):
        slots[zlib.crc32(token.encode()) % len(slots)].append({"token": token, "entries": some})
    table = F.from_json(F.lit(json.dumps(slots)), f"array<array<struct<token:string,entries:array<{kind}>>>>")

    def under(token: Column) -> Column:
        slot = F.get(table, (F.crc32(token.cast("binary")) % len(slots)).cast("int"))
        return F.flatten(F.transform(F.filter(slot, lambda item: item["token"] == token), lambda item: item["entries"]))

    return F.flatten(F.transform(F.array_distinct(tokens), under))
