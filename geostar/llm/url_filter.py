"""URL filter: allow and block rules over host and path, found through an index of rare tokens."""

from __future__ import annotations

import json
import re
from collections import Counter
from typing import NamedTuple
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

from geostar.llm.text import ascii_lower, let


class Rule(NamedTuple):
    """``path`` starts with ``/``; a ``*`` in it stands for any run of characters."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def pattern(self) -> str:
        """Regular expression over host and path written together; it fits the host and all its subdomains."""
        path = ".*".join(map(re.escape, self.path.split("*")))
        return rf"(?s)\A(?:[^/]*\.)?{re.escape(self.host)}{path}"

    def tokens(self) -> set[str]:
        """What every fitting URL holds whole: the host's labels, and path segments closed on both sides."""
        inner = [s for piece in self.path.split("*") for s in piece.split("/")[1:-1]]
        return {t for t in [*self.host.split("."), *inner] if t}


INDEX = "array<array<struct<token:string,pattern:string,rule:string,verdict:string>>>"


def rule_index(rules: list[Rule]) -> list[list[dict]]:
    """A hash table of the rules, each filed once under its token that the fewest rules share.

    A rule without any whole token is filed under the empty token, which every URL has.
    """
    shared = Counter(t for r in rules for t in r.tokens())
    table: list[list[dict]] = [[] for _ in range(max(1, 2 * len(rules)))]
    for r in rules:
        token = min(r.tokens(), key=lambda t: (shared[t], -len(t), t), default="")
        table[crc32(token.encode()) % len(table)].append(
            {"token": token, "pattern": r.pattern(), "rule": r.text, "verdict": r.verdict}
        )
    return table


def url_verdict(url: Column, rules: list[Rule], default: str = "allow") -> Column:
    """``struct<host, path, rule, verdict>`` for a URL.

    The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; the path goes on up to ``?``, ``#`` or the end.  A
    null URL or one without ``://`` has both empty.  Of the fitting rules the
    longest decides (of equally long ones the last by text); without one
    ``rule`` is null and the verdict is ``default``.

    The URL's tokens look up candidates in the index, and only those run their
    regular expression.  The rules are configuration the caller holds in
    memory, so the index travels in the plan as one constant: no join, and
    nothing to shuffle.
    """
    table = rule_index(rules)
    index = F.from_json(F.lit(json.dumps(table)), INDEX)
    rest = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://(.*)\z", 1), F.lit(""))
    host = ascii_lower(F.regexp_extract(rest, r"\A[^/?#]*", 0))
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)

    def judged(u: Column) -> Column:
        tokens = F.array_distinct(F.concat(F.array(F.lit("")), F.split(u.host, r"\."), F.split(u.path, "/")))
        filed = F.transform(
            tokens,
            lambda t: F.filter(F.element_at(index, (F.crc32(t) % len(table) + 1).cast("int")), lambda r: r.token == t),
        )
        fits = F.filter(F.flatten(filed), lambda r: F.rlike(F.concat(u.host, u.path), r.pattern))
        best = F.array_max(F.transform(fits, lambda r: F.struct(F.length(r.rule).alias("n"), r.rule.alias("rule"), r.verdict.alias("verdict"))))
        return F.struct(
            u.host.alias("host"), u.path.alias("path"), best.rule.alias("rule"),
            F.coalesce(best.verdict, F.lit(default)).alias("verdict"),
        )

    return let(F.struct(host.alias("host"), path.alias("path")), judged)
