"""URL filtering for web pages: explicit allow/block rules first, then a weighted term blocklist."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.llm.batches import map_column_in_arrow
from reeltag.llm.documents import null_to_empty
from reeltag.llm.urls import extract_host, extract_path

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match indicates an adult, gambling, drug-selling or piracy site.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "casino",
    "casinos",
    "sportsbook",
    "viagra",
    "cialis",
    "levitra",
    "warez",
    "keygen",
)

# Terms common in such sites and in spam that also have benign uses. Ambiguous ones weigh less.
SOFT_TERMS = {
    "adult": 1.5,
    "sex": 1.5,
    "nude": 1.5,
    "escort": 1.5,
    "dating": 1.0,
    "cams": 1.0,
    "girls": 0.5,
    "hot": 0.5,
    "x": 0.5,
    "betting": 1.5,
    "jackpot": 1.5,
    "poker": 1.5,
    "bet": 1.0,
    "bets": 1.0,
    "slots": 1.0,
    "bonus": 1.0,
    "win": 0.5,
    "pills": 1.5,
    "pharmacy": 1.0,
    "meds": 1.0,
    "torrent": 1.5,
    "crack": 1.0,
    "download": 0.5,
    "spam": 1.5,
    "payday": 1.5,
    "ads": 1.5,
    "loans": 1.0,
    "replica": 1.0,
    "cheap": 1.0,
    "free": 1.0,
    "click": 0.5,
    "track": 0.5,
    "farm": 0.5,
}

TERM_MATCH_SCHEMA = "strict_terms array<string>, soft_terms array<string>, soft_weight double, rejected boolean"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


class TermBlocklist:
    """Rejects URLs with any strict term, or with enough distinct soft terms and total weight.

    A term matches only if no letter is adjacent to it: ``casino777`` matches, ``essex`` does not.
    """

    def __init__(
        self,
        strict: Iterable[str] = STRICT_TERMS,
        soft: Mapping[str, float] = SOFT_TERMS,
        min_soft_terms: int = 2,
        min_soft_weight: float = 2.0,
    ) -> None:
        self._strict = {term.lower() for term in strict}
        self._soft = {term.lower(): weight for term, weight in soft.items()}
        self._min_soft_terms = min_soft_terms
        self._min_soft_weight = min_soft_weight

    def judge(self, url: str | bytes) -> tuple[list[str], list[str], float, bool]:
        """Return the `TERM_MATCH_SCHEMA` fields for the percent-decoded, lower-cased URL."""
        matched_terms = self._terms_in(unquote(url).lower())
        strict = sorted(matched_terms & self._strict)
        soft = sorted(matched_terms - self._strict)
        weight = math.fsum(self._soft[term] for term in soft)
        meets_thresholds = (
            len(soft) >= self._min_soft_terms and weight >= self._min_soft_weight
        )
        return strict, soft, weight, bool(strict) or meets_thresholds

    def _terms_in(self, text: str) -> set[str]:
        padded = f" {text} "
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        return {
            term
            for end_idx, term in matches
            if not padded[end_idx + 1 - len(term)].isalpha()
            and not padded[end_idx + 2].isalpha()
        }

    @cached_property
    def _automaton(self) -> Automaton:
        automaton = Automaton()
        for term in self._strict | self._soft.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Classify each page (``page_id``, ``url``) as allowed or blocked, without a shuffle.

    The longest matching rule applies, with the blocklist as the fallback. Returns ``page_id``,
    ``host``, ``path``, the matched ``rule`` (host plus path, or null), the ``verdict``, and the
    URL's ``strict_terms``, ``soft_terms`` and ``soft_weight``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Long URLs
    are not truncated. Ties between rules of equal length go to the longer host, then to the
    blocking rule. Null ids and duplicate rows pass through, other columns are ignored, and empty
    input gives an empty result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(f"a rule needs a host, and must say {ALLOW} or {BLOCK}")

    def match_batch(urls: pa.BinaryArray) -> list[tuple]:
        return list(zip(*map(blocklist.judge, urls.to_pylist())))

    url_parts = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        null_to_empty("url").cast("binary").alias("url"),
    )
    term_verdict = F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    scored = map_column_in_arrow(
        url_parts, "url", match_batch, TERM_MATCH_SCHEMA
    ).withColumn("best", _best_matching_rule(rules))
    return scored.select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", term_verdict).alias("verdict"),
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a (``rule``, ``verdict``) struct for the best match on ``host`` and ``path``."""

    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def build_match_expr(rule: Rule) -> Column:
        host = rule.host.lower()
        in_domain = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fields = F.lit(host + rule.path).alias("rule"), F.lit(rule.verdict).alias(
            "verdict"
        )
        return F.when(
            in_domain & F.col("path").startswith(rule.path), F.struct(*fields)
        )

    no_match = F.lit(None).cast("struct<rule string, verdict string>")
    return F.coalesce(
        *map(build_match_expr, sorted(rules, key=precedence, reverse=True)), no_match
    )
