"""URL filtering with allow/block rules, falling back to path templates learnt from labels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.llm.path_templates import TemplateTree, path_key
from pedalpulse.llm.rows import join_results
from pedalpulse.llm.text import ascii_lower, word_count

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Keywords that flag a URL as gambling, pharmacy, adult or link spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "gambling",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, restricted to a ``path`` prefix."""

    host: str
    path: str
    verdict: str

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches ``host`` and ``path``."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    tree: TemplateTree = TemplateTree(),
    *,
    block_threshold: float = 0.6,
    url_column: str = "url",
) -> DataFrame:
    """Add a ``verdict`` of allow or block to every page.

    The longest matching rule takes precedence. If none matches, the page is blocked when the
    ``purity`` of its path ``template`` (the smoothed fraction of bad pages) is at least
    ``block_threshold``. Templates are learnt from all pages, using ``is_bad`` as the label
    (null if unknown).

    Also adds ``host`` (after the first ``://``, ASCII-lowercased), ``path`` (without query or
    fragment) and ``rule`` (null if none matches). URLs that are null or have no ``://`` get an
    empty host and path, and share one template. Duplicate rows are counted separately, and ties in
    rule length go to the first rule. Existing columns with these names are replaced, and empty
    input gives empty output.
    """
    url = F.coalesce(url_column, F.lit(""))
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    templates = tree.learn(
        pages.select(path_key(host, path), is_bad).toDF("key", "bad")
    )

    parsed_pages = pages.withColumns({"host": host, "path": path})
    host, path = F.col("host"), F.col("path")
    rule = _match_longest_rule(rules, host, path)
    template_verdict = F.when(F.col("purity") >= block_threshold, "block").otherwise(
        "allow"
    )
    return join_results(
        parsed_pages, path_key(host, path), templates, busy=None
    ).withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], template_verdict)}
    )


def is_low_quality_page(
    url: Column, html: Column, min_words: int = 50, max_symbol_ratio: float = 0.1
) -> Column:
    """Label a page heuristically, as input for :func:`classify_urls`.

    A page is low quality if its URL contains one of ``SPAM_WORDS``, or if its visible text has
    fewer than ``min_words`` words or more than ``max_symbol_ratio`` symbols per word. The label is
    null if the URL is not spam and the HTML is null.
    """

    def is_low_quality_text(visible_text: Column) -> Column:
        n_symbols = F.regexp_count(visible_text, F.lit(r"[#*$%|!]"))
        return word_count(visible_text) < F.greatest(
            F.lit(min_words), n_symbols / max_symbol_ratio
        )

    is_spam = url.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")
    # Wrap the text in a one-element array so the markup is stripped only once for both counts.
    low_quality = F.exists(
        F.array(F.regexp_replace(html, _MARKUP_PATTERN, " ")), is_low_quality_text
    )
    return F.when(is_spam, True).when(html.isNotNull(), low_quality)


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    def build_result(name: str | None, verdict: str | None) -> Column:
        return F.struct(F.lit(name), F.lit(verdict)).cast(
            "struct<name: string, verdict: string>"
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    matches = (
        F.when(rule.fits(host, path), build_result(rule.host + rule.path, rule.verdict))
        for rule in longest_first
    )
    return F.coalesce(*matches, build_result(None, None))
