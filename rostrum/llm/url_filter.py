"""URL allowlist and blocklist filtering by longest matching rule, using a broadcast trie."""

import string
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.llm.documents import unwrap_rows
from rostrum.session import register_module_by_value
from rostrum.sources.scratch import materialize

register_module_by_value(__name__)

ALLOW, BLOCK = "allow", "block"
MAX_RULES_PER_TRIE = 200_000

# A trie node maps host labels or path segments to child nodes. These non-string sentinel keys link
# a host to its paths, and a path to the rules that end in its next segment.
_PATHS, _ENDINGS = 0, 1

# Matches are compared field by field in this order, and "block" sorts after "allow".
_MATCH_DDL = "length int, host_length int, verdict string, rule string"
_MATCH = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Build a trie keyed by host labels in reverse order, then by path segments."""
    root = {}
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {verdict!r}")
        host = host.translate(_LOWER_CASE)
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        match = len(host + path), len(host), verdict, host + path
        node[last_segment] = max(match, node.get(last_segment, match))
    return root


def _matching_rules(trie: dict, host: str, path: str) -> Iterator[tuple]:
    """Yield every matching rule. A rule's last path segment is matched as a prefix."""
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            return
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            for length, rules_by_prefix in node.get(_ENDINGS, {}).items():
                if segment[:length] in rules_by_prefix:
                    yield rules_by_prefix[segment[:length]]
            node = node.get(segment)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (after the first ``://``, up to ``/``, ``?`` or ``#``) and
    the path (up to ``?`` or ``#``). Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    max_rules_per_trie: int = MAX_RULES_PER_TRIE,
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the best matching ``rule`` and its ``verdict``.

    The longest rule takes precedence, with ties broken by longer host, then block over allow. If
    no rule matches (e.g. a null URL), ``rule`` is null and the verdict is ``default``. Rows are
    evaluated independently, and existing columns with these four names are overwritten. Rule lists
    longer than ``max_rules_per_trie`` are applied in multiple passes, with the same result.
    """
    host, path = parse_host_and_path(F.col("url").cast("string"))
    df = pages.select(
        F.struct("*").alias("row"),
        host.alias("host"),
        path.alias("path"),
        F.lit(None).cast(f"struct<{_MATCH_DDL}>").alias("best"),
    )
    rules = iter(rules)
    for batch_index, batch in enumerate(
        iter(lambda: list(islice(rules, max_rules_per_trie)), [])
    ):
        df = materialize(df) if batch_index else df
        df = df.withColumn(
            "best", F.greatest("best", _best_match(df, build_trie(batch)))
        )
    verdict = F.coalesce("best.verdict", F.lit(default))
    outputs = {"host": "host", "path": "path", "rule": "best.rule"}
    return unwrap_rows(
        df, {name: F.col(c) for name, c in outputs.items()} | {"verdict": verdict}
    )


def _best_match(df: DataFrame, trie: dict) -> Column:
    broadcast_trie = df.sparkSession.sparkContext.broadcast(trie)

    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [
                max(_matching_rules(broadcast_trie.value, *url), default=None)
                for url in urls
            ],
            _MATCH,
        )

    return F.arrow_udf(match_urls, _MATCH_DDL)("host", "path")
