"""Allow and block lists for URLs, looked up in a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_RULES = 1_000_000  # the trie is sent to every task


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = ""


def build_trie(rules: Sequence[UrlRule]) -> dict:
    """Nested maps: host labels from the right, then an empty label, then path segments.

    A rule's last, possibly partial, segment is kept beside the node of the
    segments before it.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit in every task's memory")
    trie: dict = {}
    for rule in rules:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule's verdict is allow or block, not {rule.verdict!r}")
        *segments, rest = rule.path.split("/")
        node = trie
        for step in (*reversed(rule.host.translate(str.maketrans(UPPER, LOWER)).split(".")), "", *(f"/{s}" for s in segments)):
            node = node.setdefault(step, {})
        # Where two rules are the same, blocking wins.
        ends = node.setdefault(None, {})
        if rest not in ends or rule.verdict == "block":
            ends[rest] = rule
    return trie


def look_up(trie: dict, host: str, path: str) -> UrlRule | None:
    """The longest rule (host and path together; of equals the longer host) that fits."""
    best, best_size = None, (-1, -1)
    segments = path.split("/")
    node = trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        below = node.get("")
        for i, segment in enumerate(segments):
            if below is None:
                break
            rest = None
            for end, rule in below.get(None, {}).items():
                rest = "/".join(segments[i:]) if rest is None else rest
                size = (len(rule.host) + len(rule.path), len(rule.host))
                if rest.startswith(end) and size > best_size:
                    best, best_size = rule, size
            below = below.get(f"/{segment}")
    return best


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """The verdict on every page's URL: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host is what stands between the first ``://`` and the next ``/``, ``?`` or
    ``#``, lower-cased from A to Z; the path follows up to ``?`` or ``#``.  A null
    URL, or one without ``://``, has an empty host and path.  ``rule`` is the host
    and path of the longest rule that fits, else null with the ``default`` verdict.
    Every row is judged by itself, ids may be null or repeat, and other columns
    are ignored.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    rest = F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [look_up(trie.value, h, p) for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            names = pa.array([r and r.host + r.path for r in found], pa.string())
            verdicts = pa.array([r.verdict if r else default for r in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, verdicts], ["page_id", "host", "path", "rule", "verdict"])

    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    kind = parts.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string")
