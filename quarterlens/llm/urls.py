"""Allow and block rules for URLs, matched by a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Characters of all rules together: what one broadcast trie may hold.
MAX_RULE_CHARS = 64 << 20


class Rule(NamedTuple):
    """``verdict`` on a host and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


class Node:
    """A host label or path segment: what may follow it, and the rules that end in it.

    ``ends`` maps the last, perhaps unfinished segment of a rule's path to the
    rule; ``whole`` is the rule for all paths of a host.
    """

    __slots__ = ("labels", "segments", "ends", "widths", "whole")

    def __init__(self):
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.ends: dict[str, tuple[str, str]] = {}
        self.widths: list[int] = []
        self.whole: tuple[str, str] | None = None


def build_trie(rules: Iterable[Rule]) -> Node:
    """The trie of ``rules``; of rules for the same host and path the last one holds."""
    root, chars = Node(), 0
    for host, path, verdict in rules:
        if verdict not in (ALLOW, BLOCK) or (path and not path.startswith("/")):
            raise ValueError(f"not a rule: {host!r}, {path!r}, {verdict!r}")
        chars += len(host) + len(path)
        if chars > MAX_RULE_CHARS:
            raise ValueError(f"the rules exceed {MAX_RULE_CHARS} characters; judge by parts of the list")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        found = (host.lower() + path, verdict)
        if not path:
            node.whole = found
            continue
        *segments, last = path[1:].split("/")
        for segment in segments:
            node = node.segments.setdefault(segment, Node())
        node.ends[last] = found
        node.widths = sorted({*map(len, node.ends)}, reverse=True)
    return root


def _best_path(node: Node, path: str) -> tuple[str, str] | None:
    """The rule with the longest path that ``path`` starts with, among those of one host."""
    best, start = node.whole, 1
    while node and path[:1] == "/" and start <= len(path):
        end = path.find("/", start)
        segment = path[start:] if end < 0 else path[start:end]
        best = next((node.ends[segment[:w]] for w in node.widths if segment[:w] in node.ends), best)
        if end < 0:
            break
        node, start = node.segments.get(segment), end + 1
    return best


def match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the longest match: the most host labels, then the longest path; or None."""
    nodes, node = [], root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        nodes.append(node)
    return next(filter(None, (_best_path(n, path) for n in reversed(nodes))), None)


def _judge_batches(batches: Iterator[pa.RecordBatch], trie, default: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        found = [match(trie.value, h, p) or (None, default) for h, p in zip(hosts, paths)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *[pa.array([f[i] for f in found], pa.string()) for i in (0, 1)]],
            names=["page_id", "host", "path", "rule", "verdict"])


def judge(pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    The host stands after the first ``://`` and is read with small letters A
    to Z; the path ends before a ``?`` or ``#``. Where no rule fits, ``rule``
    is null and the verdict is ``default``. A null URL, an empty one and one
    without ``://`` have an empty host and path, which no rule fits. Repeated rows are judged
    alike; a very long URL takes one step for each label and segment.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    url = F.coalesce(F.col(url_col), F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"),
                        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
                        F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0).alias("path"))
    return rows.mapInArrow(partial(_judge_batches, trie=trie, default=default),
                           "page_id long, host string, path string, rule string, verdict string")
