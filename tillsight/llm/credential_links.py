"""Find secrets in texts, including weak candidates that only their company gives away.

Some spans are secrets by their form.  Others are weak: a user name, a random
looking string, an address.  Each part covers an interval, widened to the scope
in which parts of one credential are written together.  A weak part counts only
if a part of another role lies in its scope, one of the two being a secret.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Forms that are secrets by themselves, in the order in which kinds are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# Weak parts by role.
WEAK = {
    "user": re.compile(r"""(?:user(?:name)?|login|account|client_?id)["']?\x20{0,4}[:=]\x20{0,4}["']?[A-Za-z0-9._@+-]+""", re.I | re.A),
    "endpoint": re.compile(r"""[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|(?:host|server|endpoint)["']?\x20{0,4}[:=]\x20{0,4}["']?[A-Za-z0-9.:-]+""", re.I | re.A),
    "random": re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"),
}
KINDS = ["assign", "access", "hex", *WEAK]
ROLES = {"assign": "secret", "access": "user", "hex": "secret", "user": "user", "endpoint": "endpoint", "random": "secret"}
SCOPE = 200
MIN_ENTROPY = 3.5

Span = tuple[int, int, str]


def _assigns(text: str) -> bool:
    """Whether a text has a sign that every assignment and address needs; most texts are spared the search."""
    return "=" in text or ":" in text


def strong_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of what is a secret by its form, by start and kind."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if _assigns(text) else []
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return _ordered(found)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def looks_random(word: str) -> bool:
    """Letters and digits mixed, without much repetition."""
    if not (any(c.isdigit() for c in word) and any(c.isalpha() for c in word)):
        return False
    return -sum(n / len(word) * log2(n / len(word)) for n in Counter(word).values()) >= MIN_ENTROPY


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak spans outside ``strong`` ones that complement another part within ``SCOPE`` characters."""
    weak = [(*m.span(), kind) for kind, form in WEAK.items() if kind == "random" or _assigns(text)
            for m in form.finditer(text) if kind != "random" or looks_random(m[0])]
    if not weak:
        return []
    covered = sorted(strong)
    reach = [0]
    for _, end, _ in covered:
        reach.append(max(reach[-1], end))
    weak = [s for s in weak if reach[bisect_left(covered, (s[1],))] <= s[0]]
    starts: dict[str, list[int]] = {role: [] for role in ROLES.values()}
    # The furthest end among the first parts of a role, by their number.
    ends: dict[str, list[int]] = {role: [-SCOPE - 1] for role in ROLES.values()}
    for start, end, kind in sorted(covered + weak):
        starts[ROLES[kind]].append(start)
        ends[ROLES[kind]].append(max(ends[ROLES[kind]][-1], end))

    def near(span: Span, role: str) -> bool:
        return ends[role][bisect_right(starts[role], span[1] + SCOPE)] >= span[0] - SCOPE

    def complemented(span: Span) -> bool:
        if ROLES[span[2]] == "secret":
            return near(span, "user") or near(span, "endpoint")
        return near(span, "secret")

    return [s for s in weak if complemented(s)]


def redact(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every found span replaced by ``mark``; overlapping spans become one."""
    if not text:
        return text
    strong = strong_spans(text)
    parts, at = [], 0
    for start, end, _ in _ordered(strong + linked_spans(text, strong)):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its secrets.

    ``n_assign``, ``n_access``, ``n_hex`` and ``base_sha256`` describe the spans
    that are secrets by their form, ``spans`` lists these and the linked weak
    ones as ``kind:start:end`` in code points.  A null text counts as empty.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                strong = strong_spans(text or "")
                count = Counter(kind for _, _, kind in strong)
                digest = hashlib.sha256(_listed(strong).encode()).hexdigest()
                rows.append((count["assign"], count["access"], count["hex"], digest,
                             _listed(_ordered(strong + linked_spans(text or "", strong)))))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield out

    return docs.select("doc_id", "text").mapInPandas(scan, schema)


def redacted(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with the secrets in ``text`` replaced by a mark."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn("text", clean("text"))
