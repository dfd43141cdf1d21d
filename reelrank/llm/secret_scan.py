"""Passwords, tokens and keys written out in source code and configuration.

Two searches run over every text. Plain patterns find literals that look like
secrets or stand right after a sensitive name. The second search reads the text as
code: it takes assignments apart into a target's name and the literals and names in
its value, in any of the usual notations (``a = "x"``, ``a: x``, ``"a": "x"``,
``a => 'x'``, ``const a: string = "x" + b``, ``a="${b}x"``). A literal counts when a
sensitively named target gets it, directly or by way of constants with harmless
names, and when it looks random enough for the target's sensitivity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Plain patterns in order, each with the group that must have a least length.
PATTERNS = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
#: The kind of a literal found by what it is assigned to.
LITERAL = "literal"

#: Words of a target's name and how likely such a target holds a secret.
SENSITIVE_WORDS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0,
    "credential": 0.9, "credentials": 0.9, "token": 0.9, "apikey": 0.9,
    "bearer": 0.8, "signature": 0.7, "auth": 0.7, "key": 0.6, "salt": 0.6,
}
#: A name that ends in one of these speaks about a secret but doesn't hold it.
ABOUT_WORDS = {
    "count", "length", "size", "limit", "name", "names", "field", "label", "type", "id", "url", "uri", "path", "file",
    "prompt", "hint", "help", "message", "error", "policy", "header", "expiry", "timeout", "ttl",
}
#: Bits of a literal that fully count, and the least product of sensitivity and strength.
FULL_BITS, LEAST_SCORE = 64.0, 0.4
PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your[-_ ]|redacted|dummy|^(.)\1*$")

STRING = r"""(?:[rbfuRBFU]{0,2}(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`(?:[^`\\\n]|\\.)*+`))"""
#: Values without quotes; one before a bracket is a call or an index.
BARE = r"""(?:[^\s"'`,;(){}\[\]<>#+|]++(?![(\[]))"""
NAME = r"""(?<![\w$.-])[^\W\d][\w$.-]*+"""
ASSIGNMENT = re.compile(
    rf"""(?P<name>{NAME})["'\]]{{0,2}}[ \t]*+
    (?::[ \t]*+[\w.<>\[\]]++[ \t]*+(?==))?        # a declared type
    (?::=|=>|=(?![=>])|:(?![:=]))[ \t]*+
    (?P<value>(?:{STRING}|{BARE})(?:[ \t]*+(?:\+|\.\.?)[ \t]*+(?:{STRING}|{BARE})|[ \t]*+{STRING})*+)""",
    re.VERBOSE,
)
ATOM = re.compile(f"(?P<string>{STRING})|(?P<bare>{BARE})")
REFERENCE = re.compile(r"\$\{?(?:env\.)?([^\W\d]\w*)\}?|%\(([^\W\d]\w*)\)s|\{([^\W\d]\w*)\}")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def sensitivity(name: str) -> float:
    """How likely a target of this name holds a secret, from 0 to 1."""
    parts = [part.lower() for part in NAME_PART.findall(name)]
    if not parts or parts[-1] in ABOUT_WORDS:
        return 0.0
    return max(SENSITIVE_WORDS.get(part, 0.0) for part in parts)


def strength(literal: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1: its length times the entropy of its characters."""
    if not literal or any(map(str.isspace, literal)) or PLACEHOLDER.search(literal):
        return 0.0
    if not quoted and (literal.isalpha() or not any(map(str.isalpha, literal))):
        return 0.0  # a plain word or number of a running text
    size = len(literal)
    bits = size * log2(size) - sum(n * log2(n) for n in Counter(literal).values())
    return min(1.0, bits / FULL_BITS)


def assigned_literals(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, target, score) of the literals that reach sensitive targets.

    An assignment is a node with its literals and links to the assignments that its
    value names. Each is visited once, from the most sensitive target that leads
    to it, so the work grows with the text even if constants build on each other.
    """
    latest: dict[str, int] = {}  # the newest assignment to a name
    literals: list[list[tuple[int, int, bool]]] = []
    links: list[list[int]] = []
    targets = []
    for found in ASSIGNMENT.finditer(text):
        own, to = [], []
        for atom in ATOM.finditer(text, *found.span("value")):
            start, end = atom.span()
            if atom["bare"]:
                known = latest.get(atom[0].lstrip("$"))
                if known is None:
                    own.append((start, end, False))
                else:
                    to.append(known)
                    continue
            else:
                quote = text[end - 1]
                start = text.index(quote, start) + 1
                own.append((start, end - 1, True))
            named = (next(filter(None, r.groups())) for r in REFERENCE.finditer(text, start, end))
            to += [latest[n] for n in named if n in latest]
        name = found["name"]
        level = sensitivity(name)
        if level:
            targets.append((-level, len(links), name))
        for known_as in {name, re.split(r"[.-]", name)[-1]}:
            latest[known_as] = len(links)
        literals.append(own)
        links.append(to)
    seen, results = set(), []
    for level, node, name in sorted(targets):
        waiting = [node]
        while waiting:
            node = waiting.pop()
            if node in seen:
                continue
            seen.add(node)
            waiting += links[node]
            for start, end, quoted in literals[node]:
                score = -level * strength(text[start:end], quoted)
                if score >= LEAST_SCORE:
                    results.append((start, end, name, score))
    return sorted(results)


def secrets_in(text: str) -> list[tuple[str, int, int, str | None, float]]:
    """(kind, start, end, target, score) of all secrets, in order of start, then of kind."""
    found = []
    assigns = "=" in text or ":" in text  # most running text has no assignment
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        for match in pattern.finditer(text) if assigns or kind != "assign" else ():
            if len(match[group]) >= least:
                found.append((match.start(), order, (kind, *match.span(), None, 1.0)))
    for start, end, name, score in assigned_literals(text) if assigns else ():
        found.append((start, len(PATTERNS), (LITERAL, start, end, name, score)))
    return [secret for _, _, secret in sorted(found, key=lambda f: f[:2])]


SECRETS = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
            ("target", pa.string()), ("score", pa.float64()),
        ]
    )
)


def find_secrets(text: Column) -> Column:
    """Secrets of a text column, with places in code points, the end exclusive; none for null texts."""
    fields = SECRETS.value_type.names

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, target: string, score: double>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([[dict(zip(fields, s)) for s in secrets_in(t.as_py() or "")] for t in texts], SECRETS)

    return find(text)
