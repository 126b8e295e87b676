"""Finds credentials in texts.

Three fixed patterns come first: assignments to well-known names, access keys
and long hexadecimal strings. Then source and configuration syntax is read as
pairs of a name and a literal, also where a type stands between them or the name
is a quoted subscript; constants carry their literal to the names they are
assigned to, and a literal is reported when it reaches a name that sounds secret
and looks like a credential.

All positions are code points, with exclusive ends. A null text counts as
empty. Repeated rows are each scanned.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import row_function
from marquee.llm.spans import merged, touches

#: Kinds of findings, in the order in which findings with equal start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: An operator, with the quoted subscript before it, if there is one.
#: White space before it is read from its start only, so that long runs of it are read once.
_OPERATOR = re.compile(
    r"""(?:\[[ \t]*[A-Za-z]{0,2}(?:"([^"\n]+)"|'([^'\n]+)')[ \t]*\]|["']|(?<![ \t]))[ \t]*+(?::=|=>|[=:])[ \t]*+(?=[^\s=:>])"""
)
_TYPE_NAME = r"""["'&*?]*(?:\w+[ ])?[A-Za-z_][\w.:]*[?!]?"""
_TYPE = re.compile(rf"{_TYPE_NAME}(?:[ \t]*\|[ \t]*{_TYPE_NAME})*[ \t]*")
_VALUE = re.compile(r"""[A-Za-z_]{0,2}"((?:[^"\\\n]|\\.)*)"|[A-Za-z_]{0,2}'((?:[^'\\\n]|\\.)*)'|([^\s"',;(){}\[\]]+)""")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

#: How strongly a part of a name says that its value is secret.
NAME_WEIGHTS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 1.0,
    "secret": 1.0,
    "credential": 1.0,
    "credentials": 1.0,
    "token": 0.9,
    "apikey": 0.9,
    "auth": 0.6,
    "private": 0.5,
    "access": 0.4,
    "signing": 0.4,
    "encryption": 0.4,
    "api": 0.4,
    "key": 0.4,
}
#: Least product of name and value score that is reported.
LEAST_SCORE = 0.5


def name_score(name: str) -> float:
    """How secret a name sounds, from 0 to 1."""
    return min(1.0, sum(NAME_WEIGHTS.get(p.lower(), 0.0) for p in _NAME_PARTS.findall(name)))


def value_score(value: str) -> float:
    """How much a literal looks like a credential, from 0 to 1."""
    if len(value) < 8 or re.search(r"\s|\$\{|^<.*>$|^(.)\1*$", value):
        return 0.0
    classes = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    varied = len(set(value)) / min(len(value), 16)
    return min(1.0, 0.3 * classes + 0.4 * min(1.0, varied))


def _name_before(text: str, end: int) -> str:
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_.$-"):
        start -= 1
    return text[start:end]


def _is_type(text: str) -> bool:
    """Whether a text reads as a type, whatever stands in its brackets."""
    outer, depth = [], 0
    for c in text:
        depth += c in "[<"
        if not depth:
            outer.append(c)
        depth -= c in "]>"
    return depth == 0 and _TYPE.fullmatch("".join(outer)) is not None


def secret_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a name that sounds secret, directly or through constants."""
    values: dict[str, tuple[int, int]] = {}
    found = set()
    declared, type_start = "", 0
    for operator in _OPERATOR.finditer(text) if "=" in text or ":" in text else ():
        nearest = operator[1] or operator[2] or _name_before(text, operator.start())
        name = nearest
        if operator[0].rstrip(" \t").endswith(":"):
            declared, type_start = (nearest, operator.end()) if nearest else (declared, type_start)
        elif declared:
            if _is_type(text[type_start : operator.start()]):
                name = declared
            declared = ""
        value = _VALUE.match(text, operator.end())
        if not name or not value:
            continue
        group = value.lastindex or 0
        span, literal = value.span(group), value.group(group)
        if group == 3 and literal in values:
            span = values[literal]
        elif group == 3 and not re.search("[0-9]", literal):
            continue  # a bare word is a reference or prose, not a literal
        values[name] = span
        if max(name_score(name), name_score(nearest)) * value_score(text[slice(*span)]) >= LEAST_SCORE:
            found.add(span)
    return sorted(found)


def find_secrets(text: str | None) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Findings (start, end, kind) of the fixed patterns, and those that the names add to them."""
    text = text or ""
    base = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    base += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    base += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    known = merged([(start, end) for start, end, _ in base])
    more = [
        (start, end, "literal")
        for start, end in secret_literals(text)
        if not touches(known, start, end)
    ]
    return base, more


def _listed(findings: list[tuple[int, int, str]]) -> str:
    ordered = sorted(findings, key=lambda f: (f[0], KINDS.index(f[2]), f[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def _report(text: str | None) -> tuple:
    base, more = find_secrets(text)
    kinds = [kind for _, _, kind in base]
    digest = hashlib.sha256(_listed(base).encode()).hexdigest()
    return *(kinds.count(k) for k in KINDS[:3]), digest, _listed(base + more), len(more)


_REPORT = pa.struct(
    [
        ("n_assign", pa.int64()),
        ("n_access", pa.int64()),
        ("n_hex", pa.int64()),
        ("base_sha256", pa.string()),
        ("spans", pa.string()),
        ("n_literal", pa.int64()),
    ]
)


def secret_report(documents: DataFrame) -> DataFrame:
    """For each document: findings by kind, a digest of the fixed patterns' findings, and all spans.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_literal;
    spans are written kind:start:end and comma-joined.
    """
    report = row_function(_report, _REPORT)(F.col("text").cast("string"))
    return documents.select("doc_id", report.alias("found")).select("doc_id", "found.*")
