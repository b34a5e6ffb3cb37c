"""Find and mask credentials in texts.

Source code and configuration are read as assignments: a name, and the literals or
other names it is set to.  A literal counts for every name it reaches, also through
constants (``k = "..."`` and later ``api_token = k``), and is reported when such a
name is sensitive and the literal looks random enough.  Three fixed shapes are
reported beside that wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType())
                  .add("value_start", IntegerType()).add("end", IntegerType()))

STRING = r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'"""
TERM = rf"(?:{STRING}|[^\s\"'+,;(){{}}\[\]<>]++)"
#: ``name = term + term``, ``"key": term``, ``name: Type = term``, ``name := term``, ``key => term``, ``$name = term``,
#: ``$env:name = term``, ``table["key"] = term`` and ``--name=term``; in ``--option=name=term`` the inner name counts.
ASSIGNMENT = re.compile(rf"""(?<![\w.$-])(?:\$(?:[A-Za-z]++:(?=[A-Za-z_]))?|--?(?![\w.-]++[=:]\w[\w.-]*+[=:]["']?\w))?
    ([A-Za-z_][\w.-]*+)(?:["'](?:[ \t]*+\])?)?[ \t]*+
    (?::[ \t]*+[A-Za-z_][\w.\[\]]*+[ \t]*+(?==))?
    (?::=|=>|=(?!=)|:(?![:/]))[ \t]*+
    ({TERM}(?:[ \t]*+\+[ \t]*+{TERM})*+)""", re.VERBOSE)
TERMS = re.compile(TERM)
#: How surely a word inside a name says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0,
             "apikey": 1.0, "credential": 0.9, "privatekey": 1.0, "accesskey": 1.0, "auth": 0.7, "pass": 0.7}
PLACEHOLDER = re.compile(r"example|changeme|placeholder|your|dummy|redacted|\$\{|%\(|<|\*{3}|x{4}|^(.)\1*$", re.IGNORECASE)
#: Bits of a literal that make it surely random, and the score from which it is reported.
RANDOM_BITS, REPORTED = 40.0, 0.6


def name_weight(name: str) -> float:
    """How sensitive a name is: the surest sensitive word in it, upper case and separators aside."""
    plain = re.sub(r"[^a-z]", "", name.lower())
    return max((weight for word, weight in SENSITIVE.items() if word in plain), default=0.0)


def randomness(literal: str) -> float:
    """0 for placeholders and plain words, up to 1 for long mixed strings."""
    if len(literal) < 8 or literal.isalpha() or any(c.isspace() for c in literal) or PLACEHOLDER.search(literal):
        return 0.0
    bits = -sum(n * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, bits / RANDOM_BITS)


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, found by following constants."""
    if "=" not in text and ":" not in text:
        return []
    values = defaultdict(list)
    for pair in ASSIGNMENT.finditer(text):
        values[pair[1]].extend((term.start(), term.end()) for term in TERMS.finditer(text, *pair.span(2)))
    reached: dict[str, float] = {}
    ahead = [(name, weight) for name in values if (weight := name_weight(name))]
    found = {}
    while ahead:
        name, weight = ahead.pop()
        if reached.get(name, 0.0) >= weight:
            continue
        reached[name] = weight
        for start, end in values[name]:
            term = text[start:end]
            if term[0] in "\"'":
                start, end = start + 1, end - 1
            elif (constant := term.removeprefix("$")) in values:
                ahead.append((constant, weight))
                continue
            if weight * randomness(text[start:end]) >= REPORTED:
                found[start, end] = True
    return sorted(found)


def secrets_in(text: str) -> list[dict]:
    """All secrets of a text in code points, by start and then kind; literals inside others are left out."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ("password", "passwd", "secret", "token", "apikey", "api_key")):
        found += [(m.start(), 0, m.start(2), m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.start(), m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.start(), m.end()) for m in HEX_STRING.finditer(text)]
    fixed = sorted(found)
    ends, at, reach = [], 0, -1
    for start, end in sensitive_literals(text):
        while at < len(fixed) and fixed[at][0] <= start:
            reach, at = max(reach, fixed[at][3]), at + 1
        if end > reach:
            ends.append((start, 3, start, end))
    return [{"kind": KINDS[kind], "start": start, "value_start": value, "end": end}
            for start, kind, value, end in sorted(found + ends)]


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: secrets_in(text or ""))


@F.pandas_udf(StringType())
def masked_text(texts: pd.Series) -> pd.Series:
    """The text with ``[secret]`` for each secret value; null where there is nothing to mask."""
    def masked(text: str | None) -> str | None:
        parts, at = [], 0
        for start, end in sorted((s["value_start"], s["end"]) for s in secrets_in(text or "")):
            if start >= at:
                parts += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else None
    return texts.map(masked)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: kind, start, start of the secret value itself, and end (exclusive).

    Positions count code points.  A null or empty text has an empty list.  Repeated rows
    are searched like any other.
    """
    return docs.withColumn("secrets", secret_spans("text"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secret values of ``text`` masked, and ``n_chars``, if there is one, right for the new text."""
    new = max(docs.columns, key=len) + "_"  # longer than any name in use
    changed = {"text": F.coalesce(new, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length(new).cast("long"), "n_chars")
    return docs.withColumn(new, masked_text("text")).withColumns(changed).drop(new)


def counted(spans: str, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed shapes, a digest of these, and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
    return found.select("doc_id", *[counted("secrets", kind).alias(f"n_{kind}") for kind in KINDS[:3]],
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), counted("secrets", "literal").alias("n_literal"))
