"""Find secrets in whole texts: known key shapes and literals assigned to sensitive names.

Three patterns catch keys by their shape.  Beyond them, source and configuration
syntax is read as pairs of a name and a value; constants are followed through
names that stand for them, alone or joined with others, and a literal is reported when the name that finally
receives it sounds secret and the literal looks like a key rather than a word or
a placeholder.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefit.llm.text import read_table

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
#: What any long enough assignment holds; texts without it need no closer look.
ASSIGNED = re.compile(r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{12}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

STRING = r"(?:[rRbBuUfF]{1,2})?(?:\"(?:[^\"\\\n]|\\.)*+\"|'(?:[^'\\\n]|\\.)*+'|`[^`\n]*+`)"
#: Strings that are one value: side by side, or joined by + or a dot, also over line ends.
STRINGS = rf"{STRING}(?:(?:\s*+\+\s*+|[ \t]*+\.?[ \t]*+(?:\\\n[ \t]*+)?){STRING})*+"
BARE = r"\$\{[\w.]+\}|[^\s\"'`,;(){}\[\]<>]++"
#: A name with what may stand between it and the assignment sign: a quote, an index or a choice of types.
TARGET = (r"[A-Za-z_$][\w$.-]*+(?:\[[^\[\]\n=:]*+\])?[\"'\]]{0,2}(?:[ \t]*+\|[ \t]*+[\w.]++)*+"
          r"[ \t]*+(?::=|=>|=|:)(?!=)[ \t]*+")
#: One name or more in a row (``name: type =``, ``a = b =``) and the value that they get, if any.  Names are
#: read once, from their start, so the time grows with the text whatever it holds.
PAIR = re.compile(rf"(?<![\w$])(?<![\w$][.-])(?P<names>(?:{TARGET})++)\(?+"
                  rf"(?P<value>(?:{STRINGS}|{BARE})(?:[ \t]*+\+[ \t]*+(?:{STRINGS}|{BARE}))*+)?+")
NAMES = re.compile(r"[A-Za-z_$][\w$.-]*+(?:\[[^\[\]\n=:]*+\])?")
OPERAND = re.compile(rf"(?P<string>{STRING})|(?P<bare>{BARE})")
NAME = re.compile(r"\$?\{?([A-Za-z_$][\w$.]*)\}?")
#: What every pair of a name and a value of any length holds.
PAIRED = re.compile(r"[:=]>?[ \t]*[^\s,;)]")
#: Values that other syntax ties to a name, or that are secret by their place.
ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w:.-]*+)>\s*+(?P<value>[^<>\s]++)\s*+</(?P=name)>")
ADDRESS = re.compile(r"://[^\s/:@\"'<>]*+:(?P<value>[^\s/@\"'<>]++)@")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]++ )*?PRIVATE KEY-----(?P<value>(?:[^-]|-(?!----))++)-----END ")

#: Parts of names, and how surely a value given to such a name is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "api_key": 1.0, "access_key": 1.0, "private_key": 1.0, "secret_key": 1.0,
    "encryption_key": 1.0, "signing_key": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.7,
    "authorization": 0.8, "bearer": 0.9, "license_key": 0.8, "salt": 0.6, "key": 0.6,
}
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|0+|changeme|password|secret|none|null|true|false|todo)$"
                         r"|example|placeholder|your[_-]|dummy|<.*>|^\[.*\]$|\$\{|\{\{|%\(|://")


def sensitivity(name: str) -> float:
    """How secret the values of a name are, from 0 to 1, by the words in it."""
    words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[\W_]+", "_", name).lower().strip("_").split("_")
    pairs = [f"{a}_{b}" for a, b in zip(words, words[1:], strict=False)]
    return max((SENSITIVE.get(w, 0.0) for w in [*words, *pairs]), default=0.0)


def looks_random(value: str) -> float:
    """0 for words and placeholders, up to 1 for values with the variety of a key."""
    if len(value) < 8 or re.search(r"\s", value) or PLACEHOLDER.search(value):
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in (r"[a-z]", r"[A-Z]", r"\d", r"[^A-Za-z\d]"))
    if kinds < 2:
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, entropy / 3.0)


class Assignments:
    """The names of a text and what they are given: literals, other names, or both joined."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.given: list[tuple[list[str], list[tuple[int, int, str | None]]]] = []
        self.places: dict[str, list[int]] = {}
        for pair in PAIR.finditer(text):
            if pair["value"] is None:
                continue
            names = NAMES.findall(pair["names"])
            for name in names:
                self.places.setdefault(name, []).append(len(self.given))
            self.given.append((names, list(self.operands(*pair.span("value")))))

    def operands(self, start: int, end: int) -> Iterator[tuple[int, int, str | None]]:
        """``(start, end, name)`` of the parts of a value; strings have no name and lose their quotes."""
        for part in OPERAND.finditer(self.text, start, end):
            if part["string"]:
                quote = self.text[part.end() - 1]
                yield self.text.index(quote, part.start()) + 1, part.end() - 1, None
            elif part[0] != "+":
                name = NAME.fullmatch(part[0])
                yield *part.span(), name[1] if name else None

    def defined(self, name: str, at: int) -> int | None:
        """The assignment that ``name`` stands for at assignment ``at``: the last before it, else the first after."""
        places = self.places.get(name)
        if not places:
            return None
        before = bisect_left(places, at)
        if before:
            return places[before - 1]
        return next((place for place in places[:2] if place != at), None)

    def literals(self, at: int) -> list[tuple[int, int]]:
        """Spans of the literals that make up the value of assignment ``at``, each once.

        A name that is defined nowhere counts as a literal only if it stands alone and has a digit.
        """
        spans, seen = {}, {at}
        alone = len(self.given[at][1]) == 1
        left = [(at, part) for part in reversed(self.given[at][1])]
        while left:
            here, (start, end, name) = left.pop()
            source = self.defined(name, here) if name else None
            if source is not None:
                if source not in seen:
                    seen.add(source)
                    left += [(source, part) for part in reversed(self.given[source][1])]
            elif name is None or alone and self.text[end:end + 1] != "(" and re.search(r"\d", name):
                spans[start, end] = None
        return list(spans)


def sensitive_literals(text: str, least: float = 0.6) -> Iterator[tuple[int, int]]:
    """Spans of literals, without their quotes, that reach a name at which they score ``least``.

    Names hand their literals on to the names that they are assigned to, whichever comes first in the
    text.  Elements named like secrets, passwords in addresses and private keys count as well.
    """
    if PAIRED.search(text):
        found = Assignments(text)
        for at, (names, _) in enumerate(found.given):
            weight = max(map(sensitivity, names))
            if weight >= least:
                parts = found.literals(at)
                if weight * looks_random("".join(text[a:b] for a, b in parts)) >= least:
                    yield from parts
    for pattern in (ELEMENT, ADDRESS):
        for m in pattern.finditer(text):
            weight = sensitivity(m["name"]) if pattern is ELEMENT else 1.0
            if weight and weight * looks_random(m["value"]) >= least:
                yield m.span("value")
    for m in PRIVATE_KEY.finditer(text):
        yield m.span("value")


def secrets_in(text: str | None) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, value_start)`` of every secret, by start and kind.

    Offsets count code points; the value of an assignment starts after its name.
    A literal inside a span found by its shape isn't listed again.  None and
    empty texts have none.
    """
    if not text:
        return []
    found = []
    if ASSIGNED.search(text):
        found += [("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text)
                  if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    shaped = sorted((start, end) for _, start, end, _ in found)
    found += [("literal", a, b, a) for a, b in dict.fromkeys(sensitive_literals(text))
              if a < b and not any(x <= a and b <= y for x, y in shaped)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def digest(spans: list[tuple[str, int, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)


REPORT = T.StructType().add("n_assign", "long").add("n_access", "long").add("n_hex", "long") \
    .add("base_sha256", "string").add("spans", "string")


@F.pandas_udf(REPORT)
def _report(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = secrets_in(text)
        shaped = [s for s in spans if s[0] != "literal"]
        kinds = Counter(s[0] for s in spans)
        rows.append((kinds["assign"], kinds["access"], kinds["hex"],
                     hashlib.sha256(digest(shaped).encode()).hexdigest(), digest(spans)))
    return pd.DataFrame(rows, columns=REPORT.names)


@F.pandas_udf(T.StringType())
def _redact(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: redacted(text) if text else text)


def redacted(text: str, mark: str = "[REDACTED]") -> str:
    """``text`` with the value of every secret replaced by ``mark``."""
    out, at = [], 0
    for start, end in sorted((value, end) for _, _, end, value in secrets_in(text)):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts by kind and the spans of all secrets.

    Adds ``n_assign``, ``n_access``, ``n_hex`` (long), ``base_sha256`` (of the
    spans found by shape) and ``spans``, both written as ``kind:start:end`` joined
    by commas.  Columns with these names are replaced.  Null texts count as empty.
    """
    kept = [c for c in docs.columns if c != text and c.lower() not in REPORT.names]
    return docs.select(F.struct(*kept).alias("_row"), _report(docs[text]).alias("_found")) \
        .select("_row.*", "_found.*")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret value masked; a column ``n_chars`` follows the new length."""
    masked = docs.withColumn(text, _redact(docs[text]))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(),
                                                     F.length(text)).cast(kind))
    return masked


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    return scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
