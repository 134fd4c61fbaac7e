"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass finds the anchors: at-signs, URL schemes, plus signs, digits and
cue words such as "iban" or "token".  From each anchor a small local parser expands to
the borders of the item and validates it, so only the surroundings of anchors are ever
looked at twice.
"""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.tables import add_columns, read_corpus, slices

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
PATTERN_KINDS = KINDS[:4]

SPANS = T.ArrayType(
    T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    )
)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: User name and optional password before the host of a URL.
LOGIN = re.compile(r"[A-Za-z0-9._~%!$&'()*+,;=-]+(?::[^\s/?#@]*)?@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"(?:\s{0,3}(?:no|nr|number)\b\.?)?\s{0,3}[:#=]?\s{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})\b", re.I)
#: The rest of a name after a cue word, as in "SECRET_KEY"; "tokenizer" or "secretary" are other words.
NAME = re.compile(r"(?!i[sz][aei]|less|ar[iy]|ion|ive|ly)[A-Z0-9_.-]*", re.I)
SECRET = re.compile(r"[\"']?\s{0,3}[:=]\s{0,3}(?:\"([^\"\s]{16,})\"|'([^'\s]{16,})'|([A-Za-z0-9_./+=-]{16,}))")

CUES = {
    "account": ("iban", "account", "acct", "konto", "compte", "cuenta"),
    "secret": ("token", "password", "passwd", "secret", "api_key", "apikey"),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check."""
    odd = sum(int(d) for d in digits[::-2])
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def iban(number: str) -> bool:
    """Whether an international account number has the right check digits."""
    number = number.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


@functools.cache
def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; each leads to its kind and length."""
    found = ahocorasick.Automaton()
    for char in "@+0123456789":
        found.add_word(char, ("digit" if char.isdigit() else char, 1))
    found.add_word("://", ("scheme", 3))
    for kind, words in CUES.items():
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[Span]:
    """All spans of ``text`` by start, then kind; positions are code points, the end is exclusive."""
    spans: list[Span] = []
    after = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended
    digits_end = name_end = 0

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        after[kind] = end
        if valid:
            spans.append(Span(kind, start, end))

    for last, (anchor, length) in anchors().iter(text):
        at = last + 1
        if anchor == "digit":
            if last < digits_end:
                continue
            digits_end = DIGITS.match(text, last).end()
            if last >= after["ip"] and (m := IP.match(text, last)):
                take("ip", last, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
            if last >= after["card"] and (m := CARD.match(text, last)):
                number = m[0].replace(" ", "").replace("-", "")
                take("card", last, m.end(), 12 <= len(number) <= 19 and luhn(number))
        elif anchor == "@":
            start = last
            while start > after["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < last and (m := DOMAIN.match(text, at)):
                take("email", start, m.end(), True)
        elif anchor == "+":
            if m := PHONE.match(text, last):
                take("phone", last, m.end(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "scheme":
            if m := LOGIN.match(text, at):
                take("login", at, m.end(), True)
        elif anchor == "account":
            if at >= after["account"] and (m := ACCOUNT.match(text, at)):
                take("account", m.start(1), m.end(1), iban(m[1]))
        elif at >= after["secret"] and at > name_end and (m := NAME.match(text, at)):
            name_end = m.end()  # further cue words in this name lead to the same value
            if m := SECRET.match(text, name_end):
                take("secret", m.start(m.lastindex), m.end(m.lastindex), True)
    spans.sort(key=lambda s: (s.start, KINDS.index(s.kind)))
    return spans


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def add_spans(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add the column ``spans``: (kind, start, end) of all personal data in ``text``.

    Null and empty texts have no spans (an empty list).  An input column called like
    ``spans`` is replaced; all others stay.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [[s._asdict() for s in find_spans(t)] for part in slices(texts) for t in part]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array(found, kind)]

    return add_columns(df, text, compute, [T.StructField(spans, SPANS)])


def redact_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the personal data in ``text`` replaced by its kind; a null text stays null."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        clean = [redact(t, find_spans(t)) for part in slices(texts) for t in part]
        return [pa.array([t if kept else None for t, kept in zip(clean, texts.is_valid().to_pylist())], pa.string())]

    order = df.columns
    return add_columns(df, text, compute, [T.StructField(text, T.StringType())]).select(*(f"`{c}`" for c in order))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and the positions of all spans.

    One row per row of ``documents``: doc_id; n_email, n_ip, n_card, n_phone;
    base_sha256, the digest of these four kinds' positions; spans, all positions,
    which also hold logins in URLs, account numbers and secrets.
    """
    found = add_spans(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select(
        "doc_id",
        *(count(k) for k in PATTERN_KINDS),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
