"""Personal data in texts: fixed rules plus a learned tagger.

Rules find e-mail addresses, IP addresses, card and phone numbers.  A
linear-chain conditional random field over word shapes, trained from a small
labelled table, then tags the tokens of each line and adds numbers written in
ways that the rules don't cover, such as phone numbers without a country code.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import crf
from shoplake.llm.functions import slices_of, text_function, texts_of
from shoplake.llm.sampling import labelled_texts

KINDS = ("email", "ip", "card", "phone")
RULES = {
    # Tried only where a number begins, or else long numbers would be read once for each digit.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
SAMPLE_TEXTS = 400
MAX_LABELLED_LINE = 600
SPANS_TYPE = "array<struct<kind: string, start: bigint, stop: bigint, rule: boolean>>"

Span = tuple[str, int, int]

_MAILBOX = string.ascii_letters + string.digits + "._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Every kind has a digit or an @, and no span crosses a line break.
_HINT = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\S")
_COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}\x20(?=[(0-9])")


def _luhn(digits: str) -> bool:
    doubled = sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plausible(kind: str, value: str) -> bool:
    """Whether a string of a kind's form can be real: checksum, octets, number of digits."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        parts = re.findall("[0-9]+", value)
        return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in parts))
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    return "@" in value


def email_spans(line: str) -> list[Span]:
    """E-mail addresses, found from each @ outwards, so that long words without one cost nothing."""
    spans, end = [], 0
    while (at := line.find("@", end)) >= 0:
        before = line[end:at]
        start = end + len(before.rstrip(_MAILBOX))
        end = at + 1
        if start < at and (host := _HOST.match(line, end)):
            spans.append(("email", start, end := host.end()))
    return spans


def rule_spans(line: str) -> list[Span]:
    """What the rules find in a line: leftmost matches of each kind, without implausible ones."""
    return email_spans(line) + [(kind, m.start(), m.end()) for kind, rule in RULES.items()
                                for m in rule.finditer(line) if plausible(kind, m[0])]


def hinted_lines(text: str) -> Iterable[tuple[int, str]]:
    """Lines that hold a digit or an @, with their place in the text."""
    end = -1
    while hint := _HINT.search(text, end + 1):
        start = text.rfind("\n", 0, hint.start()) + 1
        end = text.find("\n", hint.start())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


# Shapes: a token's class and length; slots: the token and two neighbours on each side.
_RUN = 24
_N_SHAPES = 2 * (2 * _RUN + 130)
_SLOTS = (-2, -1, 0, 1, 2)
N_FEATURES = _N_SHAPES * len(_SLOTS)
LABELS = ["", *(f"{b}{kind}" for kind in KINDS for b in "BI")]


def _shape(token: str, after_space: bool) -> int:
    if token[0].isalpha():
        code = min(len(token), _RUN) - 1
    elif "0" <= token[0] <= "9":
        code = _RUN + min(len(token), _RUN) - 1
    else:
        code = 2 * _RUN + min(ord(token[0]), 128)
    return 2 * code + after_space


def token_features(line: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Feature ids of each token of a line, and where the tokens lie."""
    places, shapes, end = [], [], -1
    for m in _TOKEN.finditer(line):
        shapes.append(_shape(m[0], m.start() != end))
        places.append((m.start(), end := m.end()))
    outside = _N_SHAPES - 1
    padded = np.array([outside] * 2 + shapes + [outside] * 2)
    n = len(shapes)
    return np.stack([padded[2 + s:2 + s + n] + _N_SHAPES * k for k, s in enumerate(_SLOTS)], axis=1), places


def train_tagger(rows: Iterable[tuple[str, list[Span]]]) -> crf.LinearChainCrf:
    """Fit the tagger on labelled lines: each a text and its spans."""
    features, labels, lengths = [], [], []
    for line, spans in rows:
        ids, places = token_features(line)
        tags = np.zeros(len(places), np.int64)
        for kind, start, stop in spans:
            inside = [k for k, (a, b) in enumerate(places) if a < stop and b > start]
            tags[inside] = LABELS.index(f"I{kind}")
            tags[inside[:1]] = LABELS.index(f"B{kind}")
        features.append(ids)
        labels.append(tags)
        lengths.append(len(places))
    if not features:
        return crf.LinearChainCrf(np.zeros((N_FEATURES, len(LABELS))), np.zeros((len(LABELS),) * 2),
                                  np.zeros(len(LABELS)))
    return crf.fit(np.concatenate(features), np.concatenate(labels), np.array(lengths), N_FEATURES, len(LABELS))


def labelled_lines(rows: DataFrame, text: str = "text", sample_texts: int = SAMPLE_TEXTS) -> list[tuple[str, list[Span]]]:
    """A small labelled table from texts: lines with the spans that the rules find.

    Taken from at most ``sample_texts`` texts that hold digits or an @, chosen
    by hash; lines over ``MAX_LABELLED_LINE`` characters are left out.  Phone numbers come a second time without their country code,
    so that the tagger learns a form that no rule has.
    """
    hinted = rows.where(F.col(text).rlike("[0-9@]")).select(F.lit(1).alias("one"), F.col(text).alias("text"))
    labelled = []
    for sample in labelled_texts(hinted, "one", "text", sample_texts).values():
        for line in (line for t in sample for _, line in hinted_lines(t) if len(line) <= MAX_LABELLED_LINE):
            labelled.append((line, spans := rule_spans(line)))
            for kind, start, stop in spans:
                if kind == "phone" and (code := _COUNTRY_CODE.match(line, start)):
                    cut = code.end() - start
                    labelled.append((line[:start] + line[code.end():], [
                        (k, a - cut * (a > start), b - cut * (b > start)) for k, a, b in spans]))
    return labelled


def find_spans(texts: Iterable[str | None], tagger: crf.LinearChainCrf) -> list[list[tuple[str, int, int, bool]]]:
    """Spans of personal data in each text, in code points, by start and kind.

    The last field tells rule spans from those that the tagger adds.  The
    tagger adds a span only where it overlaps none of the rules' and is plausible.
    """
    return [spans for part in slices_of([t or "" for t in texts]) for spans in _spans_of_slice(part, tagger)]


def _spans_of_slice(texts: list[str], tagger: crf.LinearChainCrf) -> list[list[tuple[str, int, int, bool]]]:
    found: list[list[tuple[str, int, int, bool]]] = [[] for _ in texts]
    lines, features, places = [], [], []
    for k, text in enumerate(texts):
        for offset, line in hinted_lines(text):
            ids, at = token_features(line)
            lines.append((k, offset, line))
            features.append(ids)
            places.append(at)
    if not lines:
        return found
    lengths = np.array([len(p) for p in places])
    tags = tagger.decode(np.concatenate(features), lengths)
    first = 0
    for (k, offset, line), at in zip(lines, places, strict=True):
        spans = rule_spans(line)
        own = tags[first:(first := first + len(at))]
        added: list[list] = []
        for token in np.flatnonzero(own):
            kind, begins = LABELS[own[token]][1:], LABELS[own[token]][0] == "B"
            if not begins and added and added[-1][0] == kind and added[-1][3] == token - 1:
                added[-1][2:] = [at[token][1], token]
            else:
                added.append([kind, *at[token], token])
        extra = [(kind, a, b) for kind, a, b, _ in added if plausible(kind, line[a:b])
                 and not any(a < stop and b > start for _, start, stop in spans)]
        found[k] += [(kind, offset + a, offset + b, rule) for group, rule in ((spans, True), (extra, False))
                     for kind, a, b in group]
    return [sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]))) for spans in found]


def personal_spans(text: Column | str, tagger: crf.LinearChainCrf) -> Column:
    """An array column of the spans of personal data in a text; NULL and empty texts have none."""
    kind_of = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("rule", pa.bool_())])

    def tag(texts: pa.Array) -> pa.Array:
        found = find_spans(texts_of(texts), tagger)
        return pa.array([[dict(zip(kind_of.names, s, strict=True)) for s in spans] for spans in found],
                        pa.list_(kind_of))

    return text_function(tag, SPANS_TYPE)(text)


def redacted(text: Column | str, tagger: crf.LinearChainCrf) -> Column:
    """The text with each span of personal data replaced by its kind in brackets.

    Of spans that overlap, the first decides; NULL stays NULL.
    """
    def redact(texts: pa.Array) -> pa.Array:
        rows = texts_of(texts)
        clean = []
        for text, spans in zip(rows, find_spans(rows, tagger), strict=True):
            parts, end = [], 0
            for kind, start, stop, _ in spans:
                if start >= end:
                    parts += [text[end:start], f"[{kind.upper()}]"]
                end = max(end, stop)
            clean.append(text if not spans else "".join([*parts, text[end:]]))
        return pa.array(clean, pa.string())

    return text_function(redact, "string")(text)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and the places of all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    tagger = train_tagger(labelled_lines(docs))
    rows = docs.select("doc_id", personal_spans("text", tagger).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    by_rule = F.filter("found", lambda s: s.rule)
    count = lambda kind: F.size(F.filter("found", lambda s: s.rule & (s.kind == kind))).cast("bigint")
    return rows.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                       F.sha2(joined(by_rule), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
