"""Personal data in texts: strict patterns, and a classifier for looser spans.

E-mail addresses, IP addresses, card numbers and phone numbers in their strict
forms are always found.  Looser spans, such as ``name [at] host [dot] org`` or a
phone number without its country code, are candidates: labelers that look at the
form, at lists of known values and at the words before vote on each, and
expectation-maximisation estimates from all votes how reliable every labeler is.
The resulting probabilities train the classifier that decides on the spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import stored

KINDS = ["email", "ip", "card", "phone"]

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# It can only begin where a run of digits does; trying nowhere else keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser forms, one for each kind.
_LOOSE = {
    "email": re.compile(
        r"[\[({]\x20?at\x20?[\])}]\x20?[a-z0-9-]+(?:(?:\.|\x20?[\[({]\x20?dot\x20?[\])}]\x20?)[a-z0-9-]+)+", re.I
    ),
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "card": re.compile(r"(?<![\w.+-])[0-9]{4}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![\w-])"),
    "phone": re.compile(r"(?<![\w.+-])(?:\([0-9]{3}\)\x20?|00[1-9][0-9]{0,2}[\x20-]|[0-9]{3}-)[0-9]{3}[\x20-][0-9]{4}(?![\w-])"),
}
# Words that announce each kind, in the languages of the corpus.
_CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write|mail|correo|courriel|kontakt)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|client|adresse|servidor|serveur)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|amex|credit|karte|tarjeta|carte)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|fax|mobile|telefon|llamar|appeler)\b", re.I),
}
# Values known to be used: top-level domains, card issuers, dialling prefixes.
_KNOWN = {
    "email": re.compile(r"(?:com|org|net|edu|gov|info|de|fr|es|uk|eu)$", re.I),
    "ip": re.compile(r"^(?:2[0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80)", re.I),
    "card": re.compile(r"^3[47]"),
    "phone": re.compile(r"^(?:\(?[2-9][0-9]{2}|00[1-9])"),
}
LABELERS = ["form", "known", "context"]
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """All strict matches as ``(kind, start, end)``, by kind and start."""
    spans = []
    if "@" in text:
        over = 0
        for match in _HOST.finditer(text):
            start = match.start()
            while start > over and text[start - 1] in _LOCAL:
                start -= 1
            if start < match.start():
                over = match.end()
                spans.append(("email", start, over))
    for match in _IP.finditer(text):
        if all(len(part) < 4 and int(part) < 256 for part in (p.lstrip("0") or "0" for p in match[0].split("."))):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if 16 <= match.end() - match.start() and 16 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 8 <= len(_digits(match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def loose_spans(text: str, strict: list[tuple[str, int, int]]) -> list[tuple]:
    """Candidates apart from the strict spans, each with its labelers' votes."""
    found = []
    for kind, pattern in _LOOSE.items():
        for match in pattern.finditer(text):
            start, end = match.span()
            if kind == "email":
                start -= text[start - 1 : start] == " "
                while start and text[start - 1] in _LOCAL:
                    start -= 1
                if text[start : match.start()].strip() == "":
                    continue
            if any(start < there and begin < end for _, begin, there in strict):
                continue
            own, before = text[start:end], text[max(0, start - CONTEXT_CHARS) : start]
            form = {
                "email": "dot" in own.lower(),
                "ip": len(set(own.split(":"))) > 3,
                "card": luhn(_digits(own)),
                "phone": len(set(_digits(own))) > 3,
            }
            votes = (form[kind], bool(_KNOWN[kind].search(own)), bool(_CONTEXT[kind].search(before)))
            found.append((kind, start, end, sum(vote << i for i, vote in enumerate(votes))))
    return found


SPANS = "id long, spans array<struct<kind: int, start: int, end: int, votes: int>>"


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, its spans; strict ones have no votes, as -1."""
    kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("kind", "start", "end", "votes")]))
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text = text.as_py() or ""
            strict = strict_spans(text)
            spans = [(*span, -1) for span in strict] + loose_spans(text, strict)
            spans = sorted((KINDS.index(name), *rest) for name, *rest in spans)
            rows.append([dict(zip(("kind", "start", "end", "votes"), span, strict=True)) for span in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["id", "spans"])


def labeler_reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that a span with each row of ``votes`` is personal data.

    Expectation-maximisation with independent labelers: from the current
    probabilities, how often each votes for true and for false spans; from that,
    the probabilities anew.  It starts from the share of votes, and one true and
    one false vote each keep rare labelers from being taken as certain.
    """
    belief = (votes.mean(axis=1) + 0.1) / 1.2
    for _ in range(rounds):
        weights = np.stack([belief, 1 - belief]) * counts
        rates = (weights @ votes + [[2], [1]]) / (weights.sum(axis=1, keepdims=True) + 3)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        logs = np.log(rates) @ votes.T + np.log(1 - rates) @ (1 - votes.T) + np.log(prior)[:, None]
        belief = 1 / (1 + np.exp(logs[1] - logs[0]))
    return belief


def _features(kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return np.hstack([np.eye(len(KINDS))[kinds], votes])


def fit_span_classifier(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier for kind and votes, trained on the
    probabilities that the labelers' votes give for each kind of span."""
    wanted = np.zeros(len(counts))
    for kind in np.unique(kinds):
        own = kinds == kind
        wanted[own] = labeler_reliabilities(votes[own], counts[own])
    x = _features(kinds, votes)
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's steps
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (counts * (p - wanted)) + 0.1 * weights
        bend = (x.T * (counts * p * (1 - p))) @ x + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def _accepted(found: DataFrame, threshold: float) -> set[tuple[int, int]]:
    """The kinds and votes of loose spans that the classifier takes for personal
    data.  The votes are counted over all rows of ``found``; there are at most 32
    different ones, which is all that the driver sees."""
    loose = found.select(F.explode(F.filter("spans", lambda s: s["votes"] >= 0)).alias("span"))
    counted = loose.groupBy("span.kind", "span.votes").count().collect()
    if not counted:
        return set()
    kinds, codes, counts = (np.array(column) for column in zip(*sorted(counted), strict=True))
    votes = codes[:, None] >> np.arange(len(LABELERS)) & 1
    weights = fit_span_classifier(kinds, votes, counts)
    sure = 1 / (1 + np.exp(-_features(kinds, votes) @ weights)) >= threshold
    return set(zip(kinds[sure].tolist(), codes[sure].tolist(), strict=True))


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """``(id_col, spans)``: the personal data of every text.

    ``spans`` is an array of ``(kind, start, end, strict)`` in the order of
    ``KINDS``, then start; positions are code points, the end exclusive.  All
    strict matches are in it, and the looser candidates that the classifier gives
    at least ``threshold``.  Null or empty texts have no spans.  Repeated rows
    are searched each.
    """
    rows = docs.select(docs[id_col].cast("long"), docs[text_col])
    found = stored(rows.mapInArrow(_scanned, SPANS), "personal_data")
    accepted = _accepted(found, threshold)

    def stays(span):
        chosen = span["votes"] < 0
        for kind, votes in accepted:
            chosen = chosen | ((span["kind"] == kind) & (span["votes"] == votes))
        return chosen

    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(
        F.filter("spans", stays),
        lambda s: F.struct(
            F.get(names, s["kind"]).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            (s["votes"] < 0).alias("strict"),
        ),
    )
    return found.select(F.col("id").alias(id_col), spans.alias("spans"))


def masked(text: str, accepted: set[tuple[int, int]]) -> str:
    """``text`` with all strict spans and the accepted loose ones replaced by
    their kind in angle brackets.  Of overlapping spans the first names the kind."""
    strict = strict_spans(text)
    loose = [span[:3] for span in loose_spans(text, strict) if (KINDS.index(span[0]), span[3]) in accepted]
    out, over = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in strict + loose):
        if start >= over:
            out += text[over:start], f"<{kind}>"
        over = max(over, end)
    return "".join(out) + text[over:]


def without_personal_data(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with the personal data in its texts masked, as ``<email>``,
    ``<ip>``, ``<card>`` or ``<phone>``.  All other columns and rows stay; a null
    text stays null.  The table is read twice and isn't shuffled."""
    found = docs.select(F.lit(0).cast("long"), docs[text_col]).mapInArrow(_scanned, SPANS)
    accepted = _accepted(found, threshold)

    def mask(texts):
        return pa.array((masked(text.as_py(), accepted) if text.is_valid else None for text in texts), pa.string())

    return docs.withColumn(text_col, F.arrow_udf(mask, "string")(docs[text_col]))
