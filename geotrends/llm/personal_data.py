"""Finding personal data by weak supervision.

Strict patterns find mail addresses, network addresses, card numbers and phone numbers; what
they find always counts. Looser patterns propose further spans. Several labelers, none of
them reliable, vote on every span: the strict rule, a gazetteer of codes, the words before the
span, the marks around it, and the check digit of cards. Expectation-maximisation over all votes
estimates how reliable each labeler is, and so how likely each span is personal data. A
classifier of the span's shape, its check digit and the words before it learns from these
estimates and decides on the proposals.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrends.llm import tables

KINDS = ("email", "ip", "card", "phone", "secret")
LABELERS = 5
TRAITS = 9
ACCEPTED = 0.95

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![\w+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[-.\x20])[0-9]{3}[-.\x20][0-9]{4}(?!\w)")
SECRET = re.compile(r"(?<=[\"'])[A-Za-z0-9_-]{24,128}(?=[\"'])")

# Words that announce personal data, by kind.
CUES = {
    "email": ("mail", "contact", "write", "from"),
    "ip": ("ip", "address", "host", "server", "client"),
    "card": ("card", "visa", "mastercard", "amex", "payment", "credit"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon"),
    "secret": ("token", "key", "password", "secret", "passwd"),
}
# Words that announce numbers of other kinds.
OTHER_NUMBERS = ("order", "invoice", "item", "part", "serial", "tracking", "ticket", "version", "isbn", "id")
# First digits of card networks, common top-level domains and other telling beginnings or ends.
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
DOMAIN_ENDS = (".com", ".org", ".net", ".edu", ".gov", ".io", ".de", ".fr", ".es", ".uk")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(int(digit) for digit in digits[-1::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each at-sign takes the longest name before it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", at + 1)


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the matches that pass their kind's test."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m.group())
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m.group())) <= 15]
    return found


def proposed_spans(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Looser matches that touch no strict one."""
    found = [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(digits_of(m.group())) <= 19]
    found += [(3, *m.span()) for m in LOCAL_PHONE.finditer(text)]
    found += [(4, *m.span()) for m in SECRET.finditer(text) if re.search("[0-9]", m.group())]
    taken = sorted((start, end) for _, start, end in strict)
    starts = np.array([start for start, _ in taken])
    free = []
    for kind, start, end in found:
        before = int(np.searchsorted(starts, end)) - 1 if taken else -1
        if before < 0 or taken[before][1] <= start:
            free.append((kind, start, end))
    return free


def context(text: str, kind: int, start: int) -> tuple[bool, bool]:
    """Whether the words before a span announce its kind, and whether they announce another number."""
    before = re.findall("[a-z]+", text[max(0, start - 24):start].lower())
    other = any(word in before for word in OTHER_NUMBERS)
    return not other and any(cue in before for cue in CUES[KINDS[kind]]), other


def votes(text: str, kind: int, start: int, end: int, strict: bool) -> int:
    """One bit for each labeler that takes the span for personal data."""
    span = text[start:end]
    gazetteer = {"email": span.lower().endswith(DOMAIN_ENDS), "card": digits_of(span).startswith(CARD_STARTS),
                 "phone": span.startswith(("+1", "+3", "+4", "(")), "ip": not span.startswith(("0", "127")),
                 "secret": len(set(span)) >= 10}[KINDS[kind]]
    apart = not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum())
    checked = KINDS[kind] == "card" and passes_luhn(digits_of(span))
    return strict | gazetteer << 1 | context(text, kind, start)[0] << 2 | apart << 3 | checked << 4


def traits(text: str, kind: int, start: int, end: int) -> int:
    """One bit for each trait of the span itself and of what stands beside it."""
    span = text[start:end]
    announced, other = context(text, kind, start)
    wrong = KINDS[kind] == "card" and not passes_luhn(digits_of(span))
    digits = sum(c.isdigit() for c in span)
    return ((2 * digits > len(span)) | (digits == len(span)) << 1 | (len(span) >= 16) << 2
            | bool(re.search("[ .()-]", span)) << 3 | (text[start - 1:start] in ("\"", "'")) << 4
            | any(c.isalpha() for c in span) << 5 | announced << 6 | other << 7 | wrong << 8)


def candidate_spans(docs: DataFrame) -> DataFrame:
    """All strict and proposed spans of each document, by kind and start, with votes and traits."""
    fields = ("kind", "start", "end", "votes", "traits")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                strict = strict_spans(text) if text else []
                both = [(*s, True) for s in strict] + [(*s, False) for s in (proposed_spans(text, strict) if text else [])]
                rows.append([dict(zip(fields, (*s[:3], votes(text, *s), traits(text, *s[:3])))) for s in sorted(both)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.list_(pa.struct([(f, pa.int32()) for f in fields])))],
                ["doc_id", "spans"])

    # Every pattern needs a digit or an at-sign; other texts stay where they are.
    text = F.when(F.col("text").rlike("[0-9@]"), F.col("text"))
    struct = ", ".join(f"{f}: int" for f in fields)
    return docs.select("doc_id", text.alias("text")).mapInArrow(
        find, f"doc_id {dict(docs.dtypes)['doc_id']}, spans array<struct<{struct}>>")


def labeler_estimates(votes: np.ndarray, asked: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that spans with each vote pattern are personal data.

    ``votes`` and ``asked`` have a row of zeros and ones for each pattern; a labeler that was
    not asked says nothing. Labelers err independently, at rates that are estimated together
    with the probabilities.
    """
    against = asked - votes
    truth = 0.1 + 0.8 * votes.sum(axis=1) / asked.sum(axis=1)
    for _ in range(50):
        real, other = truth * counts, (1 - truth) * counts
        share = np.clip(real.sum() / counts.sum(), 0.01, 0.99)
        hit, miss = (real @ votes + 1) / (real @ asked + 2), (other @ votes + 1) / (other @ asked + 2)
        score = np.log(share / (1 - share)) + votes @ np.log(hit / miss) + against @ np.log((1 - hit) / (1 - miss))
        truth = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return truth


def bits(values: np.ndarray, width: int) -> np.ndarray:
    return (values[:, None] >> np.arange(width) & 1).astype(float)


def train_span_classifier(kinds: np.ndarray, vote: np.ndarray, marks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of each span group from its kind and traits, by logistic regression on the estimates."""
    asked = np.ones((len(vote), LABELERS))
    asked[kinds == KINDS.index("secret"), 0] = 0  # has no strict rule
    asked[kinds != KINDS.index("card"), 4] = 0  # only cards have a check digit
    truth = labeler_estimates(bits(vote, LABELERS), asked, counts)
    inputs = np.concatenate([np.eye(len(KINDS))[kinds], bits(marks, TRAITS)], axis=1)
    weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 2.0 * (inputs.T @ (share * (guess - truth)) + 1e-4 * weights)
    return 1 / (1 + np.exp(-inputs @ weights))


def accepted_groups(spans: DataFrame) -> list[int]:
    """Keys (kind and traits) of the proposals to accept, learnt from the votes on all spans."""
    groups = (spans.select(F.explode("spans").alias("s"))
              .groupBy("s.kind", "s.votes", "s.traits").count().orderBy("kind", "votes", "traits").collect())
    if not groups:
        return []
    kinds, vote, marks, counts = np.array([tuple(row) for row in groups]).T
    likely = train_span_classifier(kinds, vote, marks, counts.astype(float))
    return sorted({int(k << TRAITS | m) for k, m, p in zip(kinds, marks, likely) if p >= ACCEPTED})


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every document.

    The counts and the digest cover the strict spans; ``spans`` also holds accepted
    proposals. Positions are code points, the end exclusive. Null texts count as empty and
    repeated rows are searched each; further columns are ignored.
    """
    found = tables.stored(candidate_spans(docs), "personal-data")
    accepted = accepted_groups(found)
    strict = F.filter("spans", lambda s: s["votes"].bitwiseAND(F.lit(1)) == 1)
    kept = F.filter("spans", lambda s: (s["votes"].bitwiseAND(F.lit(1)) == 1)
                    | (s["kind"] * (1 << TRAITS) + s["traits"]).isin(accepted))
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{name}")
              for i, name in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(joined(strict).cast("binary"), 256).alias("base_sha256"),
                        joined(kept).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(tables.read(spark, folder, "documents"))
