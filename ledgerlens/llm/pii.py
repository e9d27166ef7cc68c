"""Personal data in training texts, by weak supervision.

Strict patterns find e-mail addresses, IP addresses, card and phone numbers; these
spans always count. Looser patterns propose further spans: long numbers, key-like
strings and names of people. For each proposal several labelers (patterns, gazetteers of
given names and of places, and the words around it) vote yes, no or nothing. Expectation maximisation over the
vote counts of the whole corpus estimates how reliable each labeler is and how
likely each proposal is personal; a classifier of the span's own features, trained
on these probabilities, decides which proposals become spans. Names have labelers and
weights of their own.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import text_blocks
from ledgerlens.session import work_path

KINDS = ["email", "ip", "card", "phone", "number", "secret", "name"]

# The part of an address from the @ on; what stands before it is found backwards.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![A-Za-z0-9])[0-9](?:[\x20-]?[0-9]){8,18}(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+")

# Words before a span that speak for or against personal data.
SENSITIVE = ["account", "api", "card", "iban", "key", "member", "passport", "password", "phone",
             "pin", "secret", "ssn", "tel", "token"]
HARMLESS = ["article", "chapter", "edition", "figure", "isbn", "issn", "order", "page", "part",
            "release", "section", "table", "version", "vol"]
_BEFORE = re.compile(r"[a-z]+")

# Common given names.
GIVEN_NAMES = """
Aisha Alexander Alice Amanda Amy Andrea Andrew Angela Anna Anthony Antonio Barbara Benjamin Brian Carlos
Carol Carolyn Catherine Charles Christine Christopher Claire Daniel David Deborah Dennis Diana Donald Dorothy
Edward Elena Elizabeth Emily Emma Eric Fatima Francisco Frank Gary George Hannah Heather Helen Henry Ingrid
Jacob James Janet Jason Jeffrey Jennifer Jessica John Jonathan Jose Joseph Joshua Juan Julia Julie Justin
Karen Katherine Kenneth Kevin Kimberly Larry Laura Linda Lisa Luis Margaret Maria Marie Martha Martin Mary
Matthew Melissa Michael Michelle Mohammed Nancy Nicholas Nicole Olivia Pamela Patricia Patrick Paul Peter
Priya Rachel Raymond Rebecca Richard Robert Ronald Ryan Samantha Samuel Sandra Sarah Scott Sharon Sofia
Stephanie Stephen Steven Susan Thomas Timothy Victoria William Yuki
""".split()
TITLES = ["dr", "miss", "mr", "mrs", "ms", "prof"]
# Words that end the name of a place, an institution or an honour called after somebody.
NAMED_AFTER = ["airport", "avenue", "award", "bridge", "building", "church", "college", "foundation", "hall",
               "hospital", "hotel", "institute", "library", "museum", "park", "prize", "road", "school", "square",
               "stadium", "station", "street", "university"]
ADDRESSING = ["author", "by", "contact", "customer", "dear", "employee", "from", "name", "patient", "sincerely",
              "tenant"]
PERSONAL_ACTS = ["born", "called", "lives", "said", "says", "signed", "told", "works", "wrote"]
_NAME = re.compile(r"(?<![A-Za-z])(?:(?:" + "|".join(GIVEN_NAMES) + r")|(?:" + "|".join(t.title() for t in TITLES)
                   + r")\.?\x20[A-Z][a-z]+)(?:\x20[A-Z]\.)?(?:\x20[A-Z][a-z]+){0,2}(?![A-Za-z])")


def luhn(digits: str) -> bool:
    """Check digit rule of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * d, 10)) for d in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all spans that count by their form alone, in code points."""
    found, free = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            free = match.end()
    for match in _IP.finditer(text):
        # Leading zeros do not matter; longer parts are never an address.
        parts = [part.lstrip("0") or "0" for part in match.group().split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() <= 37:
            digits = _digits(match.group())
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in match.group()) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


class Proposal(NamedTuple):
    kind: str
    start: int
    end: int
    votes: list[int]
    features: list[int]


def _vote(yes: bool, no: bool = False) -> int:
    return 1 if yes else 2 if no else 0


def proposals(text: str, taken: list[tuple[str, int, int]]) -> list[Proposal]:
    """Spans that may be personal, outside the ``taken`` ones, with votes and features."""
    found = []
    covered = sorted((start, end) for _, start, end in taken)
    for kind, pattern in (("number", _NUMBER), ("secret", _SECRET)):
        at = 0
        for match in pattern.finditer(text):
            start, end = match.span()
            while at < len(covered) and covered[at][1] <= start:
                at += 1
            if at < len(covered) and covered[at][0] < end:
                continue
            span = match.group()
            digits = _digits(span)
            if kind == "secret" and (not digits or len(digits) == len(span)):
                continue
            before = text[max(0, start - 30):start].lower()
            words = _BEFORE.findall(before)[-3:]
            after = text[end:end + 1]
            share = len(digits) / len(span)
            hexadecimal = all(c in "0123456789abcdefABCDEF" for c in span)
            votes = [
                _vote(hexadecimal and len(span) in (32, 40, 64) if kind == "secret" else luhn(digits),
                      share < 0.1),
                _vote(any(w in SENSITIVE for w in words), any(w in HARMLESS for w in words)),
                _vote(before.rstrip(" \"'").endswith(("=", ":")), before.endswith((", ", "("))),
                _vote(share > 0.2, any(len(w) > 11 for w in re.findall("[A-Za-z]+", span))),
                _vote(len(set(span)) >= 8, len(set(digits)) <= 3),
            ]
            features = [1, kind == "secret", len(span) >= 16, len(span) >= 32, share > 0.3,
                        after in ('"', "'"), len(set(span)) >= 8, before[-1:] in ('"', "'", "=", ":")]
            found.append(Proposal(kind, start, end, votes, [int(f) for f in features]))
    return found


def name_proposals(text: str, taken: list[tuple[str, int, int]]) -> list[Proposal]:
    """Names that may be those of people, outside the ``taken`` spans.

    A name is a given name with at least one more name, or any name after a title.
    """
    found, covered, at = [], sorted((start, end) for _, start, end in taken), 0
    for match in _NAME.finditer(text):
        start, end = match.span()
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        words = match.group().replace(".", "").split(" ")
        titled = words[0].lower() in TITLES
        if len(words) == 1 or at < len(covered) and covered[at][0] < end:
            continue
        before = _BEFORE.findall(text[max(0, start - 30):start].lower())[-2:]
        after = _BEFORE.findall(text[end:end + 30].lower())[:1]
        place = words[-1].lower() in NAMED_AFTER or after[:1] != [] and after[0] in NAMED_AFTER
        given = any(w in GIVEN_NAMES for w in words[:2])
        addressed = any(w in ADDRESSING for w in before)
        article = before[-1:] in (["the"], ["at"])
        acts = any(w in PERSONAL_ACTS for w in after)
        initial = any(len(w) == 1 for w in words)
        votes = [_vote(given), _vote(False, place), _vote(titled or addressed, article), _vote(acts or initial, place)]
        features = [1, given, titled, place, addressed, article, acts, initial]
        found.append(Proposal("name", start, end, votes, [int(f) for f in features]))
    return found


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that each vote pattern marks personal data.

    Expectation maximisation of a model in which labelers err independently, each
    with its own rate of every answer (0 nothing, 1 yes, 2 no) for personal and
    for other spans. It starts from the majority of the answers given.
    """
    answers = np.eye(3)[votes]
    yes, no = answers[:, :, 1].sum(1), answers[:, :, 2].sum(1)
    personal = (yes + 0.5) / (yes + no + 1)
    for _ in range(rounds):
        scores = []
        for weight in (personal * counts, (1 - personal) * counts):
            rates = np.einsum("p,pla->la", weight, answers) + 1.0
            rates /= rates.sum(1, keepdims=True)
            scores.append(np.einsum("pla,la->p", answers, np.log(rates)) + np.log(weight.sum() + 1))
        updated = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -50, 50)))
        if np.abs(updated - personal).max() < 1e-9:
            break
        personal = updated
    return personal


def fit(features: np.ndarray, personal: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of a logistic classifier trained on probabilities, by Newton steps."""
    weights = np.zeros(features.shape[1])
    share = counts / counts.sum()
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (guess - personal)) + 1e-3 * weights
        curve = (features * (share * guess * (1 - guess))[:, None]).T @ features
        weights -= np.linalg.solve(curve + 1e-3 * np.eye(len(weights)), slope)
    return weights


def find_personal_data(documents: DataFrame, *, text: str = "text") -> DataFrame:
    """``documents`` without ``text``, with ``strict_spans`` and ``spans``.

    Both list (start, rank, kind, end) in code points by start, then kind as in
    :data:`KINDS`; ``spans`` holds the strict ones and those that the classifier
    accepts. NULL and empty texts have none. Every row is judged on its own,
    repeated rows alike. Columns with the names of the results are replaced.

    Only the counts of vote and feature patterns reach the driver: a few
    thousand at most, whatever the size of the corpus.
    """
    others = [c for c in documents.columns if c not in (text, "strict_spans", "spans", "proposals")]
    rows = documents.select(*others, F.col(text).alias("_text"))
    span = "array<struct<start:long,rank:int,kind:string,end:long>>"
    proposal = "array<struct<start:long,rank:int,kind:string,end:long,votes:array<int>,features:array<int>>>"
    types = [("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]
    more = [("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))]

    def search(batches):
        for batch in batches:
            for block in text_blocks(batch, "_text"):
                strict, loose = [], []
                for content in block.column("_text").to_pylist():
                    spans = strict_spans(content or "")
                    strict.append([{"kind": k, "rank": KINDS.index(k), "start": a, "end": b} for k, a, b in spans])
                    loose.append([{**p._asdict(), "rank": KINDS.index(p.kind)}
                                  for find in (proposals, name_proposals) for p in find(content or "", spans)])
                yield pa.RecordBatch.from_pydict({
                    **{c: block.column(c) for c in others},
                    "strict_spans": pa.array(strict, pa.list_(pa.struct(types))),
                    "proposals": pa.array(loose, pa.list_(pa.struct(types + more)))})

    schema = rows.select(*others, F.lit(None).cast(span).alias("strict_spans"),
                         F.lit(None).cast(proposal).alias("proposals")).schema
    folder = work_path(documents.sparkSession, "personal-data")
    rows.mapInArrow(search, schema).write.parquet(folder)
    found = documents.sparkSession.read.parquet(folder)

    patterns = (found.select(F.explode("proposals").alias("p"))
                .groupBy((F.col("p.kind") == "name").alias("name"), "p.votes", "p.features").count().collect())
    weights = {}
    for name in (False, True):
        own = [p for p in patterns if p["name"] == name]
        if own:
            counts = np.array([p["count"] for p in own], float)
            features = np.array([p["features"] for p in own], float)
            weights[name] = fit(features, estimate(np.array([p["votes"] for p in own]), counts), counts)

    def score(p: Column, name: bool) -> Column:
        return sum((p["features"][k] * float(w) for k, w in enumerate(weights.get(name, []))), F.lit(0.0))

    chosen = F.filter("proposals", lambda p: F.when(p["kind"] == "name", score(p, True)).otherwise(score(p, False)) > 0)
    plain = F.transform(chosen, lambda p: F.struct(*[p[c].alias(c) for c in ("start", "rank", "kind", "end")]))
    return found.select(*others, "strict_spans", F.array_sort(F.concat("strict_spans", plain)).alias("spans"))


def span_list(spans: str) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
