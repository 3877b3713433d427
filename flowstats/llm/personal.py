"""Personal data and credentials in text.

Mail addresses, IP addresses, card and phone numbers follow fixed patterns. For
credentials, which have none, several weak labelers vote on every candidate: known key
shapes, a list of telling words before it, its context, and its mix of characters.
Expectation-maximisation over all votes of the corpus estimates how reliable each
labeler is, and the resulting probabilities train the classifier that decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.llm.blocks import blocks
from flowstats.session import cut_lineage, ship_package

KINDS = ("email", "ip", "card", "phone", "secret")
# The classifier is fitted on at most about this many candidates; votes are counted over all.
SAMPLED_CANDIDATES = 20_000
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{8,}+")
_KEY_SHAPES = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9-]{20,}|[0-9a-f]{16,}")
_TELLING = frozenset(("password", "passwd", "pwd", "pass", "secret", "token", "key", "apikey", "api_key",
                      "access_key", "auth", "credential", "credentials", "bearer"))
_WORD_BEFORE = re.compile(r"([A-Za-z_]+)[\s:=\"']*$")
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
YES, NO, SILENT = 1, 0, 2
LABELERS = 4


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of the kinds with a pattern, leftmost first within each kind.

    Matches of one kind never overlap; one that fails its check is dropped for good.
    """
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        before = text[last:at]
        start = last + len(before.rstrip(_LOCAL))
        last = at + 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            last = domain.end()
        at = text.find("@", last)
    for m in _ADDRESS.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
            found.append(("ip", *m.span()))
    for kind, pattern, low, high in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in map(text.count, set(text)))


def vote(value: str, before: str) -> tuple[int, ...]:
    """The labelers' votes on a candidate, given the text just before it."""
    letters, digits = any(map(str.isalpha, value)), any(map(str.isdigit, value))
    shape = YES if _KEY_SHAPES.fullmatch(value) and letters else NO if not letters or not digits else SILENT
    word = _WORD_BEFORE.search(before)
    telling = YES if word and word[1].lower() in _TELLING else NO if word else SILENT
    assigned = YES if _ASSIGNED.search(before) else NO
    mixed = YES if letters and digits and _entropy(value) >= 2.8 else NO
    return shape, telling, assigned, mixed


def features(value: str, before: str) -> list[float]:
    """What the span classifier sees of a candidate."""
    n = len(value)
    return [1.0, math.log(n), sum(map(str.isdigit, value)) / n, sum(map(str.isupper, value)) / n,
            sum(c in "aeiouAEIOU" for c in value) / n, _entropy(value) / 4,
            float(before[-1:] in ("=", '"', "'", ":")), float(all(c in "0123456789abcdef" for c in value))]


def candidates(text: str, fixed: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int, list[float]]]:
    """(start, end, votes as a number, features) of every token with a digit outside the fixed spans."""
    taken = sorted((s, e) for _, s, e in fixed)
    starts = [s for s, _ in taken]
    reach = np.maximum.accumulate([e for _, e in taken]) if taken else ()
    for m in _CANDIDATE.finditer(text):
        if not re.search("[0-9]", m[0]):
            continue
        i = int(np.searchsorted(starts, m.end())) - 1
        if i >= 0 and reach[i] > m.start():
            continue
        before = text[max(0, m.start() - 24):m.start()]
        votes = 0
        for v in vote(m[0], before):
            votes = votes * 3 + v
        yield m.start(), m.end(), votes, features(m[0], before)


_FOUND = "array<struct<kind:int,start:long,end:long>>"
_CANDIDATES = "array<struct<start:long,end:long,votes:int,features:array<double>>>"


def _find_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found_type = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
    candidate_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("votes", pa.int32()),
                                         ("features", pa.list_(pa.float64()))]))
    telling = np.zeros(256, bool)
    telling[[*range(0x30, 0x3A), ord("@")]] = True
    for batch in batches:
        texts = batch.column("text")
        found: list[list] = [[] for _ in range(batch.num_rows)]
        maybe: list[list] = [[] for _ in range(batch.num_rows)]
        for block in blocks(texts):
            # Every kind needs a digit or an @.
            for i in np.unique(block.documents_of(np.flatnonzero(telling[block.data]))).tolist():
                text = texts[block.first + i].as_py()
                fixed = fixed_spans(text)
                found[block.first + i] = [{"kind": KINDS.index(k), "start": s, "end": e} for k, s, e in fixed]
                maybe[block.first + i] = [dict(zip(("start", "end", "votes", "features"), c, strict=True))
                                          for c in candidates(text, fixed)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, found_type), pa.array(maybe, candidate_type)],
                                         ["id", "fixed", "candidates"])


def reliabilities(counts: dict[int, int], rounds: int = 200) -> dict[int, float]:
    """Probability that a candidate with these votes is a secret, by expectation-maximisation.

    ``counts`` holds the number of candidates for each combination of votes. Labelers
    are taken as independent given the truth, each with its own rates of every vote.
    """
    keys = np.array(sorted(counts))
    votes = np.stack([keys // 3 ** (LABELERS - 1 - k) % 3 for k in range(LABELERS)], axis=1)
    weight = np.array([counts[k] for k in keys.tolist()], float)
    says = (votes[:, :, None] == np.arange(3)).astype(float)              # (combination, labeler, vote)
    truth = (1 + (votes == YES).sum(axis=1)) / (2 + (votes != SILENT).sum(axis=1))
    for _ in range(rounds):
        held = np.stack([1 - truth, truth]) * weight
        prior = (held.sum(axis=1) + 1) / (weight.sum() + 2)
        rates = (np.einsum("cn,nlv->clv", held, says) + 0.5) / (held.sum(axis=1)[:, None, None] + 1.5)
        chance = np.log(prior)[:, None] + np.einsum("nlv,clv->cn", says, np.log(rates))
        truth = 1 / (1 + np.exp(np.clip(chance[0] - chance[1], -50, 50)))
    return dict(zip(keys.tolist(), truth.tolist(), strict=True))


def fit_classifier(rows: np.ndarray, truth: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on uncertain labels, by Newton's method; row i stands for ``counts[i]`` equal ones."""
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (counts * (truth - guess)) - 0.1 * weights
        curve = (rows * (counts * guess * (1 - guess))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fixed, spans)``: the spans of each text by fixed patterns, and all spans.

    Spans are (kind, start, end) with the kind's place in ``KINDS``, ordered by kind and
    start, in characters with the end exclusive. A null text has none; repeated rows are
    searched each. Without any candidate in the corpus there are no secrets.
    """
    spark = docs.sparkSession
    ship_package(spark)
    plain = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    found = cut_lineage(spark, plain.mapInArrow(
        _find_batches, f"id {kind}, fixed {_FOUND}, candidates {_CANDIDATES}"), "personal")
    every = found.select("id", F.explode("candidates").alias("c")).select("id", "c.start", "c.end", "c.votes", "c.features")
    counts = {r["votes"]: r["count"] for r in every.groupBy("votes").count().collect()}      # at most 3^4 rows
    secrets: Column = F.array().cast(_FOUND)
    if counts:
        share = min(1.0, SAMPLED_CANDIDATES / sum(counts.values()))
        # Drawn by place, so that common features keep their part; equal ones come as one row with their number.
        chosen = every.where(F.pmod(F.xxhash64("id", "start", "end"), F.lit(1 << 30)) < share * (1 << 30)).groupBy(
            "votes", "features").count().toArrow()
        if chosen.num_rows:
            truth = reliabilities(counts)
            rows = np.array(chosen["features"].to_pylist())
            votes = chosen["votes"].to_numpy()
            order = np.lexsort([votes, *rows.T])
            weights = fit_classifier(rows[order], np.array([truth[v] for v in votes.tolist()])[order],
                                     chosen["count"].to_numpy()[order])
            known = F.array(*[F.lit(float(w)) for w in weights])

            def score(c: Column) -> Column:
                return F.aggregate(F.zip_with(c["features"], known, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)

            secrets = F.transform(F.filter("candidates", lambda c: score(c) > 0), lambda c: F.struct(
                F.lit(KINDS.index("secret")).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.select("id", F.sort_array("fixed").alias("fixed"),
                        F.sort_array(F.concat("fixed", secrets)).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
