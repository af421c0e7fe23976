"""Secrets in texts: known formats, and strings that look random to character Markov models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed: the pattern,
# the group whose length counts, and the least length that makes a secret.
KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
MIN_LENGTH = 20  # of a string that the Markov models judge
_TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}"
_ALPHABET = 66  # characters a judged string can have
_FIRST, _RANGE = 33, 94  # printable ASCII, by which the weights are indexed

SAMPLE_DOCUMENTS = 20_000  # bound of the training sample
EVEN_RANDOM, EVEN_PLAIN = 1000.0, 0.5  # times that every character counts as seen in each kind of string
BACK_OFF = 20.0  # pairs from which a character's own followers outweigh the general ones
MIN_RATIO = 20.0  # log-likelihood ratio from which a string counts as random

_SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _matches(text: Column, pattern: str, kind: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Spans of all matches, in code points: lengths of the parts between and of the matches, summed up."""
    parts = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length) if group else hits
    steps = F.arrays_zip(parts.alias("part"), hits.alias("hit"), sizes.alias("size"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(seen: Column, step: Column) -> Column:
        begin = seen["at"] + step["part"]
        end = begin + F.coalesce(step["hit"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(
            end.alias("at"),
            F.when(step["size"] >= least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"),
        )

    found = F.aggregate(steps, start, add, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def _pairs(strings: DataFrame) -> DataFrame:
    """How often each character follows another in the strings (column ``string``)."""
    at = F.explode(F.sequence(F.lit(1), F.length("string") - 1))
    pairs = strings.where(F.length("string") > 1).select("string", at.alias("at"))
    return pairs.groupBy(F.substring("string", F.col("at"), F.lit(2)).alias("pair")).agg(F.count("*").alias("n"))


def markov_weights(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> dict[str, float]:
    """For every character pair, the log ratio of its probability in random strings to that in ordinary identifiers.

    Both models learn from about ``sample`` documents chosen by a hash of their
    id: random strings are the values that the known formats match, ordinary
    identifiers the longer words of the rest of the text. Random strings lean
    towards even characters, so a few samples, or none, are enough. The result
    has at most one entry per pair of printable characters.
    """
    share = min(1.0, sample / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < int(share * 2**31)).select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    values = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in KINDS.values()])
    secret = chosen.select(F.explode(values).alias("string")).where(F.length("string") >= 8)
    rest = F.col("text")
    for pattern, _, _ in KINDS.values():
        rest = F.regexp_replace(rest, pattern, " ")
    # Strings long enough to be judged do not teach what is ordinary.
    word = "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{8,%d}(?![A-Za-z0-9_-])" % (MIN_LENGTH - 1)
    plain = chosen.select(F.explode(F.regexp_extract_all(rest, F.lit(word), F.lit(0))).alias("string"))
    both = _pairs(secret).withColumn("random", F.lit(True)).union(_pairs(plain).withColumn("random", F.lit(False)))
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for pair, n, random in both.collect():
        counts[random][pair] = n
    letters = [chr(c) for c in range(_FIRST, _FIRST + _RANGE)]
    logs: dict[bool, dict[str, float]] = {True: {}, False: {}}
    for random, seen in counts.items():
        before, after = dict.fromkeys(letters, 0), dict.fromkeys(letters, 0)
        for pair, n in seen.items():
            before[pair[0]] = before.get(pair[0], 0) + n
            after[pair[1]] = after.get(pair[1], 0) + n
        # A pair is as likely as its second character where the first was hardly seen.
        even = EVEN_RANDOM if random else EVEN_PLAIN
        total = sum(after.values()) + even * _ALPHABET
        for a in letters:
            for b in letters:
                likely = BACK_OFF * (after[b] + even) / total
                logs[random][a + b] = math.log((seen.get(a + b, 0) + likely) / (before[a] + BACK_OFF))
    return {pair: logs[True][pair] - logs[False][pair] for pair in logs[True]}


def _random_strings(text: Column, weights: dict[str, float], known: Column, min_ratio: float) -> Column:
    """Spans of strings outside ``known`` spans whose log-likelihood ratio reaches ``min_ratio``."""
    table = F.split(F.lit(",".join(f"{w:.4f}" for _, w in sorted(weights.items()))), ",").cast("array<double>")
    token = _TOKEN % MIN_LENGTH
    spans = _matches(text, token, RANDOM, len(KINDS), 0, MIN_LENGTH)

    def ratio(span: Column) -> Column:
        codes = F.transform(
            F.split(F.substring(text, span["start"] + 1, span["end"] - span["start"]), ""), lambda c: F.ascii(c) - _FIRST
        )
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
        return F.aggregate(
            codes, start,
            lambda s, c: F.struct(
                c.alias("last"),
                F.when(s["last"] < 0, s["sum"]).otherwise(s["sum"] + F.get(table, s["last"] * _RANGE + c)).alias("sum"),
            ),
            lambda s: s["sum"],
        )

    def new(span: Column) -> Column:
        overlaps = F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return ~overlaps & (ratio(span) >= min_ratio)

    return F.when(text.rlike(token), F.filter(spans, new)).otherwise(F.array().cast(_SPAN))


def _listed(spans: Column) -> Column:
    parts = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(parts, ",")


def find_secrets(docs: DataFrame, weights: dict[str, float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """Spans of secrets in every text: (``doc_id``, ``known``, ``random``), arrays of start, rank, end and kind.

    ``known`` has the matches of the known formats, leftmost and not overlapping
    within a kind; ``random`` the strings that the Markov models find random and
    that no known span touches. Positions count code points, ends are exclusive.
    A null text has no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", text.alias("text"))
    kinds = [_matches(F.col("text"), p, kind, rank, g, least) for rank, (kind, (p, g, least)) in enumerate(KINDS.items())]
    found = found.withColumn("known", F.concat(*kinds))
    return found.select(
        "doc_id", "known", _random_strings(F.col("text"), weights, F.col("known"), min_ratio).alias("random")
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """A row per document: counts per known kind, a digest of the known spans, and all spans as text.

    Spans read ``kind:start:end``, joined by commas in order of their start. The
    Markov models are trained on a sample of the same documents.
    """
    found = find_secrets(docs, markov_weights(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in KINDS], F.sha2(_listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("known", "random")).alias("spans"),
    )
