"""Secrets in texts: known forms, and random strings told from ordinary identifiers.

Assignments to secret-like names, access keys and long hexadecimal strings are found by
pattern.  Other long strings are judged by two character models: one of random strings, one
of ordinary identifiers.  Each gives the probability of a character after the one before it,
in lower case;
a string whose log-likelihood ratio is high enough is reported as ``random``.

Both models are trained on labelled samples: (value, is_random).  Without any, ``scan_secrets`` takes
them from the texts themselves: values in known forms are random, unless they are words, and long strings of letters
alone are ordinary.  A fifth of the samples is held out, and the ratio that a string must reach is set
so that at most one in a thousand ordinary ones among these does.  All work is done by SQL functions, and every text is
read once.

Spans count code points from 0, end exclusive.  A null text counts as empty.
"""

from __future__ import annotations

import string
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
FORMS = {  # kind: (pattern, least length, group that the length is of)
    "assign": (ASSIGNMENT, 6, 2),
    "access": ("AKIA[A-Z0-9]{16,}", 20, 0),
    "hex": ("[0-9a-f]{24,}", 24, 0),
}
LONG_STRING = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
ORDINARY = "^[A-Za-z_-]+$"
ALPHABET = string.ascii_lowercase + string.digits + "+/_=-"
LEAST_LENGTH, LEAST_RATIO = 20, 7.0  # a ratio of about a thousand to one


def spans_of(found: Column, between: Column) -> Column:
    """(start, end, value) of all matches of a pattern, from the matches and the text between them."""
    def add(done: Column, place: Column) -> Column:
        value = F.element_at(found, place)
        start = done["at"] + F.length(F.element_at(between, place))
        end = start + F.length(value)
        span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast("array<struct<start: int, end: int, value: string>>")
    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) == 0, none).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1))), begin, add, lambda done: done["spans"]))


def find_spans(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, known, values, strings): spans of the known forms, by start and then by kind as listed, the values
    in them, and spans of all long strings."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    patterns = {kind: pattern for kind, (pattern, _, _) in FORMS.items()} | {"strings": LONG_STRING}
    # In steps of their own: an expression inside a lambda function would scan the text again for every match.
    matched = docs.select(F.col(id_column).alias("id"), text.alias("text"), *[
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"found_{kind}") for kind, pattern in patterns.items()])
    scanned = matched.select("*", *[
        F.when(F.size(f"found_{kind}") > 0, F.split("text", pattern, -1)).alias(f"between_{kind}")
        for kind, pattern in patterns.items()])
    parts = []
    for rank, (kind, (pattern, least, group)) in enumerate(FORMS.items()):
        long_enough = F.filter(spans_of(F.col(f"found_{kind}"), F.col(f"between_{kind}")),
                               lambda s: F.length(F.regexp_extract(s["value"], pattern, group)) >= least)
        parts.append(F.transform(long_enough, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))))
    values = F.concat(*[F.transform(f"found_{kind}", lambda s: F.regexp_extract(s, pattern, group))
                        for kind, (pattern, _, group) in FORMS.items()])
    return scanned.select("id", F.array_sort(F.concat(*parts)).alias("known"), values.alias("values"),
                          spans_of(F.col("found_strings"), F.col("between_strings")).alias("strings"))


def _pairs(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: F.substring(F.lower(value), i, F.lit(2)))


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of ``ALPHABET`` characters, how much likelier (log) the second follows the first in random strings.

    ``samples`` holds (value, is_random).  Unseen pairs count as half a pair.
    """
    pairs = samples.where("length(value) > 1").select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
    size = len(ALPHABET)
    counts = {label: [[0.5] * size for _ in ALPHABET] for label in (True, False)}
    for row in pairs.groupBy("is_random", "pair").count().collect():  # at most two rows for each pair of characters
        counts[row.is_random][ALPHABET.index(row.pair[0])][ALPHABET.index(row.pair[1])] += row["count"]
    return [log(counts[True][a][b] / sum(counts[True][a])) - log(counts[False][a][b] / sum(counts[False][a]))
            for a in range(size) for b in range(size)]


def log_likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the pairs' log ratios over a string of ``ALPHABET`` characters, in either case."""
    table = F.split(F.lit(",".join(f"{ratio:.6f}" for ratio in ratios)), ",").cast("array<double>")
    return F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(
        table, (F.instr(F.lit(ALPHABET), F.substring(pair, 1, 1)) - 1) * len(ALPHABET)
        + F.instr(F.lit(ALPHABET), F.substring(pair, 2, 1)) - 1))


def least_ratio(samples: DataFrame, ratios: list[float]) -> float:
    """The log-likelihood ratio that only one in a thousand ordinary samples reaches, and ``LEAST_RATIO`` at least."""
    scores = samples.where(~F.col("is_random") & (F.length("value") >= LEAST_LENGTH)).select(
        log_likelihood_ratio(F.col("value"), ratios).alias("score"))
    return max(LEAST_RATIO, scores.agg(F.percentile_approx("score", 0.999, 10_000)).first()[0] or 0.0)


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 samples: DataFrame | None = None) -> DataFrame:
    """One row per document: id, ``known`` spans and ``random`` spans, both as (start, rank, end, kind)."""
    found = stored(find_spans(docs, id_column, text_column), "secret-forms")
    inside = lambda s: F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    found = found.select("id", "known", "values", F.transform("strings", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), inside(s).alias("is_known"))).alias("strings"))
    if samples is None:
        secrets = found.select(F.explode("values").alias("value")).where(~F.col("value").rlike(ORDINARY))
        others = found.select(F.explode("strings").alias("s")).where("not s.is_known").select("s.value")
        samples = secrets.withColumn("is_random", F.lit(True)).unionByName(
            others.where(F.col("value").rlike(ORDINARY)).withColumn("is_random", F.lit(False)))
    # Characters that long strings cannot hold are left out.
    samples = samples.select(F.regexp_replace("value", "[^A-Za-z0-9+/_=-]", "").alias("value"), "is_random")
    held_out = F.pmod(F.xxhash64("value"), F.lit(5)) == 0
    ratios = log_ratios(samples.where(~held_out))
    least = least_ratio(samples.where(held_out), ratios)
    is_random = lambda s: (~s["is_known"] & (s["end"] - s["start"] >= LEAST_LENGTH)
                           & (log_likelihood_ratio(s["value"], ratios) >= least))
    return found.select(F.col("id").alias(id_column), "known", F.transform(
        F.filter("strings", is_random), lambda s: F.struct(
            s["start"].alias("start"), F.lit(len(FORMS)).alias("rank"), s["end"].alias("end"),
            F.lit("random").alias("kind"))).alias("random"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
