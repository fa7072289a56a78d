"""Personal data in text, found by weak supervision.

Patterns propose spans. Three labelers vote on each: its exact form, a
gazetteer of what such values start or end with, and the words around it.
Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is, and the resulting soft labels train a classifier of
span features, which decides on the spans that no exact format vouches for.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sediment.llm.common import documents, stored

# The exact formats, in reporting order. Possessive quantifiers match the same
# text as plain ones here but need neither backtracking nor recursion, and a
# match can only start where a run of its characters does, so that long runs
# take linear time.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser forms, as (kind, pattern); the classifier decides on these.
LOOSE = [
    ("email", r"[A-Za-z0-9._%+-]{1,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,63}\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z]{2,24}"),
    ("phone", r"(?<![0-9+.(])(?<!\+[0-9]{1,3}[\x20-])\(?[0-9]{3}\)?[\x20.-]\x20?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
    ("secret", r"(?i)\b(?:token|secret|password|passwd|api[_-]?key)\b\x20?[=:]\x20?[\"']?[A-Za-z0-9_+/-]{12,}+"),
]
KINDS = [*EXACT, "secret"]
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Words around a span that speak for or against personal data.
SPEAKS_FOR = r"(?i)\b(?:e-?mail|mail|contact|call|phone|tel|mobile|fax|card|visa|mastercard|ip|address|host|login|key|user)\b"
SPEAKS_AGAINST = r"(?i)\b(?:version|release|isbn|issn|invoice|order|figure|section|chapter|example|sample|part)\b"
# What values of each kind commonly hold: top-level domains, country codes, card issuers.
GAZETTEER = {
    "email": r"(?i)(?:\.|dot[\])]\x20?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|us|ca|au|ch|at|it|nl|be|mx|ar)\z",
    "ip": r"^0*(?:[1-9]|[1-9][0-9]|1(?:[013-9][0-9]|2[0-689])|2(?:[01][0-9]|2[0-3]))\.",
    "card": r"^(?:3[0-9]|4|5[1-5]|2[2-7]|6)",
    "phone": r"^(?:\+(?:1|3[0-9]|4[0-9]|5[0-9]|6[0-6]|7|8[1246]|9[0-58])|\(?[2-9])",
    "secret": r"^(?=.*[0-9])(?=.*[A-Za-z]).{16}",
}
LABELERS = ("form", "gazetteer", "context")
AROUND = 32
ROUNDS = 50


def is_exact(kind: Column, value: Column) -> Column:
    """Whether a match of an exact format is valid: octets, digit counts, checksum."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    count = F.length(digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}\z"))
        .when(kind == "card", count.between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", count.between(10, 15))
        .otherwise(kind == "email")
    )


def numbered(constants: tuple[Column, ...]) -> Callable[[Column, Column], Column]:
    """Turns the nth pair of a match and the text before it into a row of ``candidates``."""
    return lambda pair, nth: F.struct(
        *constants,
        nth.alias("nth"),
        pair["value"].alias("value"),
        F.length(pair["gap"]).alias("gap"),
        F.right(pair["gap"], F.lit(AROUND)).alias("around"),
    )


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, kind, exact, value, start, end, around): every match of every
    pattern, positions in code points; a row without valid matches comes with a NULL kind."""
    text = F.coalesce(docs[text_col], F.lit(""))
    patterns = [(k, p, True) for k, p in EXACT.items()] + [(k, p, False) for k, p in LOOSE]
    # The text between matches and the matches themselves add up to the positions.
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        docs[id_col].alias("id"),
        text.alias("text"),
        *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"m{i}") for i, (_, p, _) in enumerate(patterns)],
    )
    found = []
    for i, (kind, pattern, exact) in enumerate(patterns):
        pairs = F.arrays_zip(F.col(f"m{i}").alias("value"), F.split("text", pattern).alias("gap"))
        constants = F.lit(i).alias("pattern"), F.lit(kind).alias("kind"), F.lit(exact).alias("exact")
        found.append(F.when(F.size(f"m{i}") > 0, F.transform(pairs, numbered(constants))))
    rows = rows.select("row", "id", F.explode_outer(F.flatten(F.array_compact(F.array(*found)))).alias("x")).select("row", "id", "x.*")
    so_far = Window.partitionBy("row", "pattern").orderBy("nth")
    end = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(so_far)
    valid = F.col("value").isNotNull() & (~F.col("exact") | is_exact(F.col("kind"), F.col("value")))
    rows = rows.withColumn("end", end).withColumn("valid", F.coalesce(valid, F.lit(False)))
    # Each text keeps its first match, as a row without a kind if it is not valid.
    return rows.where("valid OR nth = 0 OR nth IS NULL").select(
        "row", "id", F.when(F.col("valid"), F.col("kind")).alias("kind"), "exact", "value",
        (F.col("end") - F.length("value")).alias("start"), "end", "around",
    )


def votes(spans: DataFrame) -> DataFrame:
    """``spans`` with a vote of each labeler: 1 for, -1 against, 0 for none."""
    listed = F.lit(False)
    for kind, pattern in GAZETTEER.items():
        listed = F.when(F.col("kind") == kind, F.col("value").rlike(pattern)).otherwise(listed)
    return spans.select(
        "*",
        F.when(F.col("exact"), 1).otherwise(0).alias("form"),
        F.when(listed, 1).otherwise(-1).alias("gazetteer"),
        F.when(F.col("around").rlike(SPEAKS_AGAINST), -1).when(F.col("around").rlike(SPEAKS_FOR), 1).otherwise(0).alias("context"),
    )


def reliabilities(counts: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[float]]:
    """Share of true spans and each labeler's accuracy, by expectation-maximisation
    over (votes, number of spans); both start from a belief that labelers are mostly right."""
    share, right = 0.7, [0.8] * len(LABELERS)
    for _ in range(ROUNDS):
        true, agree, voted = 1.0, [8.0] * len(right), [10.0] * len(right)
        total = 2.0
        for pattern, n in counts:
            p = posterior(pattern, share, right)
            true, total = true + n * p, total + n
            for j, vote in enumerate(pattern):
                if vote:
                    voted[j] += n
                    agree[j] += n * (p if vote > 0 else 1 - p)
        share, right = true / total, [min(0.99, max(0.5, a / v)) for a, v in zip(agree, voted)]
    return share, right


def posterior(pattern: tuple[int, ...], share: float, right: list[float]) -> float:
    odds = math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(pattern, right))
    return 1 / (1 + math.exp(-odds))


def lookup(values: dict[str, float], key: Column) -> Column:
    """The value listed for ``key`` in a small driver-side table, else 0."""
    table = F.from_json(F.lit(json.dumps(values)), "map<string, double>")
    return F.coalesce(F.try_element_at(table, key), F.lit(0.0))


def span_features() -> list[Column]:
    """What the classifier knows of a span: a bounded number of values per kind."""
    shape = F.regexp_replace(F.regexp_replace(F.substring("value", 1, 6), "[A-Za-z]", "a"), "[0-9]", "0")
    features = {
        "length": F.least(F.length("value"), F.lit(64)).cast("string"),
        "shape": F.regexp_replace(shape, "[^a0]", "-"),
        "before": F.regexp_replace(F.regexp_replace(F.right("around", F.lit(1)), r"\p{L}", "a"), r"[^a\x20]", "-"),
        "votes": F.concat_ws(",", *LABELERS),
    }
    return [F.concat_ws("|", F.lit(name), "kind", value) for name, value in features.items()]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) per row of ``docs``; ``spans`` lists (start, kind, end, exact)
    in order of start, then of kind as in KINDS.

    Valid matches of exact formats always count; others do where the classifier
    finds them more likely than not. NULL and empty texts have no spans, and
    repeated rows give repeated results.
    """
    spans = stored(votes(candidates(docs, id_col, text_col)), "spans")
    found = spans.where("kind IS NOT NULL")
    # At most 27 vote patterns per kind.
    counted = found.groupBy("kind", *LABELERS).agg(F.count(F.lit(1)).alias("n")).collect()
    beliefs = {}
    for kind in KINDS:
        counts = [((r.form, r.gazetteer, r.context), r.n) for r in counted if r.kind == kind]
        share, right = reliabilities(counts)
        beliefs |= {"|".join(map(str, (kind, *pattern))): posterior(pattern, share, right) for pattern, _ in counts}
    belief = lookup(beliefs, F.concat_ws("|", "kind", *LABELERS))
    # Naive Bayes over the soft labels; features take a bounded number of values.
    sums = (
        found.select("kind", belief.alias("p"), F.explode(F.array(*span_features())).alias("feature"))
        .groupBy("kind", "feature")
        .agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
        .collect()
    )
    totals = {k: [sum(r[x] for r in sums if r.kind == k) / 4 + 1 for x in ("yes", "no")] for k in KINDS}
    weights = {r.feature: math.log((r.yes + 0.5) / totals[r.kind][0]) - math.log((r.no + 0.5) / totals[r.kind][1]) for r in sums}
    odds = lookup({k: math.log(yes / no) for k, (yes, no) in totals.items()}, F.col("kind"))
    for feature in span_features():
        odds = odds + lookup(weights, feature)
    kept = F.when(F.col("kind").isNotNull() & (F.col("exact") | (odds > 0)), F.struct(
        "start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("nth"), "end", "kind", "exact"))
    grouped = spans.groupBy("row", "id").agg(F.sort_array(F.collect_set(kept)).alias("spans"))
    return grouped.select("id", F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"], s["exact"])).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of e-mail addresses, IP addresses, card and phone
    numbers in exact formats, a digest of their places, and the places of all spans found."""
    found = personal_data(documents(spark, folder))
    exact = F.filter("spans", lambda s: s["exact"])
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.expr(f"bigint(size(filter(spans, s -> s.exact AND s.kind = '{kind}')))").alias(f"n_{kind}") for kind in EXACT],
        F.sha2(listed(exact), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
