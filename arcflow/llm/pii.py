"""Personal data by weak supervision, with DataFrame functions only.

Patterns propose spans.  E-mail addresses, IP addresses, payment cards and international phone
numbers that pass their checks are always personal data.  For the other proposals (local phone
numbers, identity numbers, unchecked card numbers, secrets) labelers vote: the span's shape, a
gazetteer of known prefixes and endings, words that introduce personal data and words that
introduce other numbers.  Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is, and a naive Bayes classifier trained on the estimated truth decides.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcflow.session import durable_root

BASE_KINDS = ("email", "ip", "card", "phone")

#: Patterns by kind.  Possessive repeats and look-behinds match the same text in linear time.
#: The second item is a quick test that a text must pass to hold a match.
PATTERNS = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains({text}, '@')",
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "{digits}"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", "{digits}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "contains({text}, '+')"),
    "local_phone": (r"(?<![0-9+(] ?)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])", "{digits}"),
    "identity": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "{digits}"),
    "secret": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+", "{digits}"),
}

#: What the labelers know, as patterns over a span or the text before it.
KNOWN = {
    "email": r"(?i)\.(com|org|net|edu|gov|info|io|de|fr|es|uk)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "local_phone": r"^\(?[2-9]",
    "identity": r"^(?!000|666|9)",
    "secret": r"^(AKIA|ghp_|gho_|sk-|xox|eyJ)|^[0-9a-f]{32,}$",
}
INTRODUCES = (
    r"(?i)(mail|phone|call|tel|mobile|fax|contact|card|visa|account|ssn|passport|login|token"
    r"|secret|password|passwd|key|telefon|konto|carte|tarjeta|correo)\W{0,6}\w{0,4}\W{0,3}$"
)
EXCLUDES = r"(?i)(isbn|order|invoice|version|page|article|part|commit|sha|checksum|doi|figure)\W{0,6}$"
CONTEXT = 40
VOTES = ("shape", "known", "introduced", "excluded")
ROUNDS = 25


def _hits(text: str, kind: str) -> Column:
    pattern, test = PATTERNS[kind]
    quick = test.format(text=text, digits="has_digits")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.expr(quick), found).otherwise(F.array().cast("array<string>"))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)
    return total % 10 == 0


def _shape(kind: Column, match: Column) -> Column:
    """Whether a proposed span passes the check of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.length(digits)
    small = F.forall(F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.when(count.between(16, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", count.between(8, 15))
        .when(kind == "secret", count.between(4, F.length(match) - 4) | match.rlike("^[0-9a-f]{32,}$"))
        .otherwise(True)
    )


def proposals(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per proposed span: id, text_hash, kind, start, end, match, before.

    Offsets count code points.  They are running sums over the matches of a text and the gaps
    between them, so only matches and lengths are shuffled, never texts.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).alias("body"),
        F.col(text_col).rlike("[0-9]").alias("has_digits"),
    )
    found = texts.select("*", *[_hits("body", kind).alias(f"{kind}_hits") for kind in PATTERNS])

    def spans(kind: str) -> Column:
        hits, gaps = F.col(f"{kind}_hits"), F.split("body", F.lit(PATTERNS[kind][0]), -1)
        paired = F.zip_with(
            hits,
            gaps,
            lambda match, gap: F.struct(
                match.alias("match"),
                F.length(gap).alias("gap"),
                F.right(gap, F.lit(CONTEXT)).alias("before"),
            ),
        )
        placed = F.transform(
            paired, lambda s, i: F.struct(F.lit(kind).alias("kind"), i.alias("place"), s.alias("span"))
        )
        return F.when(F.size(hits) > 0, placed)

    order = Window.partitionBy("id", "text_hash", "kind").orderBy("place")
    return (
        found.select(
            "id",
            "text_hash",
            F.inline(F.flatten(F.array_compact(F.array(*map(spans, PATTERNS))))),
        )
        .select("id", "text_hash", "kind", "place", "span.*")
        .where("match IS NOT NULL")
        .dropDuplicates(["id", "text_hash", "kind", "place"])
        .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(order))
        .withColumn("start", F.col("end") - F.length("match"))
        .drop("place", "gap")
    )


def _judged(found: DataFrame) -> DataFrame:
    """Add ``base``, the labelers' votes and the classifier's features; drop hopeless spans.

    A labeler that has nothing to say votes -1.
    """
    digits = F.length(F.regexp_replace("match", "[^0-9]", ""))
    known = F.lit(False)
    for kind, pattern in KNOWN.items():
        known = F.when(F.col("kind") == kind, F.col("match").rlike(pattern)).otherwise(known)
    return (
        found.withColumn("shape", _shape(F.col("kind"), F.col("match")).cast("int"))
        .withColumn("base", F.col("kind").isin(*BASE_KINDS) & (F.col("shape") == 1))
        .where(F.col("base") | ~F.col("kind").isin(*BASE_KINDS) | ((F.col("kind") == "card") & digits.between(16, 19)))
        .withColumn("known", known.cast("int"))
        .withColumn("introduced", F.when(F.col("before").rlike(INTRODUCES), 1).otherwise(-1))
        .withColumn("excluded", F.when(F.col("before").rlike(EXCLUDES), 0).otherwise(-1))
        .withColumn("kind", F.when((F.col("kind") == "card") & ~F.col("base"), "card_number").otherwise(F.col("kind")))
        .withColumn("size", F.least(F.floor(F.length("match") / 8), F.lit(7)))
        .withColumn("digits", F.round(digits * 4 / F.length("match")))
        .drop("match", "before")
    )


FEATURES = ("kind", "size", "digits", "introduced", "excluded")


def estimate_truth(patterns: list[dict]) -> list[float]:
    """Probability that the spans of each vote pattern are personal data, by expectation-maximisation.

    ``patterns`` are bounded: one entry for each combination of votes and features, with its
    ``count``.  Base spans are known to be true.
    """
    truth = [1.0 if p["base"] else sum(p[v] for v in VOTES if p[v] >= 0) / max(1, sum(p[v] >= 0 for v in VOTES)) for p in patterns]
    for _ in range(ROUNDS):
        said = defaultdict(lambda: [1.0, 1.0])  # by labeler, vote and truth, after one of each
        prior = defaultdict(lambda: [1.0, 1.0])
        for p, t in zip(patterns, truth):
            for real, weight in ((1, t), (0, 1 - t)):
                prior[p["kind"]][real] += weight * p["count"]
                for v in VOTES:
                    if p[v] >= 0:
                        said[v, real][p[v]] += weight * p["count"]
        for i, p in enumerate(patterns):
            if p["base"]:
                continue
            odds = math.log(prior[p["kind"]][1] / prior[p["kind"]][0])
            for v in VOTES:
                if p[v] >= 0:
                    yes, no = said[v, 1], said[v, 0]
                    odds += math.log(yes[p[v]] / sum(yes)) - math.log(no[p[v]] / sum(no))
            truth[i] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def train_classifier(patterns: list[dict], truth: list[float]) -> tuple[float, dict[tuple[str, str], float]]:
    """Naive Bayes over ``FEATURES``: the prior log-odds, and what each feature value adds."""
    total, seen = [1.0, 1.0], defaultdict(lambda: [1.0, 1.0])
    for p, t in zip(patterns, truth):
        if not p["base"]:
            for real, weight in ((1, t), (0, 1 - t)):
                total[real] += weight * p["count"]
                for name in FEATURES:
                    seen[name, str(p[name])][real] += weight * p["count"]
    gain = {k: math.log(yes / total[1]) - math.log(no / total[0]) for k, (no, yes) in seen.items()}
    return math.log(total[1] / total[0]), gain


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, kind, start, end, base, probability) of each span of personal data.

    Whole texts are searched; null counts as empty.  Rows that repeat id and text give their
    spans once.  Spans that overlap a base span are left out, unless they are base themselves.
    ``text_hash`` is ``xxhash64`` of the text and tells apart texts that share an id.
    """
    durable_root(docs.sparkSession)
    judged = _judged(proposals(docs, id_col, text_col)).checkpoint()
    votes = judged.groupBy("base", *dict.fromkeys((*VOTES, *FEATURES))).count()
    patterns = [row.asDict() for row in votes.collect()]
    prior, gain = train_classifier(patterns, estimate_truth(patterns))
    odds = F.lit(prior)
    for name in FEATURES:
        for (feature, value), weight in sorted(gain.items()):
            if feature == name:
                odds = odds + F.when(F.col(name).cast("string") == value, weight).otherwise(0.0)
    inside = Window.partitionBy("id", "text_hash").orderBy("start", "end")
    base_end = F.max(F.when(F.col("base"), F.col("end"))).over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    base_start = F.min(F.when(F.col("base"), F.col("start"))).over(
        inside.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        judged.withColumn("probability", F.when(F.col("base"), 1.0).otherwise(1 / (1 + F.exp(-odds))))
        .where("probability >= 0.5")
        .withColumn("base_end", F.coalesce(base_end, F.lit(0)))
        .withColumn("base_start", F.coalesce(base_start, F.col("end")))
        .where("base OR (base_end <= start AND base_start >= end)")
        .select(F.col("id").alias(id_col), "text_hash", "kind", "start", "end", "base", "probability")
    )


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans are replaced together, under the kind of the first.  All other columns stay as
    they are, whatever their names.
    """
    order = Window.partitionBy(id_col, "text_hash").orderBy("start", F.desc("end"), "kind")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    cuts = (
        find(docs, id_col, text_col)
        .withColumn("from", F.coalesce(before, F.lit(0)))
        .where("end > from")
        .groupBy(F.col(id_col).alias("cut_id"), F.col("text_hash").alias("cut_hash"))
        .agg(F.array_sort(F.collect_list(F.struct("from", "start", "end", "kind"))).alias("cuts"))
    )
    text = docs[text_col]
    piece = lambda c: F.concat(
        F.substring(text, c["from"].cast("int") + 1, F.greatest(F.lit(0), c["start"] - c["from"]).cast("int")),
        F.when(c["start"] >= c["from"], F.concat(F.lit("<"), F.upper(c["kind"]), F.lit(">"))).otherwise(""),
    )
    found = cuts["cuts"]
    rest = F.substring(text, F.element_at(found, -1)["end"].cast("int") + 1, F.length(text))
    redacted = F.concat(F.array_join(F.transform(found, piece), ""), rest)
    return docs.join(
        cuts, docs[id_col].eqNullSafe(cuts["cut_id"]) & (F.xxhash64(text) == cuts["cut_hash"]), "left"
    ).select(
        *[
            F.when(found.isNull(), text).otherwise(redacted).alias(name) if name == text_col else docs[name]
            for name in docs.columns
        ]
    )
