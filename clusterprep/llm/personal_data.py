"""Personal data in documents, by weak supervision.

Regular expressions propose spans. Three labelers vote on each: its form, a
gazetteer (known domains, country codes, card issuers, key prefixes) and cue
words before it. Expectation maximisation estimates from the votes alone how
reliable each labeler is and how likely each span is personal data. A linear
classifier trained on those likelihoods makes the final decision. Spans that
meet a strict rule (``base``) are always kept.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clusterprep.llm.stored import stored

KINDS = ("email", "ip", "card", "phone", "secret")

# One search per entry: kind, pattern, what a text must contain to be searched.
# Repetitions never give back what they matched, and matches start where a run
# starts, so that very long runs take linear time.
LOCAL = "A-Za-z0-9._%+-"
SEARCHES = (
    ("email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]"),
    ("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+", "[0-9]"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+"),
    # Proposals that only the votes can confirm: numbers without a country code, long keys.
    ("phone", r"(?<![0-9A-Za-z+(])(?<!\+[0-9]{1,3}[\x20.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![\x20-]?[0-9])",
     "[0-9]"),
    ("secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+", "[0-9]"),
)
STRICT = 4  # the first searches, whose valid matches are the base spans

# The gazetteer: what a known value of each kind looks like.
KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])",
    "secret": r"^(?:sk|pk|ghp|gho|xox[abp]|AKIA|AIza|eyJ)|^[0-9a-f]{32,}$",
}
# Words that announce a value of each kind.
CUES = {
    "email": r"(?i)\b(?:e-?mail|contact|write|address)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|contact)\b",
    "secret": r"(?i)\b(?:token|key|secret|password|bearer|api)\b",
}
BEFORE = 40  # characters before a span that are searched for cues
VOTERS = ("form", "gazetteer", "cue")


def _matches(text: Column, search: int) -> Column:
    """Matches of one search, each with the number of characters since the last one."""
    kind, pattern, needs = SEARCHES[search]
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.split(text, pattern, -1).alias("gap"))
    rows = F.transform(F.filter(found, lambda x: x["match"].isNotNull()), lambda x: F.struct(
        F.lit(search).alias("search"), F.length(x["gap"]).alias("gap"), x["match"].alias("match"),
        F.substring(x["gap"], -BEFORE, BEFORE).alias("before")))
    return F.when(text.rlike(needs), rows).otherwise(
        F.array().cast("array<struct<search:int,gap:int,match:string,before:string>>"))


def _luhn(digits: Column) -> Column:
    """True when the check digit of a card number is right."""
    def value(i):
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = 2 * d
        return F.when(i % 2 == 1, d).when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    """Whether a match of one of the strict searches is a base span."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return (F.when(kind == "ip", F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255)))
            .when(kind == "card", F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def proposed_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents with a row number, spans proposed in them with their votes)."""
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.concat(*[_matches(text, i) for i in range(len(SEARCHES))]).alias("found")), "span-matches")
    kind = F.element_at(F.array(*[F.lit(s[0]) for s in SEARCHES]), F.col("search") + 1)
    along = Window.partitionBy("row", "search").orderBy("pos")
    length = F.length("match")
    spans = (found.select("row", F.posexplode("found").alias("pos", "m")).select("row", "pos", "m.*")
             .withColumn("end", F.sum(F.col("gap") + length).over(along))
             .withColumn("start", F.col("end") - length).withColumn("kind", kind)
             .withColumn("valid", _valid(F.col("kind"), F.col("match")))
             .withColumn("base", (F.col("search") < STRICT) & F.col("valid"))
             .where(F.col("base") | (F.col("search") >= STRICT)))
    # A proposal that overlaps a base span adds nothing.
    forth = Window.partitionBy("row").orderBy("start", "search").rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("search")).rowsBetween(Window.unboundedPreceding, -1)
    spans = (spans.withColumn("passed", F.max(F.when(F.col("base"), F.col("end"))).over(forth))
             .withColumn("next", F.min(F.when(F.col("base"), F.col("start"))).over(back))
             .where(F.col("base") | ((F.coalesce("passed", F.lit(0)) <= F.col("start"))
                                     & (F.coalesce("next", F.col("end")) >= F.col("end")))))

    def vote(patterns: dict, value: Column) -> Column:
        says = F.lit(None)
        for k, pattern in patterns.items():
            says = F.when(F.col("kind") == k, value.rlike(pattern)).otherwise(says)
        return F.coalesce(says.cast("boolean"), F.lit(False)).cast("int")

    alone = ~F.col("before").rlike("[A-Za-z0-9]$")
    return found, spans.select(
        "row", "kind", "start", "end", "base", (F.col("valid") & alone).cast("int").alias("form"),
        vote(KNOWN, F.col("match")).alias("gazetteer"), vote(CUES, F.col("before")).alias("cue"),
        F.least(F.floor(F.log2(length.cast("double"))), F.lit(7)).cast("int").alias("size"))


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over distinct vote patterns.

    Returns the probability that each pattern is personal data, and for both
    classes (no, yes) how often each labeler votes yes. Labelers are taken to
    err independently and to be right more often than not at the start.
    """
    says = np.array([[0.2] * votes.shape[1], [0.8] * votes.shape[1]])
    prior = 0.5
    likely = np.full(len(votes), 0.5)
    for _ in range(rounds):
        log = votes @ np.log(says).T + (1 - votes) @ np.log(1 - says).T + np.log([1 - prior, prior])
        new = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
        weight = np.stack([counts * (1 - new), counts * new])
        says = (weight @ votes + np.array([[1], [4]])) / (weight.sum(axis=1, keepdims=True) + 5)
        prior = float(np.clip(weight[1].sum() / counts.sum(), 0.01, 0.99))
        if np.abs(new - likely).max() < 1e-6:
            break
        likely = new
    return likely, says


def fit_classifier(features: np.ndarray, likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression on soft labels, by Newton's method with a small ridge."""
    w = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        grad = features.T @ (counts * (p - likely)) + 0.1 * w
        hess = (features * (counts * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(w))
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with the personal data in its whole text.

    Reads ``doc_id`` and ``text``; null text counts as empty, and repeated rows
    are each reported. Positions count code points; ends are exclusive.

    Returns ``doc_id``, ``base`` and ``spans``: arrays of (kind number in
    ``KINDS``, start, end), sorted. ``spans`` has the base spans and those that
    the classifier adds. Only counts of vote patterns reach the driver.
    """
    found, proposed = proposed_spans(docs)
    spans = stored(proposed, "proposed-spans")
    names = ["kind", *VOTERS, "size"]
    table = spans.groupBy(*names).agg(F.count("*").alias("n")).collect()
    added = F.lit(False)
    if table:
        votes = np.array([[r[v] for v in VOTERS] for r in table], float)
        counts = np.array([r["n"] for r in table], float)
        likely, _ = estimate_reliability(votes, counts)
        values = [(c, v) for c in ("kind", "size") for v in sorted({r[c] for r in table})]
        features = np.column_stack([np.ones(len(table)), votes, *[[float(r[c] == v) for r in table] for c, v in values]])
        weights = fit_classifier(features, likely, counts).tolist()
        total = F.lit(weights[0])
        for name, w in zip(VOTERS, weights[1:]):
            total = total + F.col(name) * w
        for (name, value), w in zip(values, weights[1 + len(VOTERS):]):
            total = total + F.when(F.col(name) == value, w).otherwise(0.0)
        added = total > 0
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    span = F.struct(number.alias("kind"), F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    kept = spans.where(F.col("base") | added).groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("base"), span))).alias("base"),
        F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    return found.select("row", "doc_id").join(kept, "row", "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
