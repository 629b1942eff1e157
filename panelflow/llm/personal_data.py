"""Find personal data in texts: contact and payment details by rule, credentials by weak supervision.

E-mail addresses, IP addresses, card and phone numbers have exact rules.  For passwords, keys and
account codes no labels exist.  So simple labelers vote on every long code with digits: its shape (a
pattern), a list of known prefixes (a gazetteer), the words before it (context) and the variety of
its characters.  Expectation-maximisation estimates how far each labeler can be trusted from how
often they agree over the whole corpus.  Its verdicts train the final classifier, which also sees the
code's length and letter case.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.llm.texts import stored

# Each rule finds the leftmost matches that do not overlap.  A match can begin only where a run of its
# characters does, or where the last match ended; possessive quantifiers keep long runs linear.
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[0-9]|[ -][0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must contain for a rule to be worth trying.
NEEDED = {"email": "@", "phone": "+"}
CODE = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{14,}+"
KNOWN_PREFIX = r"^(?:AKIA|ASIA|AIza|ghp|gho|glpat|xox[abp]|sk|pk|rk|eyJ|SG|npm|hf)"
TELLING_WORDS = r"(?i)(?:pass(?:word|wd|phrase)?|token|secret|key|credential|auth|login|pin|account|iban|passport)\W{0,6}$"
LABELERS = ("shape", "prefix", "context", "variety")
ROUNDS = 12
GATHERED = 64
SPAN = "struct<kind:string,start:int,end:int>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, though ``use`` names it in a loop or several times."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their starts and ends in code points, in order.

    A list is copied for each match added to it, so matches are gathered ``GATHERED`` at a time.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["before"])
        end = (start + F.char_length(pair["match"])).alias("end")
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(F.struct(start.alias("start"), end, pair["match"].alias("match")))).alias("spans"))

    def add_all(done: Column, some: Column) -> Column:
        own = F.aggregate(some, F.struct(done["at"].alias("at"), empty["spans"].alias("spans")), add)
        return once(own, lambda x: F.struct(x["at"].alias("at"), F.concat(done["lists"], F.array(x["spans"])).alias("lists")))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, b: F.struct(m.alias("match"), b.alias("before")))
    groups = once(pairs, lambda x: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(x) / GATHERED).cast("int")), lambda k: F.slice(x, k * GATHERED + 1, GATHERED)))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,match:string>>>").alias("lists"))
    return F.aggregate(groups, none, add_all, lambda done: F.flatten(done["lists"]))


def luhn(digits: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the right counts double, less 9 above 9."""
    places = F.split(F.reverse(digits), "(?!^)(?=.)")
    values = F.transform(places, lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2).cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    """The condition that a match must meet besides its pattern."""
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def rule_spans(text: Column, kind: str) -> Column:
    """Valid spans of one kind."""
    needed = text.contains(NEEDED[kind]) if kind in NEEDED else text.rlike("[0-9]")
    kept = F.filter(matches(text, PATTERNS[kind]), lambda m: valid(kind, m["match"]))
    spans = F.transform(kept, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.when(needed, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def vote(text: Column, span: Column) -> Column:
    """Votes of the labelers on a code, and the traits that the final classifier adds."""
    match, before = span["match"], F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"),
        match.rlike(r"^(?:[0-9a-f]{16,}|[A-Z0-9]{16,}|[A-Za-z0-9]{24,})$").cast("int").alias("shape"),
        match.rlike(KNOWN_PREFIX).cast("int").alias("prefix"),
        before.rlike(TELLING_WORDS).cast("int").alias("context"),
        (F.size(F.array_distinct(F.split(match, "(?!^)(?=.)"))) >= 9).cast("int").alias("variety"),
        F.least(F.floor(F.length(match) / 8), F.lit(6)).cast("int").alias("length"),
        F.when(match.rlike("^[0-9]+$"), 0).when(match.rlike("^[0-9a-z]+$"), 1).when(match.rlike("^[0-9A-Z]+$"), 2).otherwise(3).alias("letters"))


def estimate(patterns: DataFrame) -> Column:
    """Probability of a real credential for each row of votes, by expectation-maximisation over their counts ``n``.

    Labelers err independently; they start out as right nine times in ten where they agree, and one
    code in two as real.
    """
    share, right, wrong = 0.5, [0.7] * len(LABELERS), [0.2] * len(LABELERS)
    for _ in range(ROUNDS):
        real = posterior(share, right, wrong)
        sums = [F.sum(F.col("n")), F.sum(F.col("n") * real)]
        sums += [F.sum(F.col("n") * weight * F.col(v)) for weight in (real, 1 - real) for v in LABELERS]
        total, yes, *votes = (float(x or 0) for x in patterns.agg(*(x.cast("double").alias(f"s{k}") for k, x in enumerate(sums))).first())
        share = (yes + 1) / (total + 2)
        right = [(x + 1) / (yes + 2) for x in votes[: len(LABELERS)]]
        wrong = [(x + 1) / (total - yes + 2) for x in votes[len(LABELERS) :]]
    return posterior(share, right, wrong)


def posterior(share: float, right: list[float], wrong: list[float]) -> Column:
    odds = F.lit(math.log(share / (1 - share)))
    for name, a, b in zip(LABELERS, right, wrong):
        odds += F.when(F.col(name) == 1, math.log(a / b)).otherwise(math.log((1 - a) / (1 - b)))
    return 1 / (1 + F.exp(-odds))


def train_classifier(patterns: DataFrame, real: Column) -> dict[str, dict[int, float]]:
    """Log-odds of every value of every trait, weighted by the estimated probabilities; ``bias`` has the share's."""
    traits = ["bias", "length", "letters", "context", "prefix"]
    weighted = patterns.select("*", F.lit(0).alias("bias"), real.alias("real"))
    rows = weighted.select("n", "real", F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).cast("int").alias("value")) for t in traits))).alias("t"))
    sums = rows.groupBy("t.trait", "t.value").agg(F.sum(F.col("n") * F.col("real")).alias("yes"), F.sum(F.col("n") * (1 - F.col("real"))).alias("no")).collect()
    all_yes, all_no = next(((r["yes"], r["no"]) for r in sums if r["trait"] == "bias"), (0.0, 0.0))
    weights: dict[str, dict[int, float]] = {t: {} for t in traits}
    for r in sums:
        own = math.log((r["yes"] + 1) / (r["no"] + 1))
        weights[r["trait"]][r["value"]] = own if r["trait"] == "bias" else own - math.log((all_yes + 2) / (all_no + 2))
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text, as counts and places.

    Returns ``id_col``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base`` (their spans) and
    ``spans`` (with those of kind "secret" that the classifier adds where no other span lies), arrays
    of kind, start and end in code points.  Null and empty texts have none.  Repeated rows give
    repeated results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    codes = F.transform(F.when(text.rlike("[0-9]"), matches(text, CODE)).otherwise(F.array().cast("array<struct<start:int,end:int,match:string>>")), lambda m: vote(text, m))
    found = stored(docs.select(F.col(id_col).alias("id"), *(rule_spans(text, k).alias(k) for k in PATTERNS), codes.alias("codes")))
    patterns = stored(found.select(F.inline("codes")).groupBy(*LABELERS, "length", "letters").agg(F.count("*").alias("n")))
    weights = train_classifier(patterns, estimate(patterns))

    def secret(code: Column) -> Column:
        odds = F.lit(weights["bias"].get(0, -1.0))
        for trait, values in weights.items():
            for value, weight in values.items() if trait != "bias" else ():
                odds += F.when(code[trait] == value, weight).otherwise(0.0)
        return odds > 0

    base = F.concat(*PATTERNS)
    free = F.filter("codes", lambda c: secret(c) & ~F.exists("base", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    added = F.transform(free, lambda c: F.struct(F.lit("secret").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return found.withColumn("base", base).select(
        F.col("id").alias(id_col), *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS), "base", F.concat("base", added).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked_text(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first stays whole."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        parts = F.concat(done["parts"], F.array(before, F.concat(F.lit("<"), span["kind"], F.lit(">"))))
        return F.when(span["start"] >= done["at"], F.struct(span["end"].alias("at"), parts.alias("parts"))).otherwise(done)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(ordered, empty, add, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))
