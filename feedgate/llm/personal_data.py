"""Personal data in text: fixed patterns, and a classifier trained without labels.

Every text is searched for e-mail addresses, IP addresses, payment card numbers
and phone numbers.  Matches that pass the fixed rules of their kind are always
reported.  Looser matches (a spelled-out e-mail address, a phone number without
country code, a number that fails a check) are candidates.  Four labelers vote
on every match: the kind's checks, a list of known endings, ranges or prefixes,
cue words in front of it, and whether it stands alone.  Expectation-maximisation
estimates how reliable each labeler is from their agreement, and a logistic
model trained on the resulting probabilities decides which candidates are added.

Only counts of vote patterns reach the Spark driver, a few hundred rows at most.
Null texts count as empty.  Every row of the input gives one row, whatever its
id, with spans in code points, end exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.tables import let, stored, table

KINDS = ["email", "ip", "card", "phone"]
MIN_PROBABILITY = 0.9        # a candidate is added from here on

_LOCAL = r"[A-Za-z0-9._%+-]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Form:
    """How a kind is written.  ``fixed`` forms count without a vote once they
    pass the checks.

    A match is found at the leftmost place.  Possessive repeats and the
    condition on the character before keep the search linear in the text; ``\\G``
    lets a match start where the last one ended.
    """

    kind: str
    fixed: bool
    pattern: str
    needs: str | None = None       # a string that every match holds


FORMS = [
    Form("email", True, rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Form("ip", True, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Form("card", True, r"[0-9](?:[ -]?[0-9])++"),
    Form("phone", True, r"\+[0-9][ ().0-9-]+[0-9]", "+"),
    Form("email", False, rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
                         r"(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]++)++", "at"),
    Form("phone", False, r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
]

# Public top-level domains that e-mail addresses commonly end in.
DOMAIN_ENDINGS = ["com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "it"]
# First digits of the large payment card networks.
CARD_PREFIXES = r"^(?:4|5[1-5]|2[2-7]|3[47]|3[068]|6011|65|35)"
# Words that announce each kind, in the languages of the corpus.
CUES = {
    "email": r"(?i)(?:mail|contact|kontakt|write|correo|courriel)[^A-Za-z]*$",
    "ip": r"(?i)(?:\bip|server|host|address|adresse)[^A-Za-z]*$",
    "card": r"(?i)(?:card|visa|credit|karte|tarjeta|carte)[^A-Za-z]*$",
    "phone": r"(?i)(?:phone|tel|call|mobile|fax|telefon|llame)[^A-Za-z]*$",
}


def _checks(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, r"[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _known(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, r"[^0-9]", "")
    if kind == "email":
        return F.lower(F.regexp_extract(value, r"([A-Za-z0-9-]+)$", 1)).isin(DOMAIN_ENDINGS)
    if kind == "ip":
        return ~value.rlike(r"^0*(?:0|10|127|22[4-9]|2[3-9][0-9])\.")
    if kind == "card":
        return digits.rlike(CARD_PREFIXES)
    return ~digits.rlike(r"^0")


def _matches(df: DataFrame, text: str) -> DataFrame:
    """Add ``spans``: every match of every form with its votes."""
    empty = F.expr(f"cast(array() AS {SPANS})")

    def spans(form: Form, gaps: Column, hits: Column) -> Column:
        def add(acc: Column, at: Column) -> Column:
            value, before, after = hits[at], gaps[at], gaps[at + 1]
            start = acc["upto"] + F.char_length(before)
            end = start + F.char_length(value)
            span = F.struct(
                start.alias("start"), F.lit(KINDS.index(form.kind)).alias("kind"),
                end.alias("end"), F.lit(form.fixed).alias("fixed"),
                _checks(form.kind, value).alias("checks"), _known(form.kind, value).alias("known"),
                F.right(before, F.lit(40)).rlike(CUES[form.kind]).alias("cued"),
                (~F.right(before, F.lit(1)).rlike(r"[\p{L}0-9]")
                 & ~F.left(after, F.lit(1)).rlike(r"[\p{L}0-9]")).alias("alone"))
            return F.struct(end.alias("upto"),
                            F.concat(acc["spans"], F.array(span).cast(SPANS)).alias("spans"))

        start = F.struct(F.lit(0).alias("upto"), empty.alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), start, add, lambda acc: acc["spans"])

    def of(form: Form, body: Column) -> Column:
        # The text between the matches gives their places.
        found = let(F.split(body, form.pattern, -1), lambda gaps: F.when(
            F.size(gaps) > 1, let(F.regexp_extract_all(body, F.lit(form.pattern), F.lit(0)),
                                  lambda hits: spans(form, gaps, hits))).otherwise(empty))
        return F.when(body.contains(form.needs), found).otherwise(empty) if form.needs else found

    return df.select("doc_id", F.concat(*[of(f, F.col(text)) for f in FORMS]).alias("spans"))


SPANS = ("array<struct<start:bigint,kind:int,end:bigint,fixed:boolean,checks:boolean,"
         "known:boolean,cued:boolean,alone:boolean>>")
VOTES = ["checks", "known", "cued", "alone"]


def estimate_truth(patterns: list[tuple[tuple[bool, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that a match is real for each (votes, count), by
    expectation-maximisation over labelers that err independently."""
    truth = [(sum(v) + 0.5) / (len(v) + 1) for v, _ in patterns]
    for _ in range(rounds):
        real = sum(t * n for t, (_, n) in zip(truth, patterns))
        fake = sum((1 - t) * n for t, (_, n) in zip(truth, patterns))
        prior = (real + 1) / (real + fake + 2)
        width = len(patterns[0][0]) if patterns else 0
        hit = [(sum(t * n for t, (v, n) in zip(truth, patterns) if v[j]) + 1) / (real + 2)
               for j in range(width)]
        false_hit = [(sum((1 - t) * n for t, (v, n) in zip(truth, patterns) if v[j]) + 1) / (fake + 2)
                     for j in range(width)]
        truth = []
        for votes, _ in patterns:
            odds = math.log(prior / (1 - prior))
            for j, vote in enumerate(votes):
                p, q = (hit[j], false_hit[j]) if vote else (1 - hit[j], 1 - false_hit[j])
                odds += math.log(p / q)
            truth.append(1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))))
    return truth


def train_classifier(rows: list[tuple[list[float], float, int]], steps: int = 400) -> list[float]:
    """Logistic regression on (features, probability, count); the first weight
    is the constant."""
    width = len(rows[0][0]) + 1 if rows else 1
    weights, total = [0.0] * width, sum(n for *_, n in rows) or 1
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for features, target, n in rows:
            x = [1.0, *features]
            p = 1 / (1 + math.exp(-max(-50.0, min(50.0, sum(w * v for w, v in zip(weights, x))))))
            for j, v in enumerate(x):
                slope[j] += (p - target) * v * n / total
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: counts of the fixed patterns, their digest,
    and all spans as ``kind:start:end``."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    matched = stored(_matches(texts, "body"), "personal-data")
    flags = ["kind", "fixed", *VOTES]
    counts = (matched.select(F.explode("spans").alias("s")).select(*[f"s.{c}" for c in flags])
              .groupBy(*flags).count().collect())
    truth = dict(zip(counts, estimate_truth([(tuple(r[v] for v in VOTES), r["count"]) for r in counts])))

    def features(kind: int, fixed: bool, votes: list[bool]) -> list[float]:
        return [float(fixed), *[float(kind == k) for k in range(len(KINDS))], *map(float, votes)]

    weights = train_classifier([(features(r.kind, r.fixed, [r[v] for v in VOTES]), truth[r], r["count"])
                                for r in counts])
    weights += [0.0] * (2 + len(KINDS) + len(VOTES) - len(weights))

    def accepted(s: Column) -> Column:
        score = F.lit(weights[0]) + s["fixed"].cast("double") * weights[1]
        for k in range(len(KINDS)):
            score += (s["kind"] == k).cast("double") * weights[2 + k]
        for j, v in enumerate(VOTES):
            score += s[v].cast("double") * weights[2 + len(KINDS) + j]
        return score >= math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))

    def joined(spans: str) -> Column:
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.array_sort(F.filter("spans", lambda s: s["fixed"] & s["checks"]))
    split = matched.select("doc_id", "spans", base.alias("base"))
    added = F.filter("spans", lambda s: ~(s["fixed"] & s["checks"]) & accepted(s) & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    split = split.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("every"))
    kinds = F.transform("base", lambda s: s["kind"])
    number = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return split.select("doc_id", *number, F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("every").alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return personal_data(table(spark, base_dir, "documents"))
