"""Personal data in texts: fixed patterns, and a classifier trained by weak supervision.

Emails, IPv4 addresses, payment cards and international phone numbers follow from their
patterns alone. Keys and other identifying numbers have no such pattern. For these,
simple labelers vote on each candidate: by its form, by lists of field names before it,
and by the signs around it. No labeler is trusted beforehand: expectation-maximisation
over the counts of vote combinations estimates how often each is right. The resulting
probabilities train a naive Bayes classifier on the candidate's form and surroundings,
which gives the final verdict. All counting is grouped aggregation over all documents;
the driver only sees one row per combination of votes and features, of which there are
finitely many.

Positions count code points, the end is exclusive. Defined cases: a null text has no
spans; without candidates, or if the labelers never vote, no spans are added.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# The patterns start only where a run of their characters starts and never give characters
# back, so that long runs take linear time. They find the same matches as the plain forms.
_LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone"]

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_TOKEN = r"(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+"
_NUMBER = r"[0-9](?:[\x20./-]?[0-9]){6,18}+"
CANDIDATE = rf"(?<![A-Za-z0-9_+/.-])(?:{_TOKEN}|{_NUMBER})(?![A-Za-z0-9])"

#: Field names that announce an identifying value, and words that announce another number.
PRIVATE_FIELDS = ["token", "key", "apikey", "api_key", "secret", "password", "passwd", "auth", "bearer", "account", "iban",
                  "ssn", "passport", "phone", "tel", "mobile", "fax", "card"]
PLAIN_FIELDS = ["page", "version", "isbn", "issn", "doi", "figure", "table", "chapter", "section", "line", "year", "commit"]

CONTEXT = 24
#: Matches of one text that are placed together.
RUN = 128
LABELERS = 5
#: The number of values of each feature.
FEATURES = {"token": 2, "length": 9, "digits": 5, "before": 5, "after": 4}


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where lambdas inside refer to it for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array in runs of ``RUN`` elements, so that work on all elements needs no pass over the array for each."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / RUN).cast("int")), lambda i: F.slice(items, i * RUN + 1, RUN))


def _matches(text: Column, pattern: str) -> Column:
    """All matches as structs of start, end, value and the text between them and their neighbours."""
    found = "array<struct<start:int,end:int,value:string,left:string,right:string>>"

    def place(block: Column, at: Column) -> Column:
        def add(a: Column, p: Column) -> Column:
            begin = a["at"] + F.length(p["left"])
            end = begin + F.length(p["value"])
            one = F.struct(begin.alias("start"), end.alias("end"), p["value"].alias("value"), p["left"].alias("left"), p["right"].alias("right"))
            return F.struct(end.alias("at"), F.concat(a["found"], F.array(one)).alias("found"))

        return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(found).alias("found")), add, lambda a: a["found"])

    def place_all(blocks: Column) -> Column:
        width = lambda block: F.aggregate(block, F.lit(0), lambda n, p: n + F.length(p["left"]) + F.length(p["value"]))
        first = F.array(F.lit(0))
        starts = F.aggregate(blocks, first, lambda a, block: F.concat(a, F.array(F.element_at(a, -1) + width(block))))
        return _once(starts, lambda s: F.flatten(F.transform(blocks, lambda block, i: place(block, F.get(s, i)))))

    both = F.struct(F.split(text, pattern).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))
    beside = lambda b: F.transform(
        b["values"], lambda v, i: F.struct(F.get(b["gaps"], i).alias("left"), v.alias("value"), F.get(b["gaps"], i + 1).alias("right"))
    )
    return _once(_once(_once(both, beside), _blocks), place_all)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _base(text: Column) -> Column:
    """The spans of the four patterns, in order of start and kind."""
    passes = {
        "email": (EMAIL, lambda v: F.lit(True)),
        "ip": (IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": (CARD, lambda v: F.call_function("luhn_check", _digits(v))),
        "phone": (PHONE, lambda v: F.length(_digits(v)).between(10, 15)),
    }
    found = []
    for order, kind in enumerate(KINDS):
        pattern, good = passes[kind]
        spans = F.transform(
            F.filter(_matches(text, pattern), lambda m: good(m["value"])),
            lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(KINDS[order]).alias("kind")),
        )
        needs = F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9]")
        found.append(F.when(needs, spans).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")))
    return F.sort_array(F.concat(*found))


def _vote(yes: Column, no: Column) -> Column:
    """1 for, 0 against, 2 for no opinion."""
    return F.when(yes, 1).when(no, 0).otherwise(2)


def _judged(m: Column) -> Column:
    """A candidate with the labelers' votes and the classifier's features."""
    value, left, right = m["value"], F.right(m["left"], F.lit(CONTEXT)), F.left(m["right"], F.lit(1))
    field = F.lower(F.regexp_extract(left, r"([A-Za-z_]+)[^A-Za-z_]*$", 1))
    before = F.right(F.rtrim(left), F.lit(1))
    token = value.rlike("[A-Za-z]")
    digits = F.length(_digits(value))
    votes = [
        _vote(value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"), value.rlike(r"^(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}$")),
        _vote(token & value.rlike("[0-9].*[A-Za-z].*[0-9]"), value.rlike(r"[A-Za-z]{12,}|^([0-9])\1+$")),
        _vote(field.isin(*PRIVATE_FIELDS), field.isin(*PLAIN_FIELDS)),
        _vote(left.rlike(r"[A-Za-z_]\s*[=:]\s*[\"']?$"), before.isin("#", "$", "€", "£", "(")),
        _vote(left.rlike("[\"']$") & right.isin('"', "'"), left.rlike(r"(?:^|[a-z,;])\s$") & right.isin(" ", "")),
    ]
    features = {
        "token": token.cast("int"),
        "length": F.least(F.length(value) / 8, F.lit(8)).cast("int"),
        "digits": F.floor(4 * digits / F.length(value)).cast("int"),
        "before": F.when(before.isin('"', "'"), 1).when(before.isin("=", ":"), 2).when(before.rlike("[a-z,;]"), 3).when(before == "", 4).otherwise(0),
        "after": F.when(right.isin('"', "'"), 1).when(right == " ", 2).when(right == "", 3).otherwise(0),
    }
    return F.struct(
        m["start"].alias("start"),
        F.lit(len(KINDS)).alias("order"),
        m["end"].alias("end"),
        F.when(token, "secret").otherwise("number").alias("kind"),
        F.struct(*[v.alias(f"v{i}") for i, v in enumerate(votes)]).alias("votes"),
        F.struct(*[v.alias(k) for k, v in features.items()]).alias("features"),
    )


def with_candidates(docs: DataFrame) -> DataFrame:
    """Add ``p_base``, the pattern spans, and ``p_more``, the judged candidates that meet none of them."""
    text = F.coalesce("text", F.lit(""))
    meets = lambda s, c: (s["start"] < c["end"]) & (c["start"] < s["end"])

    def reach(block: Column) -> Column:
        return F.struct(F.array_min(F.transform(block, lambda b: b["start"])).alias("start"), F.array_max(F.transform(block, lambda b: b["end"])).alias("end"), block.alias("spans"))

    def more(blocks: Column) -> Column:
        free = lambda c: ~F.exists(blocks, lambda block: meets(block, c) & F.exists(block["spans"], lambda b: meets(b, c)))
        return F.transform(F.filter(_matches(text, CANDIDATE), free), _judged)

    def both(base: Column) -> Column:
        runs = F.transform(F.filter(_blocks(base), lambda block: F.size(block) > 0), reach)
        return F.struct(base.alias("base"), F.when(text.rlike("[0-9]"), _once(runs, more)).alias("more"))

    return docs.withColumn("p_both", _once(_base(text), both)).select(*docs.columns, F.col("p_both.base").alias("p_base"), F.col("p_both.more").alias("p_more"))


@dataclass(frozen=True)
class SpanClassifier:
    """Log odds of a private span: a start value plus one weight for each feature's value."""

    start: float
    weights: dict[str, list[float]]

    def accepts(self, features: Column) -> Column:
        score = F.lit(self.start)
        for name, values in self.weights.items():
            score = score + F.get(F.array(*map(F.lit, values)), features[name])
        return score > 0


def reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a candidate is private, for each combination of votes.

    Starts from the share of votes for it; each round re-estimates how each labeler
    votes on private and on other candidates, then the probabilities.
    """
    share = lambda p: (1 + 2 * p.count(1)) / (2 + 2 * p.count(1) + 2 * p.count(0))
    belief = {p: share(p) for p in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        private = sum(n * belief[p] for p, n in patterns.items())
        rates = []
        for k in range(LABELERS):
            seen = [[1.0, 1.0, 1.0], [1.0, 1.0, 1.0]]
            for p, n in patterns.items():
                seen[1][p[k]] += n * belief[p]
                seen[0][p[k]] += n * (1 - belief[p])
            rates.append([[x / sum(row) for x in row] for row in seen])
        odds = log((private + 1) / (total - private + 1))
        for p in patterns:
            z = odds + sum(log(rates[k][1][v] / rates[k][0][v]) for k, v in enumerate(p))
            belief[p] = 1 / (1 + 2.718281828459045 ** -max(-30.0, min(30.0, z)))
    return belief


def train_classifier(candidates: DataFrame) -> SpanClassifier | None:
    """Fit the classifier to all candidates of ``with_candidates``; None if no labeler voted for any."""
    one = candidates.select(F.explode("p_more").alias("c")).select("c.votes", "c.features")
    rows: list[Row] = one.groupBy("votes", "features").agg(F.count(F.lit(1)).alias("n")).collect()
    patterns: Counter[tuple[int, ...]] = Counter()
    for r in rows:
        patterns[tuple(r["votes"])] += r["n"]
    if not any(1 in p for p in patterns):
        return None
    belief = reliabilities(patterns)
    sums = {name: [[1.0, 1.0] for _ in range(values)] for name, values in FEATURES.items()}
    both = [1.0, 1.0]
    for r in rows:
        private = r["n"] * belief[tuple(r["votes"])]
        for k, weight in enumerate((r["n"] - private, private)):
            both[k] += weight
            for name in FEATURES:
                sums[name][r["features"][name]][k] += weight
    weights = {
        name: [log(yes / (both[1] + len(values))) - log(no / (both[0] + len(values))) for no, yes in values]
        for name, values in sums.items()
    }
    return SpanClassifier(log(both[1] / both[0]), weights)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All documents with ``base_spans`` and ``spans``, both arrays of (start, order, end, kind) in order."""
    judged = with_candidates(docs)
    classifier = train_classifier(judged)
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    added = none
    if classifier is not None:
        accepted = F.filter("p_more", lambda c: classifier.accepts(c["features"]))
        bare = F.transform(accepted, lambda c: F.struct(*[c[k].alias(k) for k in ("start", "order", "end", "kind")]))
        added = F.coalesce(bare, none)
    return (
        judged.withColumn("spans", F.sort_array(F.concat("p_base", added)))
        .withColumnRenamed("p_base", "base_spans")
        .drop("p_more")
    )


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    text = F.col("text")
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(a: Column, s: Column) -> Column:
        between = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        out = F.when(s["start"] >= a["at"], F.concat(a["out"], between, F.lit("<"), s["kind"], F.lit(">")))
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), out.otherwise(a["out"]).alias("out"))

    masked = F.aggregate("spans", first, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    # The whole row travels as one column, so no name of its columns can clash.
    found = find_personal_data(docs.select("text", F.struct(*docs.columns).alias("row")))
    hidden = F.when(F.size("spans") > 0, masked).otherwise(text).alias("text")
    return found.select(*[hidden if c == "text" else F.col(f"row.{c}") for c in docs.columns])
