"""Personal data in texts: strict detectors plus gradient-boosted candidates.

Strict detectors find e-mail addresses, IP addresses, card and phone numbers.
High-recall generators propose more spans, which may overlap, in the looser
forms that people write: "name (at) host dot com", phone numbers without a
plus, cards with dots or underscores, addresses with bracketed dots. Boosted
trees judge each proposal by its format, checks and context. They learn from
values whose nature is known before they are written in such forms, and from
look-alikes. Proposals that score above a calibrated threshold are added.

All steps are DataFrame expressions, the fitted trees included, so finding
spans is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.common import free_name

KINDS = ["email", "ip", "card", "phone"]

# Each pattern starts only where a maximal run starts, so a long text takes
# linear time; looking back after the first digit keeps texts without digits
# cheap. \G allows a start right behind the previous match.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# A dot as people write it to hide an address from programs.
HIDDEN_DOT = r"\s?[(\[{<]\s?(?:(?i:dot)|\.)\s?[)\]}>]\s?|\s(?i:dot)\s"
LOOSE_DOT = rf"(?:\.|\s\.\s|{HIDDEN_DOT})"
LABEL = "[A-Za-z0-9-]++"

# High-recall generators: the kind a proposal would have, what a text must hold
# for any, and the pattern.
GENERATORS = [
    ("email", r"@|[(\[{<]\s?(?i:at)\s?[)\]}>]|\s(?i:dot)\s",
     rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\s?(?:@|[(\[{{<]\s?(?i:at)\s?[)\]}}>])\s?{LABEL}(?:{LOOSE_DOT}{LABEL})++"
     rf"|\s(?i:at)\s{LABEL}(?:(?:{HIDDEN_DOT}){LABEL})++)"),
    ("ip", rf"[0-9]{LOOSE_DOT}[0-9]", rf"[0-9](?<![0-9]{{2}})[0-9]{{0,2}}(?:{LOOSE_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"),
    ("card", "[0-9]{4}", r"[0-9](?<![0-9]{2})[0-9]{3}(?:([\x20._/-]{0,3})[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}"
                         r"|([\x20._/-]{1,3})[0-9]{6}\2[0-9]{4,5})(?![0-9])"),
    ("phone", "[0-9]{2}", r"(?:\+|\((?=[0-9]{1,5}\))|[0-9](?<![0-9]{2}))"
                          r"(?:(?:[\x20./-]|\x20?\(|\)[\x20-]?)?[0-9]){6,17}(?![0-9])"),
]
USUAL_ENDING = r"(?i)[^a-z](?:com|org|net|edu|gov|info|io|eu|de|fr|es|uk|ch)$"
CONTEXT = 24
SPAN = "struct<start:int,end:int,match:string>"
FEATURES = ["size", "digits", "marks", "groups", "last", "plus", "spaced", "bracketed", "joined", "hinted", "valid", "kind"]
# Made-up values of each kind that the trees learn from besides those in the texts.
MADE_UP = 400


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their places, in code points, end exclusive.

    The texts between the matches give the distances from one to the next.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(found.alias("match"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["gap"])
        end = begin + F.length(step["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), step["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).cast(f"array<{SPAN}>").alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(steps, start, add)["spans"]).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """The checksum of payment card numbers."""
    digits = F.reverse(digits_of(match))

    def part(place: Column) -> Column:
        digit = F.substr(digits, place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    parts = F.transform(F.sequence(F.lit(1), F.length(digits)), part)
    return F.aggregate(parts, F.lit(0), lambda total, value: total + value) % 10 == 0


def strict_spans(text: Column) -> dict[str, Column]:
    """Confirmed spans by kind. Failing matches are dropped and not tried again."""
    none = F.array().cast(f"array<{SPAN}>")
    return {
        "email": F.when(F.contains(text, F.lit("@")), located(text, EMAIL)).otherwise(none),
        "ip": F.filter(located(text, IP), lambda s: F.forall(
            F.split(s["match"], r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3)
            & F.forall(F.split(s["match"], r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255)),
        "card": F.filter(located(text, CARD), lambda s: passes_luhn(s["match"])),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(
            located(text, PHONE), lambda s: F.length(digits_of(s["match"])).between(10, 15))).otherwise(none),
    }


def in_range(match: Column) -> Column:
    """Whether all numbers of an IP address are below 256."""
    return F.forall(F.regexp_extract_all(match, F.lit("[0-9]+"), F.lit(0)), lambda part: part.cast("int") < 256)


def proposals(text: Column) -> Column:
    """Proposed spans of all generators, each with its format and context features."""

    valid = {"email": lambda match: match.rlike(USUAL_ENDING), "ip": in_range, "card": passes_luhn,
             "phone": lambda match: F.length(digits_of(match)).between(10, 15)}

    def described(kind: str):
        def describe(span: Column) -> Column:
            match = span["match"]
            before = F.substr(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT)))
            after = F.substr(text, span["end"] + 1, F.lit(1))
            number = lambda value: value.cast("double")
            return F.struct(
                F.lit(kind).alias("name"), span["start"].alias("start"), span["end"].alias("end"),
                number(F.length(match)).alias("size"),
                number(F.length(digits_of(match))).alias("digits"),
                number(F.length(F.regexp_replace(match, "[0-9A-Za-z]", ""))).alias("marks"),
                number(F.size(F.split(match, "[^0-9A-Za-z]+"))).alias("groups"),
                number(F.length(F.regexp_extract(match, "[0-9A-Za-z]+$", 0))).alias("last"),
                number(F.startswith(match, F.lit("+"))).alias("plus"),
                number(F.contains(match, F.lit(" "))).alias("spaced"),
                number(match.rlike(r"[@(\[{<]")).alias("bracketed"),
                number(before.rlike("[0-9A-Za-z_]$") | after.rlike("[0-9A-Za-z_]")).alias("joined"),
                number(before.rlike("(?i)tel|phone|fon|call|mail|card|karte|carte")).alias("hinted"),
                number(valid[kind](match)).alias("valid"),
                F.lit(float(KINDS.index(kind))).alias("kind"))
        return describe

    return F.concat(*(
        F.transform(F.when(text.rlike(hint), located(text, pattern)).otherwise(F.array().cast(f"array<{SPAN}>")),
                    described(kind))
        for kind, hint, pattern in GENERATORS))


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def merged(strict: dict[str, Column]) -> Column:
    """Spans of all kinds as (start, rank, end), by start and then kind."""

    def ranked(rank: int):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"))

    return F.array_sort(F.concat(*(F.transform(strict[kind], ranked(rank)) for rank, kind in enumerate(KINDS))))


@dataclass(frozen=True)
class SpanJudge:
    """Boosted trees as nested tuples, their weights, and the probability to reach."""

    trees: list[tuple]
    weights: list[float]
    threshold: float

    def chance(self, proposal: Column) -> Column:
        """Probability that a proposal is personal data."""

        def walk(node: tuple) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            feature, limit, low, high = node
            return F.when(proposal[FEATURES[feature]] <= limit, walk(low)).otherwise(walk(high))

        margin = sum((walk(tree) * weight for tree, weight in zip(self.trees, self.weights, strict=True)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def _tree(node) -> tuple:
    if node.getClass().getSimpleName() == "LeafNode":
        return (float(node.prediction()),)
    split = node.split()
    return (int(split.featureIndex()), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild()))


def made_up_values(spark: SparkSession) -> DataFrame:
    """Invented values in strict form: (name, before, match, after)."""

    def number(salt: int, digits: int) -> Column:
        return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**digits)).cast("string"), digits, "0")

    def one_of(salt: int, *values: str) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(values))) + 1).cast("int"))

    body = F.when(F.col("id") % 4 == 0, F.concat(F.lit("37"), number(1, 12))).otherwise(F.concat(F.lit("4"), number(1, 14)))
    cards = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda last: F.concat(body, last.cast("string"))), passes_luhn)
    octet = lambda salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(256)).cast("string")
    values = {
        "email": F.concat(one_of(2, "anna", "j.doe", "info", "sales_"), number(3, 2), F.lit("@"), one_of(4, "mail", "my-host", "a.shop"),
                          F.lit("."), one_of(5, "com", "org", "net", "de", "museum", "studio")),
        "ip": F.concat_ws(".", octet(6), octet(7), octet(8), octet(9)),
        "card": cards[0],
        "phone": F.concat(F.lit("+"), one_of(10, "1", "49", "351"), F.lit(" "), number(11, 3), F.lit(" "), number(12, 7)),
    }
    every = F.explode(F.array(*(F.struct(F.lit(kind).alias("name"), match.alias("match")) for kind, match in values.items())))
    return (spark.range(MADE_UP).select("id", every.alias("value"))
            .select("value.name", one_of(13, "", "then ", "see: ", "call ", "by mail ").alias("before"), "value.match",
                    one_of(14, "", " and", ", so", ". Then").alias("after")))


def written_forms(name: Column, match: Column) -> Column:
    """Ways to write a strict value, and look-alikes made from it, as (form, good)."""
    digits = digits_of(match)
    user, host = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1)
    hosted = lambda at, dot: F.concat(user, F.lit(at), F.replace(host, F.lit("."), F.lit(dot)))
    dotted = lambda value, dot: F.replace(value, F.lit("."), F.lit(dot))
    fours = lambda value, mark: F.regexp_replace(value, "([0-9]{4})(?=[0-9])", f"$1{mark}")
    ten = lambda form: F.regexp_replace(F.right(digits, F.lit(10)), "^" + "([0-9])" * 10 + "$", form)
    miscounted = F.concat(F.left(digits, F.length(digits) - 1), ((F.right(digits, F.lit(1)).try_cast("int") + 1) % 10).cast("string"))
    outside = F.regexp_replace(match, "^[0-9]+", "713")
    good = {
        "email": [match, hosted(" (at) ", " dot "), hosted("[at]", "[dot]"), hosted(" (at) ", "."), hosted(" @ ", "."),
                  F.when(match.rlike(USUAL_ENDING), hosted(" at ", " dot "))],
        "ip": [match, dotted(match, "[.]"), dotted(match, " dot "), dotted(match, "(dot)"), dotted(match, " . ")],
        "card": [match, *(fours(digits, mark) for mark in (".", "_", "/", " - ")),
                 *(F.regexp_replace(digits, "^([0-9]{4})([0-9]{6})([0-9]{5})$", f"$1{mark}$2{mark}$3") for mark in ("_", "."))],
        "phone": [match, F.regexp_replace(match, r"^\+", ""), ten("($1$2$3) $4$5$6-$7$8$9$10"), ten("$1$2$3-$4$5$6-$7$8$9$10"),
                  ten("$1$2$3.$4$5$6.$7$8$9$10"), ten("$1$2$3 $4$5$6 $7$8$9$10"), ten("0$2 $3$4 $5$6 $7$8 $9$10")],
    }
    alike = {
        "email": [F.concat(user, F.lit(" (at) 10.30")), F.concat(F.lit("12 @ 3."), F.length(match).cast("string")),
                  F.concat(user, F.lit(" at this dot then")), F.concat(user, F.lit("@2.0.1"))],
        "ip": [outside, dotted(outside, "[.]"), dotted(outside, " dot "), dotted(outside, " . ")],
        "card": [miscounted, *(fours(miscounted, mark) for mark in (".", "_", " ", "-", "/")),
                 F.concat(F.lit("e7f"), digits, F.lit("b0c"))],
        # Dates, spans of years, amounts, decimals, bare numbers, and digits within a token.
        "phone": [ten("20$2$3-0$4-1$5 1$6"), ten("1$2.0$3.20$4$5 1$6.$7$8"), ten("19$1$2-19$3$4"), ten("19$1$2-20$3$4 20$5$6"),
                  ten("$1 $2$3$4 $5$6$7 $8$9$10"), ten("$1$2 $3$4$5 $6$7$8 000"), ten("$1.$2$3$4$5$6$7$8$9$10"),
                  ten("$1$2$3$4$5$6$7$8$9$10"), ten("$1$2$3$4$5$6$7$8"), ten("$1$2$3 $4$5$6$7"),
                  ten("20$2$3-0$4-1$5 19$6$7"), ten("$1.$2$3$4$5$6$7$8$9$10$3$5"), ten("$1$2$3$4.$5$6$7$8$9$10.$2$4$6$8$10"),
                  ten("c$1$2d$3$4$5$6$7$8$9$10$2$4$6e0"), ten("$1b$2$3$4$5$6$7$8$9$10$3f$4$5")],
    }
    none = F.array().cast("array<struct<form:string,good:boolean>>")
    forms = none
    for kind in KINDS:
        own = [F.struct(form.alias("form"), F.lit(right).alias("good"))
               for right, group in ((True, good[kind]), (False, alike[kind])) for form in group]
        forms = F.when(name == kind, F.array(*own)).otherwise(forms)
    return forms


def fit_judge(docs: DataFrame, texts: int = 20_000, precision: float = 0.95, key: str = "doc_id") -> SpanJudge:
    """Fit the trees on values whose nature is known, written in looser forms.

    The values are the strict ones in about ``texts`` texts, chosen by key
    hash and taken with what stands around them, and made-up ones, so that no
    kind is missing. A proposal is right if it has the value's kind and place.
    What else the texts hold isn't judged, as nobody knows its nature. A
    quarter of the proposals is held back to calibrate the threshold: the
    lowest one at which at least the share ``precision`` is right. For an
    empty table nothing is ever added.
    """
    count = docs.count()
    if not count:
        return SpanJudge([], [], 2.0)
    share = int(min(1.0, texts / count) * 1_000_000)
    text = F.col("text")
    chosen = docs.filter(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share).select("text").filter("text IS NOT NULL")
    strict = strict_spans(text)

    def in_place(kind: str):
        return lambda s: F.struct(
            F.lit(kind).alias("name"),
            F.substr(text, F.greatest(s["start"] - CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT))).alias("before"),
            s["match"].alias("match"), F.substr(text, s["end"] + 1, F.lit(CONTEXT)).alias("after"))

    values = F.concat(*(F.transform(strict[kind], in_place(kind)) for kind in KINDS))
    known = chosen.select(F.explode(values).alias("value")).select("value.*").union(made_up_values(docs.sparkSession))
    begin, end = F.length("before"), F.length("before") + F.length("form")
    seen = (known.select("name", "before", "after", F.explode(written_forms(F.col("name"), F.col("match"))).alias("way"))
            .select("name", "before", "after", "way.*").filter("form IS NOT NULL")
            .select(F.col("name").alias("meant"), "good", begin.alias("begin"), end.alias("stop"),
                    F.concat("before", "form", "after").alias("text"))
            .select("*", F.explode(proposals(F.col("text"))).alias("p"))
            .filter("p.start < stop AND begin < p.end")
            .select("p.*", F.expr("good AND p.name = meant AND p.start = begin AND p.end = stop").cast("double").alias("label"),
                    (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("held")).persist())
    try:
        outcomes = seen.filter("NOT held").agg(F.min("label"), F.max("label")).first()
        if outcomes[0] == outcomes[1]:
            return SpanJudge([], [], 2.0)
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = GBTClassifier(maxIter=8, maxDepth=5, seed=7).fit(vectors.transform(seen.filter("NOT held")))
        trees = [_tree(tree._java_obj.rootNode()) for tree in model.trees]
        judge = SpanJudge(trees, list(model.treeWeights), 0.5)
        ladder = [step / 100 for step in range(50, 100, 5)]
        row = F.struct(*FEATURES)
        scored = seen.filter("held").select(judge.chance(row).alias("chance"), "label")
        rates = scored.agg(*(F.avg(F.when(F.col("chance") >= step, F.col("label"))).alias(f"at{k}")
                             for k, step in enumerate(ladder))).first()
        good = [step for step, rate in zip(ladder, rates, strict=True) if rate is not None and rate >= precision]
        return SpanJudge(trees, list(model.treeWeights), good[0] if good else 2.0)
    finally:
        seen.unpersist()


def find_personal_data(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """Add ``strict`` and ``spans`` to the documents: arrays of (start, rank, end).

    ``rank`` is the kind's place in ``KINDS``. ``spans`` holds all strict spans
    and the added ones, which never overlap a strict span. Null and empty
    texts have none. Repeated rows are judged alike. If the table has columns
    of these names, the new ones get an underscore.
    """
    strict_name, spans_name = free_name(docs, "strict"), free_name(docs, "spans")
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn(strict_name, merged(strict_spans(text)))
    if not judge.trees:
        return found.withColumn(spans_name, F.col(strict_name))
    added = F.filter(proposals(text), lambda p: ~overlaps(p, F.col(strict_name)) & (judge.chance(p) >= judge.threshold))
    as_spans = F.transform(added, lambda p: F.struct(
        p["start"].alias("start"), p["kind"].cast("int").alias("rank"), p["end"].alias("end")))
    return found.withColumn(spans_name, F.array_sort(F.array_distinct(F.concat(F.col(strict_name), as_spans))))


def kind_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets."""
    names = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def copy(state: Column, span: Column) -> Column:
        kept = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(F.lit("["), F.element_at(names, span["rank"] + 1), F.lit("]"))
        return F.when(span["start"] >= state["at"], F.struct(
            span["end"].alias("at"), F.concat(state["out"], kept, mark).alias("out"))).otherwise(
            F.struct(F.greatest(span["end"], state["at"]).alias("at"), state["out"].alias("out")))

    return F.aggregate(spans, start, copy, lambda state: F.concat(
        state["out"], F.substr(text, state["at"] + 1, F.length(text))))
