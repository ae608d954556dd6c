"""Personal data in texts, found by Spark's own column functions.

Four kinds follow fixed rules and are always reported: e-mail addresses, IP addresses, payment cards and phone
numbers. The rules reject a number that another one touches, and they do not know passwords or keys. So looser
shapes are candidates as well, and four labelers vote on each: its exact shape (regex), words that announce such
data (gazetteer), the characters around it (context), and its make-up (checksum, mixture of letters and digits).
Nobody has labelled the candidates. Expectation-maximisation estimates from the agreement of the votes how
reliable each labeler is, and how probable each candidate is. These probabilities train a naive Bayes classifier
on plain features of the span, which decides.

Spans are code points of the text, end exclusive. Null and empty texts have none.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The fixed kinds, in the order of reports.
KINDS = ("email", "ip", "card", "phone")
ADDED, SHORT = "secret", "password"
#: Parts a text at matches. Texts that hold it get another private character there, which changes no match.
MARK, OTHER = "\ue000", "\ue001"

# Possessive quantifiers and the look-behinds keep the time linear on endless words and numbers. \G lets a match
# start right after the last one.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PHONE_SHAPE = r"(?:\+[0-9]{1,3} ?)?\(?[0-9]{3}\)?[ -][0-9]{3}-[0-9]{4}(?![0-9])"
#: A string right behind a word for a password and a sign, as in "pwd = x", may have any length and make-up.
NAMED = r"(?<=(?i:password|passwd|pwd|token|secret|apikey)[\"']?\s?[:=]\s?[\"']?)[^\s\"'<>,;:=]{4,}+"
CANDIDATE = rf"(?<![A-Za-z0-9+(])(?:{PHONE_SHAPE}|(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{{12,}}+)"
NAMING = r"(?i:password|passwd|pwd|token|secret|apikey)[\"']?\s?[:=]"
#: Words that announce a password, key, card or phone number.
ANNOUNCING = ("password", "passwd", "pwd", "token", "secret", "key", "apikey", "card", "visa", "phone", "tel", "call")
CONTEXT = 14  # characters before a candidate that the labelers see
VOTES = ("shape", "word", "around", "made")
ROUNDS = 30


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of start, end and value."""
    parts = F.split(F.regexp_replace(F.translate(text, MARK, OTHER), pattern, f"{MARK}$0{MARK}"), MARK)
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        found = F.concat(state["found"], F.array(F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"))))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"), F.when(state["inside"], found).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), none.alias("found"))
    return F.when(F.size(parts) > 1, F.aggregate(parts, start, step, lambda s: s["found"])).otherwise(none)


def luhn(value: Column) -> Column:
    """Whether the digits of a number pass the Luhn checksum."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def weigh(i: Column) -> Column:
        d = F.ascii(F.substring(digits, i, F.lit(1))) - 48
        return F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(digits), F.lit(1))), weigh), F.lit(0), lambda a, b: a + b) % 10 == 0


def digits_of(value: Column) -> Column:
    return F.char_length(F.regexp_replace(value, "[^0-9]", ""))


def holds(kind: str, value: Column) -> Column:
    """The rule that a match of a fixed kind must also pass."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return digits_of(value).between(14, 19) & luhn(value)
    return digits_of(value).between(10, 15) if kind == "phone" else F.lit(True)


def fixed_spans(text: Column) -> Column:
    """Spans of the four fixed kinds, by start and then kind: structs of start, rank (in ``KINDS``), end, kind."""
    def of(rank: int, kind: str) -> Column:
        held = F.filter(matches(text, PATTERNS[kind]), lambda m: holds(kind, m["value"]))
        return F.transform(held, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind")))

    found = [of(rank, kind) for rank, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def names_a_secret(text: Column) -> Column:
    """Whether a text announces a password. Most texts lack the signs, which are found much faster than the words."""
    return (text.contains("=") | text.contains(":")) & text.rlike(NAMING)


def candidates(text: Column, fixed: Column) -> Column:
    """Looser shapes that touch no fixed span, with the characters before them."""
    found = F.when(names_a_secret(text), matches(text, f"{CANDIDATE}|{NAMED}")).otherwise(matches(text, CANDIDATE))
    free = F.filter(found, lambda m: ~F.exists(fixed, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])))
    return F.transform(free, lambda m: F.struct(m["start"], m["end"], m["value"], F.substring(
        text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT))).alias("before")))


def kind_of(value: Column) -> Column:
    long = value.rlike("^(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}$")
    return F.when(value.rlike(f"^{PHONE_SHAPE}$"), "phone").when(value.rlike("^[0-9]{13,19}$"), "card").when(long, ADDED).otherwise(SHORT)


def votes(span: Column) -> dict[str, Column]:
    """What each labeler says of a candidate."""
    value, before = span["value"], F.lower(span["before"])
    mixed = F.char_length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "9"), "[^9]+", "")) >= 3
    return {
        "shape": value.rlike(r"^\+?[0-9]{0,3} ?\([0-9]{3}\) [0-9]{3}-[0-9]{4}$|^[3-6][0-9]{15}$|^AKIA[A-Z0-9]{16}$|^[0-9a-f]{16,}$"),
        "word": before.rlike(f"(?:{'|'.join(ANNOUNCING)})[^a-z0-9]*$") | value.rlike("^(?:AKIA|ghp|sk)"),
        "around": before.rlike(r"[=:\"'+(] ?$") | value.startswith("+"),
        "made": F.when(value.rlike("^[0-9]+$"), luhn(value)).otherwise(mixed),
    }


def features(span: Column) -> dict[str, Column]:
    """Plain features for the classifier, each with a few values."""
    value, n = span["value"], F.char_length(span["value"])
    return {
        "length": F.least(F.floor(n / 4), F.lit(12)).cast("string"),
        "digits": F.floor(8 * digits_of(value) / n).cast("string"),
        "letters": F.when(value.rlike("^[0-9a-f]+$"), "hex").when(value.rlike("^[A-Z0-9]+$"), "upper").when(value.rlike("[a-z]"), "lower").otherwise("none"),
        "made": votes(span)["made"].cast("string"),
        "before": F.when(span["before"].rlike(r"[=:\"']\s?$"), "sign").when(span["before"].rlike(r"\s$"), "space").otherwise("other"),
    }


def agree(patterns: dict[tuple[bool, ...], int]) -> dict[tuple[bool, ...], float]:
    """Probability of a true span for each pattern of votes, by expectation-maximisation (at most 16 patterns).

    Labelers start as more often right than wrong. One pseudo-span of each sort keeps every estimate inside (0, 1).
    """
    share, right, wrong = 0.5, [0.7] * len(VOTES), [0.2] * len(VOTES)
    chance: dict[tuple[bool, ...], float] = {}
    for _ in range(ROUNDS):
        for pattern in patterns:
            yes = share * math.prod(p if v else 1 - p for v, p in zip(pattern, right, strict=True))
            no = (1 - share) * math.prod(p if v else 1 - p for v, p in zip(pattern, wrong, strict=True))
            chance[pattern] = yes / (yes + no)
        true = sum(n * chance[p] for p, n in patterns.items())
        false = sum(patterns.values()) - true
        share = (true + 1) / (true + false + 2)
        right = [(sum(n * chance[p] for p, n in patterns.items() if p[i]) + 0.7) / (true + 1) for i in range(len(VOTES))]
        wrong = [(sum(n * (1 - chance[p]) for p, n in patterns.items() if p[i]) + 0.2) / (false + 1) for i in range(len(VOTES))]
    return chance


def fit(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Log odds of the classifier: ``kind`` for the constant of a kind, ``kind feature=value`` for its features.

    Labelers differ in what they are good at, so each kind is estimated alone. Reads every text once. The driver
    sees one count per combination of votes and feature values, of which there are a fixed number.
    """
    text, span = F.col(text_col), F.col("span")
    spans = docs.where((text.rlike("[0-9]") | names_a_secret(text))).select(text.alias("text"), fixed_spans(text).alias("fixed")).select(F.explode(candidates(F.col("text"), F.col("fixed"))).alias("span"))
    columns = {"kind": kind_of(span["value"]), **{f"vote_{k}": v for k, v in votes(span).items()}, **features(span)}
    rows = spans.select(*[c.alias(k) for k, c in columns.items()]).groupBy(*columns).count().collect()
    model: dict[str, float] = {}
    for kind in sorted({row["kind"] for row in rows}):
        mine = [(tuple(row[f"vote_{v}"] for v in VOTES), row) for row in rows if row["kind"] == kind]
        patterns: dict[tuple[bool, ...], int] = {}
        for pattern, row in mine:
            patterns[pattern] = patterns.get(pattern, 0) + row["count"]
        chance = agree(patterns)
        sums: dict[str, list[float]] = {kind: [1.0, 1.0]}
        for pattern, row in mine:
            for key in (kind, *[f"{kind} {name}={row[name]}" for name in columns if name != "kind" and not name.startswith("vote_")]):
                held = sums.setdefault(key, [0.5, 0.5])
                held[0] += row["count"] * chance[pattern]
                held[1] += row["count"] * (1 - chance[pattern])
        true, false = sums[kind]
        model |= {k: math.log(a / b) if k == kind else math.log(a / true) - math.log(b / false) for k, (a, b) in sums.items()}
    return model


def added_spans(text: Column, fixed: Column, model: dict[str, float]) -> Column:
    """Candidates that the classifier takes for personal data, as structs like the fixed spans."""
    odds = F.create_map(*[F.lit(x) for pair in {"": 0.0, **model}.items() for x in pair])
    weight = lambda key: F.coalesce(F.try_element_at(odds, key), F.lit(0.0))

    def likely(span: Column) -> Column:
        kind = kind_of(span["value"])
        return sum([weight(F.concat(kind, F.lit(f" {k}="), v)) for k, v in features(span).items()], weight(kind)) > 0

    return F.transform(F.filter(candidates(text, fixed), likely), lambda m: F.struct(
        m["start"], F.lit(len(KINDS)).alias("rank"), m["end"], kind_of(m["value"]).alias("kind")))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``fixed_spans`` and ``personal_spans`` (those and the added ones, in order)."""
    model = fit(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    dotted = docs.withColumn("fixed_spans", F.when(text.rlike("[0-9@]"), fixed_spans(text)).otherwise(fixed_spans(F.lit(""))))
    return dotted.withColumn("personal_spans", F.when((text.rlike("[0-9]") | names_a_secret(text)), F.array_sort(F.concat("fixed_spans", added_spans(text, F.col("fixed_spans"), model)))).otherwise(F.col("fixed_spans")))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, as in ``<email>``; spans that overlap become one."""
    def step(state: Column, span: Column) -> Column:
        ahead = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(ahead, F.concat(state["out"], gap, F.lit("<"), span["kind"], F.lit(">"))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
