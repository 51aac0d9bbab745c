"""Personal data in texts: patterns propose spans, checksums confirm them and
nearby words adjust their score.

Everything runs as built-in column functions, row by row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import let, without

# Spans are listed by start, then in this order of kinds.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")

# The quantifiers are possessive and matches start at the start of a run, so
# that long runs of letters or digits are scanned once and without recursion.
_LOCAL = r"[A-Za-z0-9._%+-]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}"
            r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
}
# What a text must contain before a pattern is tried on it.
_NEEDS = {"email": "@", "phone": "+", "ssn": "-"}

# Score of a confirmed span before its surroundings are read. Spans of the
# first four kinds are always reported; the others need MIN_SCORE.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.95, "ssn": 0.4,
          "local_phone": 0.4}
ALWAYS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.6
# Words within CONTEXT characters that speak for a kind, and against any.
CONTEXT = 40
HINTS = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|address|host|server|login",
    "card": "card|visa|master|credit|payment",
    "phone": r"\btel|phone|call|mobile|fax|whatsapp",
    "iban": "iban|account|bank|transfer",
    "ssn": r"\bssn\b|social security",
    "local_phone": r"\btel|phone|call|mobile|fax|whatsapp",
}
AGAINST = r"isbn|order|version|serial|ticket|invoice|part no"


def _mod97(iban: Column) -> Column:
    """Remainder of an IBAN's check number."""
    code = F.regexp_replace(iban, " ", "")
    turned = F.concat(F.substring(code, 5, 64), F.substring(code, 1, 4))
    value = lambda c: F.ascii(c) - F.when(c >= "A", 55).otherwise(48)
    return F.aggregate(F.split(turned, ""), F.lit(0),
                       lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97)


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "iban":
        return _mod97(found) == 1
    return F.lit(True)


def _score(kind: str, before: Column, after: Column) -> Column:
    near = F.lower(F.concat_ws(" ", F.right(before, F.lit(CONTEXT)), F.left(after, F.lit(CONTEXT))))
    score = (F.lit(SCORES[kind]) + F.when(near.rlike(HINTS[kind]), 0.3).otherwise(0.0)
             - F.when(near.rlike(AGAINST), 0.2).otherwise(0.0))
    if kind in ALWAYS:
        score = F.greatest(score, F.lit(MIN_SCORE))
    return F.round(F.least(score, F.lit(1.0)), 2)


# Running sums are taken in blocks, so that a text with very many matches
# costs far less than the square of their number.
_BLOCK = 256


def _before(lengths: Column, sums: Column, i: Column) -> Column:
    """Sum of the first ``i`` lengths; ``sums`` holds the sums of whole blocks."""
    total = lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y)
    block = F.floor(i / _BLOCK).cast("int")
    return total(F.slice(sums, F.lit(1), block)) + total(
        F.slice(lengths, block * _BLOCK + 1, i - block * _BLOCK))


def _spans(text: Column, kind: str) -> Column:
    """The confirmed spans of one kind, as structs ordered by start."""
    rank = F.lit(KINDS.index(kind))
    pattern = F.lit(PATTERNS[kind])

    def build(found: Column) -> Column:
        def placed(gaps: Column) -> Column:
            lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                                 lambda g, m: F.length(g) + F.length(m))
            return let(lengths, lambda ls: let(
                F.transform(F.sequence(F.lit(0), F.floor(F.size(ls) / _BLOCK).cast("int")),
                            lambda b: F.aggregate(F.slice(ls, b * _BLOCK + 1, F.lit(_BLOCK)),
                                                  F.lit(0), lambda x, y: x + y)),
                lambda sums: F.transform(found, lambda m, i: F.struct(
                    (_before(ls, sums, i) + F.length(F.get(gaps, i))).alias("start"),
                    rank.alias("rank"), F.lit(kind).alias("kind"), m.alias("text"),
                    _score(kind, F.get(gaps, i), F.get(gaps, i + 1)).alias("score")))))

        return let(F.split(text, PATTERNS[kind], -1), placed)

    spans = let(F.regexp_extract_all(text, pattern, F.lit(0)),
                lambda found: F.when(F.size(found) > 0, F.filter(
                    build(found), lambda s: _valid(kind, s["text"]) & (s["score"] >= MIN_SCORE))))
    return F.when(text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike("[0-9]"), spans)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii``: an array of (kind, start, end, score, text), in code points
    with the end exclusive, by start and then kind.

    Whole texts are searched; matches of one kind never overlap, those of
    different kinds may. Null and empty texts have an empty array. Repeated
    rows each get their own result. An input column ``pii`` is replaced.
    """
    docs = without(docs, "pii")
    t = F.coalesce(F.col(text), F.lit(""))
    found = [F.coalesce(_spans(t, k), F.array()) for k in KINDS]
    spans = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].cast("long").alias("start"),
        (s["start"] + F.length(s["text"])).cast("long").alias("end"),
        s["score"].alias("score"), s["text"].alias("text")))
    return docs.withColumn("pii", spans)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by its kind in angle brackets.

    Overlapping spans are replaced once, by the kind that starts first.
    """
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(F.col(text), (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        return F.when(s["start"] >= state["at"], F.struct(
            F.concat(state["out"], kept, F.lit("<"), s["kind"], F.lit(">")).alias("out"),
            s["end"].alias("at"))).otherwise(state)

    done = F.aggregate(F.col("pii"), start, step, lambda s: F.concat(
        s["out"], F.substring(F.col(text), (s["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    found = find_personal_data(docs, text)
    return found.withColumn(text, F.when(F.size("pii") > 0, done).otherwise(F.col(text))).drop("pii")
