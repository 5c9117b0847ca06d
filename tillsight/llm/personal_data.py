"""Find personal data: e-mail and IP addresses, card and phone numbers.

Some spans are certain by their form.  Beside those, generous patterns propose
everything that resembles them.  Boosted trees judge a proposal by its format
and the words before it.  They learn from certain spans, also in the disguises that
people write them in, and from numbers that are no personal data; what is
unclear teaches nothing.  Proposals whose calibrated probability is high enough
are added.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import let, spans
from tillsight.llm.boosting import BoostedScore

KINDS = ["email", "ip", "card", "phone"]
# Runs start where the character before is no part of them, or right after the last match.  With
# possessive quantifiers this finds the same spans as the plain forms, in linear time.
LOCAL = "A-Za-z0-9._%+-"
# Leading zeros go first, so nothing may be left of a zero; FORMS sees to it that there is a digit.
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
FORMS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "number": r"\+?\(?[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+",
    "mail": rf"(?<![{LOCAL}])[{LOCAL}]{{1,64}}+\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)*+",
}
CONTEXT_CHARS = 30
CONTEXT = "phone|tel|call|mobile|fax|contact|mail|card|visa|credit|account|address|server|host"
# A leading plus does not count, so a certain phone number also stands for the same one without it.
FEATURES = ["mail", "digits", "chars", "parts", "dots", "dashes", "spaces", "brackets", "context"]
# How people write the @ of an address, and the dots of its host, to hide it from programs.
DISGUISES = [(" [at] ", " [dot] "), ("[at]", "[dot]"), (" [at] ", "."), (" @ ", ".")]
# Dates and numbers with grouped thousands.
DATE_OR_AMOUNT = (r"^(?:(?:19|20)[0-9]{2}([.-])[0-9]{1,2}\1[0-9]{1,2}(?:\x20.*)?|[0-9]{1,2}([.-])[0-9]{1,2}\2(?:19|20)[0-9]{2}(?:\x20.*)?"
                  r"|[0-9]{1,3}(?:\.[0-9]{3}){2,})$")
# The trees learn from the proposals in about this many documents.
SAMPLE_DOCS = 20_000
MIN_PROBABILITY = 0.9


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the checksum of card numbers."""
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i))
    return total % 10 == 0


def is_certain(kind: str, found: Column) -> Column:
    """Whether a match of a kind's form is valid: byte values, number of digits, checksum."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return found.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    digits = F.regexp_replace(found, "[^0-9]+", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return let(digits, lambda d: F.when(F.length(d).between(13, 19), luhn(d)).otherwise(F.lit(False)))


def certain_spans(text: Column, kind: str) -> Column:
    return F.filter(spans(text, FORMS[kind]), lambda s: is_certain(kind, s["found"]))


def described(text: Column, found: Column, mail: int) -> Column:
    """Spans of ``text`` with their features, and what their form tells for sure.

    ``certain`` spans are personal data and ``foreign`` ones are none: numbers too
    long for a phone that fail the checksum of cards, dates, amounts, short
    unbroken numbers without a word like "phone" before them, and addresses
    without a domain.  ``card`` numbers pass the checksum.
    """
    def one(s: Column) -> Column:
        whole = s["found"]
        body = F.ltrim(whole, F.lit("+"))
        before = F.lower(F.substring(text, F.greatest(F.lit(1), s["start"] - CONTEXT_CHARS + 1).cast("int"),
                                     F.least(F.lit(CONTEXT_CHARS), s["start"]).cast("int")))
        forms = {k: whole.rlike(f"^{FORMS[k]}$") & is_certain(k, whole) for k in KINDS}
        counts = {"digits": "0-9", "dots": ".", "dashes": r"\-", "spaces": r"\x20", "brackets": r"()\[\]"}
        values = {k: F.length(F.regexp_replace(body, f"[^{chars}]+", "")) for k, chars in counts.items()}
        values |= {"mail": F.lit(mail), "chars": F.length(body), "context": before.rlike(CONTEXT).cast("int"),
                   "parts": F.size(F.split(body, "[^A-Za-z0-9]+"))}
        card = F.lit(False) if mail else is_certain("card", whole)
        if mail:
            foreign = ~whole.rlike(r"(?:@|at[)\]]).*(?:\.|[(\[]dot[)\]])")
        else:
            short = (values["digits"] < 9) & body.rlike("^[0-9]+$") & (values["context"] == 0)
            foreign = short | ((values["digits"] > 15) & ~card) | body.rlike(DATE_OR_AMOUNT)
        return F.struct(
            s["start"].alias("start"), s["end"].alias("end"), reduce(or_, forms.values()).alias("certain"), forms["ip"].alias("ip"),
            foreign.alias("foreign"), card.alias("card"), *[values[f].cast("double").alias(f) for f in FEATURES])

    return F.transform(found, one)


def proposals(text: Column) -> Column:
    """Everything that resembles personal data, described."""
    return F.concat(described(text, spans(text, PROPOSED["number"]), 0), described(text, spans(text, PROPOSED["mail"]), 1))


def disguised(text: Column) -> Column:
    """The certain e-mail addresses of a text, described as if they were written in each of the disguises."""
    def rewritten(s: Column) -> Column:
        return F.array(*[F.struct(s["start"].alias("start"), s["end"].alias("end"), F.regexp_replace(
            F.regexp_replace(s["found"], r"\.(?=[^@]*$)", dot), "@", at).alias("found")) for at, dot in DISGUISES])

    return described(text, F.flatten(F.transform(certain_spans(text, "email"), rewritten)), 1)


def fit_judge(docs: DataFrame) -> BoostedScore:
    """Trees that tell personal data from other things by format and context, on a bounded sample of documents."""
    share = min(1.0, SAMPLE_DOCS / max(1, docs.count()))
    sampled = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))

    def examples(found: Column, label: Column) -> DataFrame:
        return sampled.select("doc_id", F.explode(found).alias("p")).select("doc_id", "p.*").withColumn("personal", label)

    text = F.coalesce("text", F.lit(""))
    # IP addresses have no other way of writing to learn.
    plain = examples(proposals(text), F.col("certain")).where("not ip and (certain or foreign)")
    rows = plain.union(examples(disguised(text), F.lit(True)))
    return BoostedScore(rows, FEATURES, "personal", F.struct("doc_id", "start"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``certain`` and ``added`` of every row of ``docs`` (``doc_id``, ``text``).

    Both are arrays of ``kind``, ``start``, ``end`` in code points, by kind as
    in ``KINDS`` and then by start.  A null text counts as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    judge = fit_judge(docs)
    least = judge.margin_for(MIN_PROBABILITY)
    text = F.col("text")

    def listed(found: Column, kind: Column) -> Column:
        return F.transform(found, lambda s: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    certain = F.concat(*[listed(certain_spans(text, kind), F.lit(kind)) for kind in KINDS])
    likely = F.filter(proposals(text), lambda p: ~p["certain"] & ~p["foreign"] & (judge.margin({f: p[f] for f in FEATURES}) >= least))
    kinds = {"email": lambda p: p["mail"] == 1, "card": lambda p: p["card"],
             "phone": lambda p: (p["mail"] == 0) & ~p["card"]}
    added = let(likely, lambda found: F.concat(*[listed(F.filter(found, test), F.lit(kind)) for kind, test in kinds.items()]))
    return docs.select("doc_id", certain.alias("certain"), added.alias("added"))


def as_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
