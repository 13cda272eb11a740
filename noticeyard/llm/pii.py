"""Finding and masking personal data in whole texts with native Spark expressions.

Regular expressions propose spans, checksums and range checks confirm them, and
words close by raise or lower a span's score.  Offsets count code points; ends
are exclusive.  A null text counts as empty and has no spans.

The expressions are written so that a text of any length is read in linear
time: quantifiers are possessive, and a run of letters is tried once, from its
start or from the end of the match before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,score:double>"
_FOUND = "array<struct<start:int,end:int,value:string,near:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """The Luhn checksum: from the right, every second digit is doubled and its digits are added."""
    total = F.aggregate(
        F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(0).alias("i")),
        lambda s, c: F.struct(
            (s["sum"] + F.when(s["i"] % 2 == 0, F.ascii(c) - 48).otherwise(
                (F.ascii(c) - 48) * 2 - F.when(c >= "5", 9).otherwise(0))).alias("sum"),
            (s["i"] + 1).alias("i")),
        lambda s: s["sum"])
    return total % 10 == 0


def mod97_valid(account: Column) -> Column:
    """The account-number checksum: first four characters moved to the end, letters as 10 to 35, modulo 97 is 1."""
    moved = F.concat(F.substring(account, 5, 100), F.substring(account, 1, 4))
    rest = F.aggregate(
        F.split(moved, ""), F.lit(0),
        lambda r, c: F.when(c <= "9", (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap test that a text must pass to be searched at all.
    ``score`` holds before context; ``near`` words within 40 characters add
    0.4.  Spans under the scanner's least score are dropped.
    """

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column] = field(default=lambda value: F.lit(True))
    score: float = 0.6
    near: str = ""


def _phone_valid(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _card_valid(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(13, 19), luhn_valid(digits)).otherwise(False)


def _ip_valid(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _account_valid(value: Column) -> Column:
    compact = F.replace(value, F.lit(" "), F.lit(""))
    return F.when(F.length(compact).between(15, 34), mod97_valid(compact)).otherwise(False)


#: Characters of an account number by country, as its bank-account standard prescribes.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_ACCOUNTS = "|".join(f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                     for length, codes in ACCOUNT_LENGTHS.items())

EMAIL = Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
             near=r"mail|contact|kontakt|correo")
IP = Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _ip_valid, near=r"\bip\b|host|server|address")
CARD = Kind("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){12}", _card_valid,
            near=r"card|visa|karte|carte|tarjeta")
PHONE = Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _phone_valid, near=r"phone|call|tel|mobil")
ACCOUNT = Kind("account", rf"(?<![A-Za-z0-9])(?:{_ACCOUNTS})(?![A-Za-z0-9])",
               r"[A-Z]{2}[0-9]{2}[ A-Z0-9]", _account_valid, score=0.5, near=r"iban|account|konto|compte|cuenta")
NATIONAL_ID = Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
                   score=0.2, near=r"ssn|social security|national id")
KINDS = (EMAIL, IP, CARD, PHONE, ACCOUNT, NATIONAL_ID)


def _place(steps: Column, block: int = 256) -> Column:
    """Turns gap lengths into offsets: within blocks first, then by each block's start, to keep appended arrays short."""
    found = F.array().cast(_FOUND)

    def within(part: Column) -> Column:
        return F.aggregate(part, F.struct(F.lit(0).alias("at"), found.alias("found")), lambda s, x: F.struct(
            (s["at"] + x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
            F.when(x["value"].isNull(), s["found"]).otherwise(F.concat(s["found"], F.array(F.struct(
                (s["at"] + x["gap"]).alias("start"), (s["at"] + x["gap"] + F.length(x["value"])).alias("end"),
                x["value"].alias("value"), x["near"].alias("near"))))).alias("found")))

    def moved(part: Column, by: Column) -> Column:
        return F.transform(part, lambda x: F.struct((x["start"] + by).alias("start"), (x["end"] + by).alias("end"),
                                                    x["value"].alias("value"), x["near"].alias("near")))

    parts = F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(block)),
                        lambda i: within(F.slice(steps, i, F.lit(block))))
    return F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_FOUND}>").alias("found")),
        lambda s, part: F.struct((s["at"] + part["at"]).alias("at"),
                                 F.concat(s["found"], F.array(moved(part["found"], s["at"]))).alias("found")),
        lambda s: F.flatten(s["found"]))


def find_spans(text: Column, kind: Kind, least_score: float = 0.5) -> Column:
    """All valid spans of one kind, leftmost first and without overlaps, as an array of ``SPAN``.

    The text between matches gives both the offsets and the context words.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.transform(F.split(text, kind.pattern, -1), lambda gap: F.struct(
        F.length(gap).alias("size"), F.left(gap, F.lit(40)).alias("head"), F.right(gap, F.lit(40)).alias("tail")))
    both = F.transform(F.array(gaps), lambda g: F.zip_with(g, F.slice(g, F.lit(2), F.size(g)), lambda a, b: F.struct(
        a["size"].alias("gap"), F.lower(F.concat_ws(" ", a["tail"], b["head"])).alias("near"))))
    steps = F.zip_with(F.element_at(both, 1), matches,
                       lambda g, m: F.struct(g["gap"].alias("gap"), g["near"].alias("near"), m.alias("value")))
    placed = F.element_at(F.transform(F.array(steps), lambda x: _place(x)), 1)
    scored = F.transform(
        F.filter(placed, lambda x: kind.valid(x["value"])),
        lambda x: F.struct(F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                           (F.lit(kind.score) + F.when(x["near"].rlike(kind.near), 0.4).otherwise(0.0)).alias("score")))
    return F.when(text.rlike(kind.hint), F.filter(scored, lambda x: x["score"] >= least_score)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def scan_pii(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS, into: str = "pii") -> DataFrame:
    """Adds ``into``: all spans of ``kinds``, by kind as listed and then by start.  Other columns stay."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(into, F.concat(*(find_spans(whole, kind) for kind in kinds)))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans share the first one's,
    the longest of those that start together."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], (-x["end"]).alias("back"), x["end"], x["kind"])))
    done = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["end"]).alias("at"),
            F.when(x["start"] < s["at"], s["out"]).otherwise(F.concat(
                s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("<"), F.upper(x["kind"]),
                F.lit(">"))).alias("out")),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def mask_documents(docs: DataFrame) -> DataFrame:
    """Documents with personal data masked in ``text`` and ``n_chars`` brought up to date; same columns and rows."""
    masked = scan_pii(docs, into="__pii").withColumn("text", mask(F.col("text"), F.col("__pii"))).drop("__pii")
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))) \
        if "n_chars" in docs.columns else masked


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(spans: Column, kind: Kind) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind.name)).cast("long")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the four basic kinds, a digest of their spans, and all spans as text."""
    basic = (EMAIL, IP, CARD, PHONE)
    found = scan_pii(docs.select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(_count(F.col("pii"), kind).alias(f"n_{kind.name}") for kind in basic),
        F.sha2(_joined(F.filter("pii", lambda x: x["kind"].isin(*(k.name for k in basic)))), 256).alias("base_sha256"),
        _joined(F.col("pii")).alias("spans"))
