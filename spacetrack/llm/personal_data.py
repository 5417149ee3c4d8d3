"""Personal data in texts: patterns propose spans, checksums confirm them, context decides.

Everything is a column expression over one row, so nothing is shuffled and no text
leaves the JVM.  Positions come from the lengths of the matches and of the texts
between them, since Spark's pattern functions return texts only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
NEARBY = 40  # characters before a match that are searched for words of its context


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def has_digits(value: Column, least: int, most: int) -> Column:
    return F.length(digits(value)).between(least, most)


def passes_luhn(value: Column) -> Column:
    """12 to 19 digits whose last one is the check digit of payment cards."""
    return F.when(has_digits(value, 12, 19), F.call_function("luhn_check", digits(value))).otherwise(False)


def passes_mod_97(value: Column) -> Column:
    """The check of international account numbers: letters are 10 to 35, the first four signs go last."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    value_of = F.transform(F.split(moved, ""), lambda c: F.when(
        c >= "A", F.ascii(c) - F.lit(55)).otherwise(F.ascii(c) - F.lit(48)))
    rest = F.aggregate(value_of, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


def is_address(value: Column) -> Column:
    """Four numbers of at most 255, with leading zeros or without."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    A match that passes ``valid`` scores ``score``, and 0.3 more if one of the ``context`` words stands
    shortly before it.  Patterns never try a start twice: repetitions are possessive,
    and a run is only tried from its first character.
    """
    name: str
    pattern: str
    score: float
    context: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)


# These four are reported wherever they are valid.
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7,
         "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, "ip|address|host|server", is_address),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|credit|payment|carte|karte|tarjeta", passes_luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|tel|call|mobile|fax", lambda v: has_digits(v, 9, 15)),
)
# These need their checksum or their context.
FURTHER_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", 0.6,
         "iban|account|konto|compte|cuenta", passes_mod_97),
    Kind("local_phone", r"(?<![A-Za-z0-9+.@-])\+?\(?[0-9][\x20().0-9-]+[0-9]", 0.3,
         "phone|tel|call|mobile|fax|handy|téléphone",
         lambda v: has_digits(v, 7, 11) & ~v.startswith("+") & ~v.rlike(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]")),
)


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, computed once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), lambda x: then(x)), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """The sum of every array element and all before it.

    Sums are taken within blocks of about the square root of the array's length, so
    even a text full of matches takes no quadratic time.
    """
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)

    def sums(values: Column) -> Column:
        return F.transform(values, lambda _, i: total(F.slice(values, F.lit(1), i + 1)))

    def cut(values: Column) -> Column:
        return let(F.ceil(F.sqrt(F.size(values))).cast("int"), lambda width: F.transform(
            F.sequence(F.lit(1), F.size(values), width), lambda at: F.slice(values, at, width)))

    def joined(blocks: Column) -> Column:
        return let(sums(F.transform(blocks, total)), lambda ends: F.flatten(F.transform(
            blocks, lambda block, i: let(F.get(ends, i) - total(block), lambda start: F.transform(
                sums(block), lambda x: x + start)))))

    return let(numbers, lambda values: let(cut(values), joined))


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """The valid spans of one kind: an array of ``start, rank, kind, end, score``.

    Matches are the leftmost ones that don't overlap; one that fails its check is dropped
    without another try within it.
    """
    def spans(found: Column) -> Column:
        ends = running_sums(F.transform(found["matches"], lambda m, i: (
            F.char_length(m) + F.char_length(F.get(found["between"], i))).cast("long")))
        return let(ends, lambda ends: F.filter(F.transform(found["matches"], lambda m, i: F.struct(
            (F.get(ends, i) - F.char_length(m)).alias("start"), F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"), F.get(ends, i).alias("end"),
            F.when(kind.valid(m), kind.score + F.when(F.lower(F.substring(F.get(found["between"], i), -NEARBY, NEARBY))
                                                      .rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0))
            .otherwise(0.0).alias("score"))), lambda span: span["score"] >= LEAST_SCORE))

    none = F.filter(F.array(F.struct(
        F.lit(0).cast("long").alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
        F.lit(0).cast("long").alias("end"), F.lit(0.0).alias("score"))), lambda _: F.lit(False))
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return let(matches, lambda matches: F.when(F.size(matches) == 0, none).otherwise(let(
        F.struct(matches.alias("matches"), F.split(text, kind.pattern, -1).alias("between")), spans)))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: every span by start, as ``start, rank, kind, end, score``.

    ``start`` and ``end`` (exclusive) count characters of the whole text.  Mail and network
    addresses, payment cards and international phone numbers (ranks 0 to 3) need no context;
    account numbers must pass their checksum, and other phone numbers need a word
    such as "phone" shortly before.  Spans of different kinds may overlap.  NULL and empty
    texts have none.  Repeated rows are kept, and an input column named ``personal_data`` is
    replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = [spans_of(whole, kind, rank) for rank, kind in enumerate(BASE_KINDS + FURTHER_KINDS)]
    return docs.withColumn("personal_data", F.array_sort(F.concat(*found)))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
