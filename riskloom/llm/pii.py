"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a Spark SQL expression. ``regexp_extract_all`` gives a pattern's
matches and ``split`` the text between them, so positions follow from lengths.
Context words count on either side of a match, also beyond other matches.

The patterns are possessive and start only where a run of their characters
starts (or where the last match ended), so a long run costs one pass over it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
MIN_SCORE = 0.5


def _run_of(chars: str) -> str:
    return rf"(?:\G|(?<![{chars}]))[{chars}]++"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Luhn checksum of a string of digits."""
    total = F.aggregate(
        F.split(F.reverse(digits), ""),
        F.struct(F.lit(0).alias("sum"), F.lit(False).alias("double")),
        lambda acc, d: F.struct(
            (acc["sum"] + F.when(acc["double"], F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                                             d.cast("int") + 1)).otherwise(d.cast("int"))).alias("sum"),
            (~acc["double"]).alias("double"),
        ),
    )
    return total["sum"] % 10 == 0


def mod97_valid(account: Column) -> Column:
    """ISO 13616 checksum: the first four characters moved to the end, letters as 10 to 35, remainder 1 by 97."""
    compact = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))
    return F.aggregate(
        F.split(moved, ""), F.lit(0),
        lambda acc, c: F.when(c.between("0", "9"), (acc * 10 + c.cast("int")) % 97)
        .otherwise((acc * 100 + F.ascii(c) - 55) % 97),
    ) == 1


def _small_parts(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        F.split(address, r"\."), lambda p: F.right(p, F.lit(3)).cast("int") <= 255)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``score`` holds for a valid match; a word nearby that begins with one of ``context`` adds 0.3. Kinds
    scored ``MIN_SCORE`` or more are reported wherever they are valid.
    ``needs`` is a plain string without which a text can't hold a match.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    needs: str = ""


KINDS = (
    Kind("email", _run_of("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "e-?mail|mail|contact", needs="@"),
    Kind("ip", _run_of("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.6, r"ip\b|address|host|server"),
    Kind("card", r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9]){12,}+",
         lambda m: F.length(_digits(m)).between(13, 19) & luhn_valid(F.right(_digits(m), F.lit(19))),
         0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15),
         0.6, "(?:cell|smart)?phone|call|tel|mobile", needs="+"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", mod97_valid, 0.6,
         r"iban|account|bank"),
    Kind("local_phone", r"(?<![0-9+(] ?)\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", lambda m: F.lit(True),
         0.3, "(?:cell|smart)?phone|call|tel|mobile"),
)


def _around(text: Column, start: Column, end: Column) -> Column:
    """The ``CONTEXT_CHARS`` characters before and after a span, in two lines."""
    before = F.greatest(start - CONTEXT_CHARS, F.lit(0))
    return F.concat(F.substring(text, before + 1, start - before), F.lit("\n"),
                    F.substring(text, end + 1, F.lit(CONTEXT_CHARS)))


def _spans(text: Column, kind: Kind) -> Column:
    """Array of (kind, start, end, score) of the valid matches that score enough; ends are exclusive."""
    pattern = F.lit(kind.pattern)
    holds = F.contains(text, F.lit(kind.needs)) if kind.needs else F.rlike(text, F.lit("[0-9]"))
    gaps = F.when(holds, F.split(text, kind.pattern, -1))  # one more than there are matches
    matches = F.when(holds, F.regexp_extract_all(text, pattern, F.lit(0)))
    ends = F.aggregate(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0))),
        F.array().cast("array<int>"),
        lambda acc, n: F.array_append(acc, n + F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0))),
    )
    placed = F.arrays_zip(matches.alias("match"), ends.alias("end"))
    valid = F.filter(placed, lambda s: s["match"].isNotNull() & kind.valid(s["match"]))
    scored = F.transform(valid, lambda s: F.struct(
        F.lit(kind.name).alias("kind"), (s["end"] - F.length(s["match"])).alias("start"), s["end"].alias("end"),
        (F.lit(kind.score)
         + F.when(F.rlike(F.lower(_around(text, s["end"] - F.length(s["match"]), s["end"])),
                          F.lit(rf"\b(?:{kind.context})")), 0.3).otherwise(0.0)
         ).alias("score"),
    ))
    return F.coalesce(F.filter(scored, lambda s: s["score"] >= MIN_SCORE),
                      F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(df: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``pii``: spans (kind, start, end, score) by kind as listed, then start, in code points.

    Matches of one kind don't overlap; those of different kinds may. A null or
    empty text has none. Rows map one to one and nothing is shuffled; a column
    named ``pii`` is replaced.
    """
    found = {f"__pii_{k.name}": _spans(F.col(text), k) for k in kinds}
    return df.withColumns(found).withColumn("pii", F.concat(*found)).drop(*found)


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of ``pii`` in the text by its kind in brackets; of overlapping spans, the first counts."""
    source = F.col(text)
    ordered = F.array_sort(F.transform("pii", lambda s: F.struct(s["start"], -s["end"], s["kind"])))
    masked = F.aggregate(
        ordered, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda acc, s: F.when(s["start"] < acc["at"], acc).otherwise(F.struct(
            F.concat(acc["text"], F.substring(source, acc["at"] + 1, s["start"] - acc["at"]),
                     F.lit("["), s["kind"], F.lit("]")).alias("text"),
            (-s["col2"]).alias("at"))),
        lambda acc: F.concat(acc["text"], F.substring(source, acc["at"] + 1, F.length(source))),
    )
    return df.withColumn(text, F.when(F.size("pii") > 0, masked).otherwise(source))
