"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything is a Spark SQL expression.  For each kind a regular expression
splits the text, so that matches and the gaps between them give every span's
place without looking at the text again.  Base kinds (email, ip, card, phone)
stand once their check passes; further kinds (bank account, social security
number, card among other numbers) also need a score that nearby words raise or
lower.  An account number's check is strong enough to outweigh any word.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before and after a match in which context words count.
CONTEXT = 48
# Score from which a span of a further kind is kept.
THRESHOLD = 0.5
# Numbers are summed in parts of this size, so long lists stay linear.
PART = 256


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def mod97_valid(code: Column) -> Column:
    """Whether an account number (country, check digits, account) leaves 1 when divided by 97."""
    moved = F.split(F.concat(F.substring(code, 5, 64), F.substring(code, 1, 4)), "")

    def step(rest: Column, c: Column) -> Column:
        letter = c.rlike("[A-Z]")
        value = F.when(letter, F.ascii(c) - 55).otherwise(F.coalesce(c.try_cast("int"), F.lit(0)))
        return (rest * F.when(letter, 100).otherwise(10) + value) % 97

    return F.aggregate(moved, F.lit(0), step) == 1


def _ip_valid(match: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{part}(\.{part}){{3}}$")


def _card_valid(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(12, 19) & luhn_valid(F.substring(digits, 1, 19))


# Characters of an account number, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers without spaces, or in groups of four.

    Capitals may follow a number in groups, so its country says where it ends.
    """
    grouped = [
        rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (f" [A-Z0-9]{{{length % 4}}}" if length % 4 else "")
        for length, countries in ACCOUNT_LENGTHS.items()
    ]
    other = "[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?"
    return rf"(?<![A-Za-z0-9])(?:[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}}|{'|'.join(grouped)}|{other})(?![A-Za-z0-9])"


# A card number in its usual groups, or in one piece.
_CARD_NUMBER = "(?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5}|[0-9]{13,19})"


def _account_valid(match: Column) -> Column:
    code = F.replace(match, F.lit(" "), F.lit(""))
    return F.length(code).between(15, 34) & mod97_valid(code)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` never matches across lines or backtracks over a long run.
    ``hint`` is a cheap test that a text may hold a match at all.
    """

    name: str
    pattern: str
    hint: str
    valid: object
    base: bool = True
    prior: float = 0.8
    raises: str = ""
    lowers: str = field(default="version|serial|order|invoice")


# A local part starts where its run of characters starts, or where the last match ended.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), prior=0.9, raises="mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", _ip_valid, prior=0.6, raises="address|host|server|ip"),
    Kind("card", r"[0-9]++(?:[ -][0-9]++)*+", "[0-9]", _card_valid, prior=0.7, raises="card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), prior=0.7, raises="phone|call|tel|mobile"),
    Kind("iban", _account_pattern(), "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11}| [A-Z0-9]{4} [A-Z0-9]{4})", _account_valid,
         base=False, prior=0.9, raises="iban|account|bank|transfer"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "[0-9]{3}-[0-9]{2}-[0-9]{4}",
         lambda m: F.lit(True), base=False, prior=0.3, raises="ssn|social security|taxpayer"),
    # ``card`` takes a row of numbers as one; this finds the card number in it.
    Kind("paycard", f"(?<=[0-9][ -]){_CARD_NUMBER}(?![0-9])|(?<![0-9]){_CARD_NUMBER}(?=[ -][0-9])", "[0-9][ -][0-9]{4}|[0-9]{4}[ -][0-9]",
         _card_valid, base=False, prior=0.7, raises="card|visa|credit|pay", lowers="version|serial"),
)


def _sums(values: Column) -> Column:
    """0 and the running totals of an array."""
    return F.aggregate(values, F.array(F.lit(0)), lambda acc, v: F.concat(acc, F.array(F.element_at(acc, -1) + v)))


def _starts(judged: Column) -> Column:
    """Where each (gap, match) pair begins: the length of all pairs before it, in two levels."""
    parts = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(judged), F.lit(1)), F.lit(PART)),
        lambda i: F.transform(F.slice(judged, i, PART), lambda m: m["gap"] + m["size"]),
    )
    bases = _sums(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda a, v: a + v)))
    within = lambda part, base: F.transform(F.slice(_sums(part), 1, F.size(part)), lambda v: v + base)
    return F.flatten(F.zip_with(parts, F.slice(bases, 1, F.size(parts)), within))


def _cut(text: Column, kind: Kind) -> Column:
    """Gaps and matches of a kind: (gap, match) pairs, the last one with a null match."""
    found = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match"))
    rest = F.array(F.struct(text.alias("gap"), F.lit(None).cast("string").alias("match")))
    return F.when(text.rlike(kind.hint), found).otherwise(rest)


def _score(kind: Kind, before: Column, after: Column) -> Column:
    """Prior, plus 0.3 for a word that goes with the kind nearby, less 0.3 for one that speaks against it."""
    near = F.lower(F.concat(F.right(before, F.lit(CONTEXT)), F.lit(" "), F.coalesce(F.left(after, F.lit(CONTEXT)), F.lit(""))))
    return F.round(F.least(F.lit(1.0), F.lit(kind.prior) + F.when(near.rlike(rf"\b(?:{kind.raises})"), 0.3).otherwise(0.0))
                   - F.when(near.rlike(rf"\b(?:{kind.lowers})"), 0.3).otherwise(0.0), 2)


def _accepted(kind: Kind, cut: Column) -> Column:
    """Matches of a cut with whether they stand and their score."""
    def judge(pair: Column, i: Column) -> Column:
        score = _score(kind, pair["gap"], F.get(cut, i + 1)["gap"])
        valid = pair["match"].isNotNull() & kind.valid(pair["match"])
        return F.struct(valid & (F.lit(kind.base) | (score >= THRESHOLD)), score)
    return F.when(F.size(cut) > 1, F.transform(cut, lambda p, i: F.struct(
        F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["match"]), F.lit(0)).alias("size"), judge(p, i).alias("verdict"))))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The table with a column ``findings``: (start, rank, kind, end, score), by start and then kind.

    Places are code points from 0, ``end`` is exclusive.  Matches are leftmost
    and don't overlap within a kind; kinds may overlap each other.  A null or
    empty text has no findings.  Other columns stay; ``findings`` is replaced
    if the table has one.
    """
    names = [f"__{k.name}" for k in KINDS]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    cuts = docs.select("*", *(_cut(text, k).alias(n) for k, n in zip(KINDS, names)))
    judged = cuts.withColumns({n: _accepted(k, F.col(n)) for k, n in zip(KINDS, names)})
    placed = judged.withColumns({
        f"{n}_at": F.when(F.col(n).isNotNull(), _starts(F.col(n))) for n in names
    })

    def spans(rank: int, kind: Kind, name: str) -> Column:
        stands = F.zip_with(name, f"{name}_at", lambda m, at: F.when(m["verdict"]["col1"], F.struct(
            (at + m["gap"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
            (at + m["gap"] + m["size"]).alias("end"), m["verdict"]["col2"].alias("score"))))
        none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,score:double>>")
        return F.coalesce(F.filter(stands, lambda s: s.isNotNull()), none)

    found = F.array_sort(F.concat(*(spans(i, k, n) for i, (k, n) in enumerate(zip(KINDS, names)))))
    return placed.withColumn("findings", found).drop(*names, *(f"{n}_at" for n in names))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The table with every finding in the text replaced by its kind, as ``<EMAIL>``.

    Kinds are masked one after another, so where two overlap the later one
    sees what the earlier left.  Null texts stay null, other columns as they are.
    """
    out = docs
    for kind in KINDS:
        out = out.withColumn("__cut", F.when(F.col(text_col).rlike(kind.hint), _cut(F.col(text_col), kind)))
        out = out.withColumn("__stands", _accepted(kind, F.col("__cut")))
        pieces = F.zip_with("__cut", "__stands", lambda p, m: F.concat(
            p["gap"], F.when(m["verdict"]["col1"], F.lit(f"<{kind.name.upper()}>")).otherwise(F.coalesce(p["match"], F.lit("")))))
        out = out.withColumn(text_col, F.when(F.col("__stands").isNotNull(), F.concat_ws("", pieces)).otherwise(F.col(text_col)))
        out = out.drop("__cut", "__stands")
    return out


def findings_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))))
