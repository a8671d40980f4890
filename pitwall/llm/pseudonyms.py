"""Personal data replaced by keyed pseudonyms of the same format, with SQL functions only.

Numbers and dates that pass their check (a card's Luhn sum, an address's
octets, a calendar day) go through a Feistel network over exactly the values of
their format: the result is valid again, different values stay different, and
equal values get equal pseudonyms in every document.  Only dates written month
first can meet the pseudonym of one written day first.  E-mail addresses and
access secrets, which have no such range, become keyed digests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.shared import read_table

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

#: What a match can be, each anchored by what may not stand beside it.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|[0-9a-f]{40}|[0-9a-f]{32}|[0-9a-f]{64})(?![A-Za-z0-9])",
    "address": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",
    "date": r"(?<![\w.-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])|" + "|".join(
        rf"(?<![\w./-])(?:0?[1-9]|[12]\d|3[01]){sep}(?:0?[1-9]|[12]\d|3[01]){sep}(?:19|20)\d\d(?![\w/-]|\.\d)" for sep in ("/", r"\.", "-")
    ),
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])|(?<![\w+])\+\d(?:[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d){7,14}(?!\w)",
}
#: A whole row of digit groups; a card may be any run of them.  It ends before a value of another kind.
_GROUP = r"\d++(?![A-Za-z_]|\.\d|-(?!\d))"
PATTERNS["card"] = rf"(?<![\w.-])(?=\d(?:[ -]?\d){{12}}){_GROUP}(?:[ -](?!{'|'.join(PATTERNS[k] for k in ('date', 'ssn', 'phone'))}){_GROUP})*+"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Only texts with one of these can hold a match; some secrets have no digit.
HINT = r"[0-9@]|AKIA|gh[pousr]_|[a-f]{32}"
ROUNDS = 8


def _keyed(key: str, *parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p if isinstance(p, Column) else F.lit(p) for p in parts], F.lit(key)), 256)


def feistel(value: Column, high: Column, low: Column, key: str, label: str) -> Column:
    """Permute ``value``, a long from 0 to ``high * low - 1``, within that range.

    The value is a pair of digits in the radixes ``high`` and ``low``; each round
    adds to one of them a keyed digest of the other.
    """
    pair = F.array((value - value % low) / low, value % low)
    pair = F.transform(pair, lambda x: x.cast("long"))

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        other = F.when(even, state[1]).otherwise(state[0])
        digest = F.conv(F.substring(_keyed(key, label, i.cast("string"), other.cast("string")), 1, 13), 16, 10).cast("long")
        return F.when(even, F.array(F.pmod(state[0] + digest, high), state[1])).otherwise(
            F.array(state[0], F.pmod(state[1] + digest, low))
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), pair, turn, lambda s: s[0] * low + s[1])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")


def permute_digits(digits: Column, key: str, label: str) -> Column:
    """Permute a string of 2 to 18 digits among those of its length."""
    n = F.length(digits)
    low = (n / 2).cast("int")
    return F.lpad(feistel(digits.cast("long"), _power(n - low), _power(low), key, label).cast("string"), n, F.lit("0"))


def luhn_digit(digits: Column) -> Column:
    """The check digit that belongs behind ``digits``."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, (d.cast("int") * 2).cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")),
    )
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, d: a + d), F.lit(10)).cast("string")


def _into_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``; all else stays."""
    return F.array_join(
        F.transform(
            F.split(value, ""),
            lambda c, i: F.when(c.rlike(r"^\d$"), F.substring(digits, F.length(_digits(F.substring(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c),
        ),
        "",
    )


def _month_first(value: Column) -> Column:
    """Whether a date that ends in its year can only be month/day/year."""
    return F.regexp_extract(value, r"^\d+\D(\d+)", 1).cast("int") > 12


def _date(value: Column) -> Column:
    """The day that a match of the date pattern names; null if the calendar has none."""
    parts = F.split(value, r"\D")
    day, month = F.when(_month_first(value), parts[1]).otherwise(parts[0]), F.when(_month_first(value), parts[0]).otherwise(parts[1])
    return F.try_to_date(F.when(F.length(parts[0]) == 4, value).otherwise(F.concat_ws("-", parts[2], F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))), "yyyy-MM-dd")


def _like(value: Column, date: Column) -> Column:
    """``date`` in the order, with the separator and the leading zeros of ``value``."""
    plain = value.rlike(r"^\d\D|^\d+\D\d\D")
    day, month = (F.when(plain, F.date_format(date, x)).otherwise(F.date_format(date, x + x)) for x in "dM")
    parts = F.when(_month_first(value), F.array(month, day)).otherwise(F.array(day, month))
    turned = F.concat(parts[0], F.regexp_extract(value, r"\D", 0), parts[1], F.regexp_extract(value, r"\D", 0), F.date_format(date, "yyyy"))
    return F.when(value.rlike(r"^\d{4}"), F.date_format(date, "yyyy-MM-dd")).otherwise(turned)


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & (luhn_digit(F.left(digits, F.length(digits) - 1)) == F.right(digits, F.lit(1)))


def _new_card(value: Column, key: str) -> Column:
    digits = _digits(value)
    card = permute_digits(F.left(digits, F.length(digits) - 1), key, "card")
    return _into_format(value, F.concat(card, luhn_digit(card)))


def replace_cards(value: Column, key: str) -> Column:
    """A struct (new, count) for a row of digit groups: ``value`` with its cards replaced, and their number.

    The whole row is tried first, then the runs of groups inside it: those that start like a
    card, then longer ones, go first.  Groups of one or two digits are part of no such run:
    cards are not written so, and in a list of small numbers some run nearly always passes by chance.
    """
    runs = [F.regexp_extract_all(value, F.lit(rf"(?<!\d)(?=(\d{{3,19}}(?:[ -]\d{{3,16}}){{{n}}})(?!\d))"), F.lit(1)) for n in range(6)]
    passed = F.filter(F.array_distinct(F.concat(*runs)), _is_card)
    ranked = F.array_sort(F.transform(passed, lambda r: F.struct((~r.rlike("^[2-6]")).alias("odd"), (-F.length(_digits(r))).alias("size"), r.alias("run"))))

    def swap(state: Column, card: Column) -> Column:
        without = F.replace(state["new"], card["run"], F.lit(""))
        times = ((F.length(state["new"]) - F.length(without)) / F.length(card["run"])).cast("int")
        return F.when(times > 0, F.struct(F.replace(state["new"], card["run"], _new_card(card["run"], key)).alias("new"), (state["count"] + times).alias("count"))).otherwise(state)

    return F.when(_is_card(value), F.struct(_new_card(value, key).alias("new"), F.lit(1).alias("count"))).otherwise(
        F.aggregate(ranked, F.struct(value.alias("new"), F.lit(0).alias("count")), swap)
    )


def pseudonym(value: Column, key: str) -> Column:
    """A struct (new, count) for one match of :data:`ANY`: its replacement, and how many values that replaces.

    What fails its check stays as it is.
    """
    digits = _digits(value)
    code = F.length(F.regexp_extract(value, r"^\+(\d{1,3})\D", 1))
    own = F.right(digits, F.when(code > 0, F.length(digits) - code).otherwise(F.least(F.length(digits), F.lit(10))))  # a phone number without its country code
    octets = F.split(value, r"\.")
    number = reduce(lambda a, b: a * 256 + b, [octets[i].cast("long") for i in range(4)])
    address = feistel(number, F.lit(65536), F.lit(65536), key, "address")
    span = 270 * 270  # days in a window of about 200 years, within which dates are permuted
    day = F.unix_date(_date(value)) + 25567
    moved = feistel(F.pmod(day, F.lit(span)).cast("long"), F.lit(270), F.lit(270), key, "date") + day - F.pmod(day, F.lit(span))
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    new = (
        F.when(is_a("email"), F.concat(F.lit("p"), F.left(_keyed(key, "user", F.lower(value)), F.lit(12)), F.lit("@m"), F.left(_keyed(key, "domain", F.lower(F.substring_index(value, "@", -1))), F.lit(8)), F.lit(".example")))
        .when(is_a("secret"), F.concat(F.lit("[secret-"), F.left(_keyed(key, "secret", value), F.lit(12)), F.lit("]")))
        .when(is_a("address"), F.concat_ws(".", *[(F.shiftright(address, s) % 256).cast("string") for s in (24, 16, 8, 0)]))
        .when(is_a("date"), F.coalesce(_like(value, F.date_from_unix_date((moved - 25567).cast("int"))), value))
        .when(
            is_a("ssn") | is_a("phone"),
            _into_format(value, F.concat(F.left(digits, F.length(digits) - F.length(own)), permute_digits(own, key, "number"))),
        )
    )
    return F.coalesce(F.transform(F.array(new), lambda n: F.when(n.isNotNull(), F.struct(n.alias("new"), (n != value).cast("int").alias("count"))))[0], replace_cards(value, key))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced; all other columns stay.

    A new column ``n_replaced`` (long; it takes the place of one of that name)
    counts the replaced values.  A null text stays null and an empty one empty,
    both with 0; equal rows stay equal; an empty table stays empty.
    """
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    swapped = F.transform(found, lambda v: pseudonym(v, key))
    work = documents.withColumn("n_replaced", F.when(F.col("text").rlike(HINT), swapped))
    changed = F.aggregate("n_replaced", F.lit(0), lambda n, x: n + x["count"])
    text = F.array_join(
        F.zip_with(F.split("text", ANY, -1), "n_replaced", lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit("")))), ""
    )
    return work.withColumns(
        {
            "text": F.when(F.size("n_replaced") > 0, text).otherwise(F.col("text")),
            "n_replaced": F.when(F.size("n_replaced") > 0, changed).otherwise(0).cast("long"),
        }
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced, under a key for trial use; pass your own to ``pseudonymise``."""
    return pseudonymise(read_table(spark, tables_dir, "documents"), key="trial key")
