"""Format-preserving pseudonyms for personal values in texts, in DataFrame expressions only.

Card, phone and social security numbers, IPv4 addresses, dates, e-mail
addresses and access keys are recognised and, where a format can be checked,
validated.  A keyed Feistel network then permutes each value within its own
format: digits stay digits, letters stay letters, separators stay in place, a
card number keeps a right check digit and a date stays a date.  The same key
maps equal values to equal pseudonyms in every document.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.llm.common import table

#: Session setting that holds the secret key; without it every call draws a fresh one.
KEY_SETTING = "spark.scanpanel.pseudonym.key"
#: Feistel rounds; an even number, so both halves end in their own place.
ROUNDS = 8

EMAIL = r"[A-Za-z0-9_][A-Za-z0-9_.+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
ISO_DATE = r"\d{4}-\d{2}-\d{2}(?![\w-])"
DOTTED_DATE = r"\d{2}\.\d{2}\.\d{4}(?![\w]|\.\d)"
SLASHED_DATE = r"\d{2}/\d{2}/\d{4}(?![\w/])"
SOCIAL = r"\d{3}-\d{2}-\d{4}(?![\w-])"
#: Card numbers in their usual groups or unbroken; a further number may follow.
GROUPED_CARDS = (r"\d{4}(?:[ -]\d{4}){3}(?!\w)", r"\d{4}[ -]\d{6}[ -]\d{4,5}(?!\w)", r"\d{13,19}(?!\w)", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}(?!\w)")
#: Phone numbers that stand out among other numbers.
PLAIN_PHONE = r"(?:\d{3}[ .-]\d{3}[ .-]\d{4}|\d{2,4}(?:-\d{3,4}){2})(?![\w-])"
#: A digit of a number in any other groups, which ends where a clearer value begins.
NEXT_DIGIT = r"(?:\d|[ -](?!" + "|".join((ISO_DATE, SOCIAL, PLAIN_PHONE, *GROUPED_CARDS)) + r")\d)"
LOOSE_CARDS = tuple(rf"(?!{PLAIN_PHONE})\d{NEXT_DIGIT}{end}" for end in (r"{12,18}(?![ -]?\w)", r"{15}(?![\w-])"))
#: Where a card number may begin, also after another number and a hyphen.
CARD_START = rf"(?<![\w.+@])(?<!\D-)(?!{EMAIL}|{ISO_DATE}|{SOCIAL})(?=\d(?:[ -]?\d){{12}})"
#: Noncharacters, which texts do not use, set before card numbers of 13 to 19 digits with a right check digit.
MARKS = "".join(map(chr, range(0xFDD0, 0xFDD7)))
CARD = "(?:" + "|".join(rf"{mark}\d(?:[ -]?[{MARKS}]?\d){{{n}}}" for n, mark in enumerate(MARKS, 12)) + ")"
#: Other long numbers, which stay as they are.
NUMBER = rf"\d{NEXT_DIGIT}{{12,18}}(?![\w-])"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\w-])|\+\d(?:[ .-]?\d){7,13}(?![\w-])"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}(?!\w)"
#: Any of the formats, where no word, number or address runs on from before.
VALUE = rf"{CARD}|(?<![\w.+@-])(?:" + "|".join(
    (EMAIL, ISO_DATE, DOTTED_DATE, SLASHED_DATE, ADDRESS, SOCIAL, PLAIN_PHONE, NUMBER, rf"(?!\d+ {PLAIN_PHONE})(?:{PHONE})", ACCESS_KEY)
) + ")"

#: Dates are permuted among the 270 x 271 days from this one on (to the year 2100).
FIRST_DAY = "1900-01-01"
DAY_HALVES = (270, 271)


def _digest_number(key: Column, *parts: Column) -> Column:
    """A keyed number below 2**60 made of the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", key, *(p.cast("string") for p in parts)), 256), 1, 15), 16, 10).cast("bigint")


def _numeric_feistel(key: Column, kind: str, high: Column, low: Column, sizes: tuple[int, int]) -> Column:
    """Permute pairs (high, low) with high < sizes[0] and low < sizes[1]; returns the struct (a, b)."""

    def turn(acc: Column, i: Column) -> Column:
        a = F.pmod(acc["a"] + _digest_number(key, F.lit(kind), i, acc["b"]), F.lit(sizes[0]))
        return F.struct(a.alias("a"), F.pmod(acc["b"] + _digest_number(key, F.lit(kind), -i, a), F.lit(sizes[1])).alias("b"))

    start = F.struct(high.cast("bigint").alias("a"), low.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn)


def _shifted(text: Column, stream: Column) -> Column:
    """Move every digit and letter of a text within its own class by a byte of the hexadecimal stream."""

    def move(c: Column, i: Column) -> Column:
        step = F.conv(F.substring(stream, i * 2 + 1, F.lit(2)), 16, 10).cast("int")
        within = lambda base, size: F.char(F.lit(base) + F.pmod(F.ascii(c) - base + step, F.lit(size)))
        return F.when(c.rlike("[0-9]"), within(48, 10)).when(c.rlike("[a-z]"), within(97, 26)).when(c.rlike("[A-Z]"), within(65, 26)).otherwise(c)

    return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), move), "")


def _text_feistel(key: Column, kind: str, text: Column) -> Column:
    """Permute a text of up to 128 digits and letters among all texts of the same pattern of classes."""

    def turn(acc: Column, i: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", key, F.lit(kind), i.cast("string"), acc["b"]), 512)
        return F.struct(acc["b"].alias("a"), _shifted(acc["a"], stream).alias("b"))

    half = (F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    done = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return F.concat(done["a"], done["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _in_layout(value: Column, digits: Column) -> Column:
    """Put new digits in the places of a value's own digits."""
    places = F.split(F.regexp_replace(value, "[0-9]", "0"), "0", -1)
    fresh = F.filter(F.split(digits, ""), lambda c: c != "")
    return F.array_join(F.zip_with(places, fresh, lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def _check_sum(digits: Column) -> Column:
    """Luhn sum of the digits before a check digit."""
    turned = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    value = lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int"))
    return F.aggregate(F.transform(turned, value), F.lit(0), lambda total, x: total + x)


def _check_digit(digits: Column) -> Column:
    return F.pmod(-_check_sum(digits), F.lit(10)).cast("string")


def _has_check_digit(digits: Column) -> Column:
    return _check_digit(F.substring(digits, F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1)


def _with_marked_cards(text: Column) -> Column:
    """The text with a mark before each card number, which tells its length.

    Only the check digit tells a card number from the numbers beside it, so
    every place where one may begin is tried, in the usual groups first.
    """

    def mark(ahead: Column) -> Column:
        forms = F.array(*(F.regexp_extract(ahead, f"^(?:{form})", 0) for form in GROUPED_CARDS + LOOSE_CARDS))
        valid = F.filter(F.transform(forms, _digits), lambda digits: (digits != "") & _has_check_digit(digits))
        # After a year or the like, four groups may pass by chance when the card begins with the second.
        later = _digits(F.regexp_extract(ahead, r"^(?:[01789]\d|2[0189])\d\d[ -]([2-6]\d{3}(?:[ -]\d{4}){3})(?!\w)", 1))
        found = F.when((later != "") & _has_check_digit(later), F.lit(None)).otherwise(F.get(valid, F.lit(0)))
        return F.coalesce(F.substring(F.lit(MARKS), F.length(found) - 12, F.lit(1)), F.lit(""))

    # A blank before the text keeps a first piece before a card at its very start.
    pieces = F.split(F.concat(F.lit(" "), text), CARD_START, -1)
    marks = F.transform(F.regexp_extract_all(text, F.lit(CARD_START + r"(?=((?s:.{13,70})))"), F.lit(1)), mark)
    marked = F.array_join(F.zip_with(pieces, F.concat(F.array(F.lit("")), marks), lambda piece, sign: F.concat(sign, piece)), "")
    return F.when(text.rlike(CARD_START), F.substring(marked, F.lit(2), F.length(marked))).otherwise(text)


def _date(value: Column, key: Column, form: str) -> Column:
    """The pseudonym of a date between FIRST_DAY and the end of the range; null for any other text."""
    high, low = DAY_HALVES
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    new = _numeric_feistel(key, "date", F.floor(day / low), F.pmod(day, F.lit(low)), DAY_HALVES)
    moved = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (new["a"] * low + new["b"]).cast("int")), form)
    return F.when(day.between(0, high * low - 1), moved)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one recognised value; a value that fails its format's check stays as it is."""
    digits = _digits(value)
    is_a = lambda pattern: value.rlike("^(?:" + pattern + ")$")
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    card = _text_feistel(key, "card", payload)
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    address = _numeric_feistel(key, "address", octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536))
    dotted = F.concat_ws(".", *(F.floor(address[h] / 256) if top else F.pmod(address[h], F.lit(256)) for h in ("a", "b") for top in (True, False)))
    country = F.regexp_extract(value, r"^(\+\d{1,3})[ .(-]", 1)
    local = F.substring(value, F.length(country) + 1, F.length(value))
    at = F.instr(value, "@")
    name = F.substring(value, F.lit(1), at - 1)
    changed = (
        F.when(is_a(EMAIL), F.concat(_text_feistel(key, "email", F.lower(name)), F.substring(value, at, F.length(value))))
        .when(is_a(ISO_DATE), _date(value, key, "yyyy-MM-dd"))
        .when(is_a(DOTTED_DATE), _date(value, key, "dd.MM.yyyy"))
        .when(is_a(SLASHED_DATE), F.coalesce(_date(value, key, "MM/dd/yyyy"), _date(value, key, "dd/MM/yyyy")))
        .when(is_a(ADDRESS), F.when(F.forall(octets, lambda o: o <= 255), dotted))
        .when(is_a(SOCIAL), F.when(~value.rlike("^(000|666|9)|-00-|0000$"), _in_layout(value, _text_feistel(key, "social", digits))))
        .when(is_a(CARD) & _has_check_digit(digits), _in_layout(F.regexp_replace(value, f"[{MARKS}]", ""), F.concat(card, _check_digit(card))))
        .when(is_a(PHONE), F.concat(country, _in_layout(local, _text_feistel(key, "phone", _digits(local)))))
        .when(is_a(ACCESS_KEY), F.concat(F.lit("AKIA"), _text_feistel(key, "access", F.substring(value, 5, 16))))
    )
    return F.coalesce(changed, value)


def pseudonymised(docs: DataFrame, key: str | None = None) -> DataFrame:
    """The documents with every personal value in text replaced by its pseudonym.

    All other columns and all rows stay; a null text stays null, an empty one
    empty.  key is the secret that links pseudonyms across runs: by default the
    session's KEY_SETTING, else a fresh one that links them within this run.
    """
    docs = docs.withColumn("text", _with_marked_cards(F.col("text")))
    secret = F.lit(key or docs.sparkSession.conf.get(KEY_SETTING, None) or uuid.uuid4().hex)
    values = F.regexp_extract_all("text", F.lit(VALUE), F.lit(0))
    fresh = F.transform(values, lambda value: pseudonym(value, secret))
    rebuilt = F.array_join(F.zip_with(F.split("text", VALUE, -1), fresh, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    return docs.withColumn("text", F.when(F.col("text").rlike(VALUE), rebuilt).otherwise(F.col("text")))


def document_pseudonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their personal numbers, dates and addresses replaced by linked pseudonyms."""
    return pseudonymised(table(spark, source_dir, "documents"))
