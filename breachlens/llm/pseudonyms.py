"""Replace personal data in texts by keyed pseudonyms of the same format.

Numbers that pass their check (cards, phones, social security numbers, IP addresses), dates, e-mail addresses and
secrets are permuted by a Feistel network: the two halves of a value are shifted in turn by a keyed hash of the
other half. Digits become digits and letters letters, punctuation stays, card numbers keep a valid check digit, social
security numbers stay valid and dates stay dates. Cards, phones and social security numbers are permuted without their
separators, so all spellings of a number stay linked. With one key, equal values have equal pseudonyms in all documents, and different values different
ones. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachlens.sources.tables import read_table

ROUNDS = 8
# Long values are matched by single character classes, since repeated groups take stack for every repeat.
EMAIL = r"(?<![._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
CARD = r"[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\g[0-9]{4}\g[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
PHONE = r"\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
ADDRESS = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
YEAR_LAST = r"[0-9]{2}[/.][0-9]{2}[/.][0-9]{4}"
ACCESS_KEY = r"(?:AKIA|ASIA)[0-9A-Z]{16}"
# Names such as dbPassword and AWS_SECRET_ACCESS_KEY. What follows a colon in prose is a secret only if it is long or has a digit.
SECRET_NAME = (r"(?<![_.-])[A-Za-z0-9_.-]*(?i:password|passwd|secret|token|api[_-]?key)(?:[_-][A-Za-z0-9_-]*)?[\"']?"
               r"(?:\s{0,3}=\s{0,3}[\"']?|\s{0,3}:\s{0,3}[\"']?(?=[^\s\"']{8}|[^\s\"'0-9]{0,7}[0-9]))")
SECRET = SECRET_NAME + r"[^\s\"']+"
CARD = CARD.replace(r"\g", "[ -]").replace("([ -])", "[ -]")
PERSONAL = (r"(?<![A-Za-z0-9])(?:" + "|".join([SECRET, EMAIL, ACCESS_KEY, ISO_DATE, YEAR_LAST, SOCIAL, CARD, PHONE, ADDRESS])
            + r")(?![A-Za-z0-9])")
# Dates are permuted within 400 years, so that most stay near the present: 1800 to 2199, 2200 to 2599 and so on, the last
# with the years up to 0199. All such spans have as many days, the product of the two parts.
YEAR_0, DAYS_TO_1800 = "0000-01-01", 657_437
SPAN_PARTS, SPANS = (189, 773), 25
MOST_REPEATS = 64
VALID_SOCIAL = "^(?!000|666|9)...(?!00)..(?!0000)"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _keyed(key: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), value.cast("string")), 256)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, although it is used for every character of a text."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shifted(half: Column, stream: Column) -> Column:
    """Each digit and letter of a half moved on within its kind, by two hex digits of the stream."""
    def one(c: Column, i: Column) -> Column:
        by = F.conv(F.substr(stream, ((i + 1) * 2) % 62 + 1, F.lit(2)), 16, 10).cast("int")
        moved = c
        for kind in (DIGITS, LOWER, UPPER):
            at = F.instr(F.lit(kind), c)
            moved = F.when(at > 0, F.substr(F.lit(kind), (at - 1 + by) % len(kind) + 1, F.lit(1))).otherwise(moved)
        return moved
    return F.when(F.length(half) > 0, F.array_join(F.transform(F.split(half, ""), one), "")).otherwise("")


def permuted_text(value: Column, key: str) -> Column:
    """A value with its digits and letters permuted, of the same length and punctuation."""
    middle = (F.length(value) / 2).cast("int")
    halves = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves,
                       lambda s, turn: F.struct(s["b"].alias("a"), _once(_keyed(key, turn, s["b"]), lambda stream: _shifted(s["a"], stream)).alias("b")),
                       lambda s: F.concat(s["a"], s["b"]))


def permuted_number(value: Column, bits: int, key: str) -> Column:
    """A whole number under 2 to the power of ``bits`` (even), permuted within that range."""
    return permuted_product(value, 1 << (bits // 2), 1 << (bits // 2), key)


def permuted_product(value: Column, high: int, low: int, key: str) -> Column:
    """A whole number under ``high`` times ``low``, permuted within that range."""
    halves = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))
    size = lambda turn: F.when(turn % 2 == 1, high).otherwise(low)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), halves,
        lambda s, turn: F.struct(s["b"].alias("a"), ((s["a"] + F.conv(F.substr(_keyed(key, turn, s["b"]), F.lit(1), F.lit(8)), 16, 10).cast("long")) % size(turn)).alias("b")),
        lambda s: s["a"] * low + s["b"])


def permuted_date(date: Column, key: str) -> Column:
    """A date of the years 0000 to 9999, permuted within its span of 400 years."""
    span = SPAN_PARTS[0] * SPAN_PARTS[1]
    first = F.lit(YEAR_0).cast("date")
    day = F.pmod(F.datediff(date, first) - DAYS_TO_1800, F.lit(SPANS * span))
    moved = day - day % span + permuted_product(day % span, *SPAN_PARTS, key)
    return F.date_add(first, F.pmod(moved + DAYS_TO_1800, F.lit(SPANS * span)).cast("int"))


def permuted_late_date(date: Column, key: str) -> Column:
    """A date after the 12th of its month, permuted among such dates: permuted again until it is one.

    Written month first, only these cannot be read day first, so their pseudonyms never meet those of other dates.
    """
    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_REPEATS)), permuted_date(date, key),
                       lambda d, _: F.when(F.day(d) <= 12, permuted_date(d, key)).otherwise(d))


def permuted_social(digits: Column, key: str) -> Column:
    """The digits of a social security number, permuted among valid numbers: permuted again until they are one."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_REPEATS)), permuted_text(digits, key),
                       lambda d, _: F.when(d.rlike(VALID_SOCIAL), d).otherwise(permuted_text(d, key)))


def like(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order, so that all spellings of a number keep their own separators."""
    return F.array_join(F.zip_with(F.split(value, "[0-9]", -1), F.concat(F.split(digits, ""), F.array(F.lit(""))), lambda between, digit: F.concat(between, digit)), "")


def _check_sum(digits: Column) -> Column:
    """Sum of the digits with every second one from the right doubled, as card numbers are checked."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; the value itself if it does not pass the check of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    inner = F.concat(F.substr(digits, F.lit(1), F.lit(1)), permuted_text(F.substr(digits, F.lit(2), F.length(digits) - 2), key))
    card = like(value, F.concat(inner, ((10 - _check_sum(F.concat(inner, F.lit("0"))) % 10) % 10).cast("string")))
    phone = like(value, F.concat(F.substr(digits, F.lit(1), F.lit(1)), permuted_text(F.substr(digits, F.lit(2), F.length(digits)), key)))
    octets = F.transform(F.split(value, r"\."), lambda x: x.try_cast("long"))
    number = permuted_number(F.aggregate(octets, F.lit(0).cast("long"), lambda total, x: total * 256 + x), 32, key)
    address = F.array_join(F.transform(F.lit([24, 16, 8, 0]), lambda by: (F.floor(number / F.pow(F.lit(2.0), by)).cast("long") % 256).cast("string")), ".")
    name = F.regexp_extract(value, "^" + SECRET_NAME, 0)
    secret = F.concat(name, permuted_text(F.substr(value, F.length(name) + 1, F.length(value)), key))
    last = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    email = F.concat(permuted_text(F.substr(value, F.lit(1), F.length(value) - F.length(last)), key), last)
    access = F.concat(F.substr(value, F.lit(1), F.lit(4)), permuted_text(F.substr(value, F.lit(5), F.lit(16)), key))

    part = lambda text, at, size: F.substr(text, F.lit(at), F.lit(size))
    read = lambda day, month: F.concat_ws("-", part(value, 7, 4), month, day).try_cast("date")

    def shown(date: Column, order: str) -> Column:
        """The date with the separators of the value."""
        written = F.date_format(date, order)
        return F.concat(part(written, 1, 2), part(value, 3, 1), part(written, 3, 2), part(value, 6, 1), part(written, 5, 4))

    year_first = F.coalesce(F.date_format(permuted_date(value.try_cast("date"), key), "yyyy-MM-dd"), value)
    day_first = shown(permuted_date(read(part(value, 1, 2), part(value, 4, 2)), key), "ddMMyyyy")
    month_first = shown(permuted_late_date(read(part(value, 4, 2), part(value, 1, 2)), key), "MMddyyyy")
    return (F.when(value.rlike("^" + SECRET), secret)
            .when(value.rlike(_whole(EMAIL)), email)
            .when(value.rlike(_whole(ACCESS_KEY)), access)
            .when(value.rlike(_whole(ISO_DATE)), year_first)
            .when(value.rlike(_whole(YEAR_LAST)), F.coalesce(day_first, month_first, value))
            .when(value.rlike(_whole(SOCIAL)), F.when(digits.rlike(VALID_SOCIAL), like(value, permuted_social(digits, key))).otherwise(value))
            .when(value.rlike(_whole(CARD)), F.when(_check_sum(digits) % 10 == 0, card).otherwise(value))
            .when(value.rlike(_whole(ADDRESS)), F.when(F.forall(octets, lambda x: x < 256), address).otherwise(value))
            .otherwise(phone))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The rows and columns of ``docs`` with personal data in the text replaced by pseudonyms.

    ``key`` is the secret: who does not have it cannot tell which value a pseudonym stands for. All other text is
    unchanged, null texts stay null. Cut the text at the matches, and put it together with their pseudonyms.
    """
    pattern = F.lit(PERSONAL)
    between, found = F.split(docs[text], PERSONAL, -1), F.regexp_extract_all(docs[text], pattern, F.lit(0))
    joined = F.array_join(F.zip_with(between, F.transform(found, lambda v: pseudonym(v, key)),
                                     lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn(text, F.when(docs[text].rlike(PERSONAL), joined).otherwise(docs[text]))


def pseudonymous_documents(spark: SparkSession, tables: str, key: str = "breachlens") -> DataFrame:
    """Every document with personal data replaced. Give a secret key of your own wherever the result is shared."""
    return pseudonymise(read_table(spark, tables, "documents"), key)
