"""Format-preserving pseudonyms for personal data in texts.

Payment card numbers, phone numbers, IPv4 addresses, social security numbers and
dates are found by pattern, validated, and permuted within their own format by a
keyed Feistel network. The permutation is one to one among the valid values of a
format, so equal values stay equal and different values stay different in all
documents. How a phone number is written changes nothing: its country code stays and
the other digits are permuted, and a number in the form (415) 555-0100 or 415-555-0100
counts as one of country code 1. E-mail addresses keep their domain and shape; letters
and digits before the @ come from a keyed hash.

Everything is a column expression: there is no shuffle and no Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Session setting that names the secret key of the pseudonyms.
KEY_SETTING = "spark.ridgeline.pseudonymKey"

_EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
_PHONE = r"(?<![\p{L}\p{N}+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?![\p{L}\p{N}])"
_LOCAL = r"(?<![\p{L}\p{N}+.-])(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?![\p{L}\p{N}-])"
#: Country codes have one, two or three digits, and none starts another.
_COUNTRY = r"^([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_IP = r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}]|\.\d)"
_DATE = r"(?<![\p{L}\p{N}-])\d{4}-\d{2}-\d{2}(?=T\d{2}:|(?![\p{L}\p{N}-]))"
_SSN = r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])"
_CARD = r"(?<![\p{L}\p{N}.-])\d{4}(?:[ -]?\d){9,15}(?![\p{L}\p{N}])"
#: All formats but e-mail; the look-ahead skips every place that cannot start one.
_NUMBERS = f"(?=[0-9+(])(?:{'|'.join((_PHONE, _LOCAL, _IP, _DATE, _SSN, _CARD))})"
#: Card numbers start with 4, 51-55, 2221-2720, 34, 37, 6011, 65, 35, 30, 36 or 38.
_ISSUERS = r"^(4|5[1-5]|22[2-9]|2[3-6]|27[01]|2720|3[4-8]|30|6011|65)"

#: The 400 years of one Gregorian cycle have 146,097 = 189 * 773 days.
_FIRST_DAY, _DAYS_LEFT, _DAYS_RIGHT = "1800-01-01", 189, 773


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """struct(l, r): a keyed permutation of the pairs of numbers below the two sizes."""

    def drawn(half: Column, number: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), left_size, right_size, number, half).cast("binary"), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def turn(state: Column, number: Column) -> Column:
        moved_left = F.when(number % 2 == 0, (state["l"] + drawn(state["r"], number, left_size)) % left_size).otherwise(state["l"])
        moved_right = F.when(number % 2 == 1, (state["r"] + drawn(state["l"], number, right_size)) % right_size).otherwise(state["r"])
        return F.struct(moved_left.alias("l"), moved_right.alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of 2 to 18 digits, permuted among those of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    sizes = [F.pow(F.lit(10), x).cast("long") for x in (half, n - half)]
    moved = feistel(digits.substr(F.lit(1), half), digits.substr(half + 1, n - half), sizes[0], sizes[1], key, kind)
    return _let(moved, lambda out: F.concat(F.lpad(out["l"].cast("string"), half, "0"), F.lpad(out["r"].cast("string"), n - half, "0")))


def _refilled(shape: Column, characters: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``characters``."""

    def fill(new: Column) -> Column:
        def put(state: Column, c: Column) -> Column:
            digit = c.between("0", "9")
            put_in = F.when(digit, new.substr(state["k"] + 1, F.lit(1))).otherwise(c)
            return F.struct(F.concat(state["out"], put_in).alias("out"), (state["k"] + digit.cast("int")).alias("k"))

        return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("out"), F.lit(0).alias("k")), put)["out"]

    return _let(characters, fill)


def _card(found: Column, digits: Column, key: str) -> Column:
    body = F.concat(digits.substr(1, 4), _permuted_digits(digits.substr(F.lit(5), F.length(digits) - 5), key, "card"))
    numbers = F.array(*(F.lit(str(d)) for d in range(10)))
    checked = _let(body, lambda b: F.filter(F.transform(numbers, lambda d: F.concat(b, d)), lambda x: F.call_function("luhn_check", x))[0])
    valid = F.call_function("luhn_check", digits) & digits.rlike(_ISSUERS)
    return F.when(valid, _refilled(found, checked)).otherwise(found)


def _phone(found: Column, digits: Column, key: str) -> Column:
    code = F.regexp_extract(digits, _COUNTRY, 1)
    rest = digits.substr(F.length(code) + 1, F.length(digits))
    return F.when(F.length(digits).between(8, 15), _refilled(found, F.concat(code, _permuted_digits(rest, key, "phone")))).otherwise(found)


def _social_security(found: Column, digits: Column, key: str) -> Column:
    """Valid numbers have an area of 001 to 899 but 666, a group of 01 to 99 and a serial of 0001 to 9999."""
    area, group, serial = (digits.substr(*place).cast("int") for place in ((1, 3), (4, 2), (6, 4)))
    left = (area - 1 - (area > 666).cast("int")) * 99 + group - 1
    moved = feistel(left, serial - 1, F.lit(898 * 99), F.lit(9999), key, "ssn")

    def written(out: Column) -> Column:
        place = F.floor(out["l"] / 99)
        parts = (place + 1 + (place >= 665).cast("int"), 3), (out["l"] % 99 + 1, 2), (out["r"] + 1, 4)
        return F.concat_ws("-", *(F.lpad(x.cast("string"), n, "0") for x, n in parts))

    return F.when(found.rlike(r"^(000|666|9)|-00-|-0000$"), found).otherwise(_let(moved, written))


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))
    moved = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "ip")

    def written(out: Column) -> Column:
        return F.concat_ws(".", *(x.cast("string") for side in "lr" for x in (F.floor(out[side] / 256), out[side] % 256)))

    return F.when(F.forall(parts, lambda x: x <= 255), _let(moved, written)).otherwise(found)


def _date(found: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date"))
    drawn = feistel(F.floor(day / _DAYS_RIGHT), day % _DAYS_RIGHT, F.lit(_DAYS_LEFT), F.lit(_DAYS_RIGHT), key, "date")
    moved = F.date_add(F.lit(_FIRST_DAY).cast("date"), _let(drawn, lambda out: (out["l"] * _DAYS_RIGHT + out["r"]).cast("int")))
    return F.when(day.between(0, _DAYS_LEFT * _DAYS_RIGHT - 1), F.date_format(moved, "yyyy-MM-dd")).otherwise(found)


def _email(found: Column, key: str) -> Column:
    local, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(found)).cast("binary"), 256)
    letters = F.lit("abcdefghijklmnopqrstuvwxyz")

    def shaped(stream: Column) -> Column:
        def put(c: Column, i: Column) -> Column:
            drawn = F.conv(stream.substr((i % 31) * 2 + 1, F.lit(3)), 16, 10).cast("int")
            other = F.when(c.isin(*".-_%+"), c).otherwise(letters.substr(drawn % 26 + 1, F.lit(1)))
            return F.when(c.between("0", "9"), (drawn % 10).cast("string")).otherwise(other)

        return F.array_join(F.transform(F.split(local, ""), put), "")

    return F.concat(_let(digest, shaped), F.lit("@"), domain)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match; a match that fails validation stays as it is."""
    return _let(F.regexp_replace(found, "[^0-9]", ""), lambda digits: _by_format(found, digits, key))


def _by_format(found: Column, digits: Column, key: str) -> Column:
    return (
        F.when(found.contains("@"), _email(found, key))
        .when(found.startswith("+"), _phone(found, digits, key))
        .when(found.rlike(r"^\(|^\d{3}-\d{3}-"), _refilled(found, _permuted_digits(digits, key, "phone")))
        .when(found.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _address(found, key))
        .when(found.rlike(r"^\d{4}-\d{2}-\d{2}$"), _date(found, key))
        .when(found.rlike(r"^\d{3}-\d{2}-\d{4}$"), _social_security(found, digits, key))
        .otherwise(_card(found, digits, key))
    )


def pseudonymised(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; rows and other columns stay.

    Null and empty texts stay as they are. ``key`` is the secret that selects the
    permutation; the same key gives the same pseudonyms in every run.
    """
    for pattern, hint in ((_EMAIL, "@"), (_NUMBERS, "[0-9]")):
        column = F.col(text)
        found = F.transform(F.regexp_extract_all(column, F.lit(pattern), F.lit(0)), lambda x: pseudonym(x, key))
        woven = F.zip_with(F.split(column, pattern, -1), found, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
        docs = docs.withColumn(text, F.when(column.rlike(hint), F.array_join(woven, "")).otherwise(column))
    return docs


def session_key(spark: SparkSession) -> str:
    """The secret key of the session. Where none is set, a random one is drawn and kept for the
    session: values stay linked within it, nobody can undo them, and later sessions give others."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their personal data replaced by linked pseudonyms."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pseudonymised(docs, session_key(spark))
