"""Personal data replaced by format-preserving pseudonyms.

Card numbers, phone numbers, IP addresses and dates are found by pattern and
kept only if valid.  Each is read as a number within its format's range and
permuted there by a keyed Feistel network, so its pseudonym is a valid value of
the same format, equal values get equal pseudonyms in every document, different
values never collide, and whoever holds the key can undo it.  Email addresses
and access tokens are not numbers: they get keyed pseudonyms of their own shape,
which can't be undone.  All of it runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What may be personal data, by kind.  Patterns of different kinds never match at
#: the same place, as the first that fits is taken.
PATTERNS = {
    "email": (r"(?<![^\s\"'<>(),;:|=])[^\s\"'<>(),;:|=@]++@"
              r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"),
    "token": r"(?<![0-9A-Za-z])(?=[0-9a-f]{32})(?=[0-9]*[a-f])[0-9a-f]{32,64}(?![0-9A-Za-z])",
    "date": r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\d/-])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    # Where the country code or the brackets tell how long a number is, it ends there.
    "phone": (r"(?<![\d+])\+(?:(?:1|7|44|91)(?:[ .()-]{0,2}\d){10}"
              r"|(?:31|33|34|41|48|61)(?:[ .()-]{0,2}\d){9}|\d{1,3} ?\(\d{3}\) ?\d{3}[ .-]\d{4}"
              r"|\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\d)"),
}
# All numbers in a row, as other short ones may stand beside a card's.
PATTERNS["card"] = (r"(?<![\d.,+-])(?=\d(?:[ -]?\d){12})\d++(?![.,]\d)(?:[ -](?!"
                    + "|".join(PATTERNS[kind] for kind in ("email", "token", "date", "ip"))
                    + r")\d++(?![.,]\d))*+")
ANY = "|".join(PATTERNS.values())

ROUNDS = 8
#: The 73,049 days from 1900 to 2099, a number that is 17 times 4,297.
FIRST_DAY, DAY_SIDES = "1900-01-01", (17, 4297)
#: Digits at the end of a phone number that are permuted; the country code stays.
PHONE_DIGITS = 10
#: Country codes of one and two digits; all others have three.
COUNTRY_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Digits of a card number, the likeliest first.
CARD_DIGITS = (16, 15, 14, 13, 19, 18, 17)
#: How often cards are permuted again until they are read back at the same places.
CARD_TRIES = 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def feistel(value: Column, left_size: Column, right_size: Column, key: str,
            undo: bool = False) -> Column:
    """A keyed permutation of the integers from 0 to ``left_size * right_size - 1``.

    The value is split into two sides; each round adds a keyed hash of one side to
    the other, which can be undone by subtracting it again."""
    def mixed(round_: Column, side: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), round_, side, left_size, right_size), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def step(s: Column, round_: Column) -> Column:
        left, right = mixed(round_, s["b"], left_size), mixed(round_, s["a"], right_size)
        if undo:
            left, right = -left, -right
        return F.when(round_ % 2 == 0, F.struct(
            F.pmod(s["a"] + left, left_size).alias("a"), s["b"].alias("b"))).otherwise(F.struct(
                s["a"].alias("a"), F.pmod(s["b"] + right, right_size).alias("b")))

    sides = F.struct(((value - F.pmod(value, right_size)) / right_size).cast("long").alias("a"),
                     F.pmod(value, right_size).alias("b"))
    rounds = list(range(ROUNDS))[::-1 if undo else 1]
    return F.aggregate(F.array(*map(F.lit, rounds)), sides, step,
                       lambda s: s["a"] * right_size + s["b"])


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("long")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def permute_digits(digits: Column, key: str, undo: bool = False) -> Column:
    """A string of 2 to 18 digits permuted among those of its length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    value = feistel(digits.cast("long"), _power(half), _power(size - half), key, undo)
    return F.lpad(value.cast("string"), size, "0")


def check_digit(digits: Column) -> Column:
    """The Luhn digit that completes a card number."""
    size = F.length(digits)

    def weighted(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when((size - i) % 2 == 1, digit).otherwise(
            digit * 2 - F.when(digit > 4, 9).otherwise(0))
    total = F.aggregate(F.transform(F.sequence(F.lit(1), size), weighted), F.lit(0),
                        lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order, all else as it was."""
    def one(i: Column) -> Column:
        char = F.substring(shape, i, F.lit(1))
        place = F.length(_digits(F.substring(shape, F.lit(1), i)))
        return F.when(char.between("0", "9"), F.substring(digits, place, F.lit(1))).otherwise(char)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), one), "")


def _valid_card(text: Column) -> Column:
    return let(_digits(text), lambda d: check_digit(
        F.substring(d, F.lit(1), F.length(d) - 1)) == F.right(d, F.lit(1)))


def _cards(row: Column) -> Column:
    """Where cards stand in a row of numbers, as structs of ``start`` and ``size``.

    A card begins and ends where numbers do.  Beside others, only its last number may
    have fewer than four digits."""
    def at(start: Column) -> Column:
        rest = F.substring(row, start, F.lit(2 * max(CARD_DIGITS)))
        return F.array(*(F.struct(
            F.lit(rank).alias("rank"), start.alias("start"),
            F.regexp_extract(rest, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0).alias("text"))
            for rank, n in enumerate(CARD_DIGITS)))

    def free(taken: Column, card: Column) -> Column:
        return ~F.exists(taken, lambda t: (t["start"] < card["start"] + F.length(card["text"]))
                         & (card["start"] < t["start"] + F.length(t["text"])))

    starts = F.filter(F.sequence(F.lit(1), F.length(row)), lambda i: F.substring(
        F.concat(F.lit(" "), row), i, F.lit(2)).rlike(r"^[ -]\d"))
    found = F.filter(F.flatten(F.transform(starts, at)), lambda c: (c["text"] != "") & (
        (c["text"] == row) | ~c["text"].rlike(r"(?<!\d)\d{1,3}[ -]")) & _valid_card(c["text"]))
    chosen = let(found, lambda all_: F.aggregate(
        F.array_sort(all_), F.filter(all_, lambda c: c["rank"] < 0),
        lambda taken, c: F.when(free(taken, c), F.concat(taken, F.array(c))).otherwise(taken)))
    return F.array_sort(F.transform(chosen, lambda c: F.struct(
        c["start"].alias("start"), F.length(c["text"]).alias("size"))))


def _card(found: Column, key: str, undo: bool) -> Column:
    """A row of numbers with its cards permuted, and how many there are.

    New digits may look like a card at another place, which could not be undone; then
    all cards of the row are permuted once more."""
    def permuted(text: Column) -> Column:
        return let(_digits(text), lambda d: let(
            permute_digits(F.substring(d, F.lit(1), F.length(d) - 1), key, undo),
            lambda n: refill(text, F.concat(n, check_digit(n)))))

    def replaced(row: Column, cards: Column) -> Column:
        return F.aggregate(cards, row, lambda text, c: F.concat(
            F.substring(text, F.lit(1), c["start"] - 1),
            permuted(F.substring(text, c["start"], c["size"])),
            F.substring(text, c["start"] + c["size"], F.length(text))))

    def stable(cards: Column) -> Column:
        def again(state: Column, _: Column) -> Column:
            return F.when(state["done"], state).otherwise(let(
                replaced(state["text"], cards),
                lambda t: F.struct(t.alias("text"), (_cards(t) == cards).alias("done"))))
        return F.when(F.size(cards) > 0, F.struct(F.aggregate(
            F.sequence(F.lit(1), F.lit(CARD_TRIES)),
            F.struct(found.alias("text"), F.lit(False).alias("done")), again,
            lambda state: state["text"]).alias("text"), F.size(cards).alias("n")))
    return let(_cards(found), stable)


def _phone(found: Column, key: str, undo: bool) -> Column:
    def permuted(digits: Column) -> Column:
        country = F.length(F.regexp_extract(digits, COUNTRY_CODE, 0))
        kept = F.greatest(F.length(digits) - PHONE_DIGITS, country)
        new = F.concat(F.substring(digits, F.lit(1), kept), permute_digits(
            F.substring(digits, kept + 1, F.lit(PHONE_DIGITS)), key, undo))
        return F.when(F.length(digits).between(8, 15), let(new, lambda n: refill(found, n)))
    return let(_digits(found), permuted)


def _ip(found: Column, key: str, undo: bool) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    side = F.lit(1 << 16).cast("long")
    dotted = let(feistel(value, side, side, key, undo), lambda n: F.array_join(F.array(*(
        F.pmod(F.shiftright(n, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0))), "."))
    return F.when(F.array_max(parts) < 256, dotted)


def _date(found: Column, key: str, undo: bool) -> Column:
    iso = found.contains("-")
    day = F.when(iso, F.try_to_date(found, "yyyy-MM-dd")).otherwise(F.try_to_date(found, "dd/MM/yyyy"))
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
    left, right = (F.lit(n).cast("long") for n in DAY_SIDES)
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(number, left, right, key, undo).cast("int"))
    return F.when(number.between(0, DAY_SIDES[0] * DAY_SIDES[1] - 1), F.when(
        iso, F.date_format(new, "yyyy-MM-dd")).otherwise(F.date_format(new, "dd/MM/yyyy")))


def _keyed(found: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), found), 256)


def pseudonym(found: Column, key: str, undo: bool = False) -> Column:
    """What a pattern matched as ``text`` with pseudonyms, and their number ``n``; null if
    it isn't valid."""
    whole = {kind: found.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    email = F.concat(F.lit("user-"), F.substring(_keyed(F.lower(found), key), 1, 16),
                     F.lit("@example.invalid"))
    token = F.substring(F.concat(_keyed(found, key)), F.lit(1), F.length(found))
    single = (F.when(whole["email"], found if undo else email)
              .when(whole["token"], found if undo else token)
              .when(whole["date"], _date(found, key, undo)).when(whole["ip"], _ip(found, key, undo))
              .when(whole["phone"], _phone(found, key, undo)))
    return F.when(whole["card"], _card(found, key, undo)).otherwise(let(single, lambda new: F.when(
        new.isNotNull(), F.struct(new.alias("text"), F.lit(1).alias("n")))))


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                 undo: bool = False) -> DataFrame:
    """Per row: its id, ``text`` with all personal data replaced, and ``n_replaced``.

    Whoever knows ``key`` can read the numbers and dates back with ``undo``.  Invalid
    look-alikes (a card number with a wrong check digit, the 31st of February) stay.
    A null text stays null, with nothing replaced; repeated rows give the same text.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Every pattern has a digit or an @; most texts have neither and are not searched.
    searched = F.when(text.rlike("[0-9@]"), text)
    found = rows.withColumn("found", F.regexp_extract_all(searched, F.lit(ANY), F.lit(0)))
    new = found.withColumn("new", F.transform("found", lambda f: pseudonym(f, key, undo)))
    between = F.split(searched, ANY, -1)
    pieces = F.zip_with(between, F.zip_with("new", "found", lambda n, f: F.coalesce(n["text"], f)),
                        lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    replaced = F.coalesce(F.aggregate("new", F.lit(0), lambda total, n: total + F.coalesce(
        n["n"], F.lit(0))), F.lit(0))
    return new.select(
        F.col("id").alias(id_col),
        F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(text).alias("text"),
        replaced.cast("long").alias("n_replaced"))


def pseudonymous_documents(spark: SparkSession, store: str, key: str = "change me") -> DataFrame:
    """Every document without its personal data.  Give a secret ``key`` of your own."""
    return pseudonymise(spark.read.parquet(f"{store}/documents.parquet"), key)
