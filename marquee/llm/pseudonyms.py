"""Replace personal data in texts by pseudonyms of the same format.

Validated numbers and dates go through a keyed Feistel network over all values
of their format. That is a permutation: equal values get equal pseudonyms in
every document, and different ones stay different. All steps are column
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9/-])",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])",
}
# All digit groups in a row, as a card may stand next to other numbers; what begins a value of another kind ends the row.
KINDS["card"] = (r"(?<![0-9A-Za-z+.-])(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?![A-Za-z])"
                 rf"(?:[ -](?!{KINDS['email']}|{KINDS['date']}|{KINDS['address']})[0-9]++(?![A-Za-z]))*+")
# How card numbers are grouped, the most usual first.
CARD_GROUPS = ["4-4-4-4", "4-6-5", *map(str, range(19, 12, -1)), "4-4-4-4-3", "4-6-4", "8-8", "6-13", "4-4-5", "4-3-3-3"]
ROUNDS = 8
ERA_DAYS = 270 * 270  # dates stay within their span of so many days, about 200 years, from 1900 on
EPOCH = "1900-01-01"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def permute(value: Column, high: Column, low: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``high * low - 1``."""

    def mix(half: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), high, low, turn, half), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    def turn(state: Column, number: Column) -> Column:
        a, b = state["a"], state["b"]
        even = number % 2 == 0
        return F.struct(F.when(even, (a + mix(b, number, high)) % high).otherwise(a).alias("a"),
                        F.when(even, b).otherwise((b + mix(a, number, low)) % low).alias("b"))

    value, high, low = value.cast("long"), high.cast("long"), low.cast("long")
    start = F.struct(_quotient(value, low).alias("a"), (value % low).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["a"] * low + s["b"])


def _quotient(value: Column, divisor: Column) -> Column:
    """Whole-number division without a detour over floating-point numbers."""
    return F.call_function("div", value, divisor)


def _ten_to(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A permutation of the digit strings of one length, of up to 18 digits."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    return F.lpad(permute(digits, _ten_to(n - half), _ten_to(half), key, kind).cast("string"), n, "0")


def _refill(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order by ``digits``, its other characters kept."""

    def filled(digits: Column) -> Column:
        def character(at: Column) -> Column:
            own = F.substring(text, at, F.lit(1))
            before = F.length(_digits(F.substring(text, F.lit(1), at)))
            return F.when(own.between("0", "9"), F.substring(digits, before, F.lit(1))).otherwise(own)

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), character), "")

    return _with(digits, filled)


def _luhn(payload: Column) -> Column:
    """The check digit of a card number without its last digit."""
    n = F.length(payload)
    sums = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, at: total + _doubled(
        F.substring(payload, at, F.lit(1)).cast("int"), (n - at) % 2 == 0))
    return ((10 - sums % 10) % 10).cast("string")


def _doubled(digit: Column, doubles: Column) -> Column:
    return F.when(doubles, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)


def _payload(digits: Column) -> Column:
    return F.substring(digits, F.lit(1), F.length(digits) - 1)


def _card(text: Column, key: str) -> Column:
    new = _with(_permute_digits(_payload(_digits(text)), key, "card"), lambda new: F.concat(new, _luhn(new)))
    return _refill(text, new)


def _cards(text: Column, key: str) -> Column:
    """(new, n): digit groups in a row with each card number among them replaced, and how many there are.

    A card is some of the groups, in a usual grouping and with a right check
    digit, or else as many groups from the first one on as a card can have.
    """
    usual = F.array(*map(F.lit, CARD_GROUPS))
    most = F.size(F.split(F.regexp_extract(text, r"^[0-9](?:[ -]?[0-9]){12,18}(?![0-9])", 0), "[ -]"))

    def found(groups: Column) -> Column:
        """(rank, first, last) of all valid numbers."""

        def stretch(first: Column, n: Column) -> Column:
            own = F.slice(groups, first, n)
            rank = F.array_position(usual, F.array_join(F.transform(own, lambda group: F.length(_digits(group)).cast("string")), "-"))
            rank = F.when(rank > 0, rank).when((first == 1) & (n == most), len(CARD_GROUPS) + 1)
            return F.struct(rank.alias("rank"), first.alias("first"), (first + n - 1).alias("last"))

        def valid(at: Column) -> Column:
            digits = _digits(F.array_join(F.slice(groups, at["first"], at["last"] - at["first"] + 1), ""))
            return at["rank"].isNotNull() & F.when(at["rank"].isNotNull(), _with(digits, lambda digits: F.length(digits).between(13, 19) & (
                F.right(digits, F.lit(1)) == _luhn(_payload(digits)))))

        sizes = F.array_distinct(F.array(*map(F.lit, range(1, 6)), most))
        every = F.transform(F.sequence(F.lit(1), F.size(groups)), lambda first: F.transform(
            F.filter(sizes, lambda n: first + n - 1 <= F.size(groups)), lambda n: stretch(first, n)))
        return F.array_sort(F.filter(F.flatten(every), valid))

    def apart(cards: Column) -> Column:
        """Those that share no group with a better one."""
        return F.aggregate(cards, F.slice(cards, 1, 0), lambda kept, card: F.when(
            F.exists(kept, lambda other: (other["first"] <= card["last"]) & (card["first"] <= other["last"])), kept).otherwise(
            F.concat(kept, F.array(card))))

    def replaced(groups: Column, cards: Column) -> Column:
        def piece(group: Column, at: Column) -> Column:
            own = F.get(F.filter(cards, lambda card: (at + 1).between(card["first"], card["last"])), F.lit(0))
            return _with(own, lambda own: F.when(own.isNull(), group).when(
                own["first"] == at + 1, _card(F.array_join(F.slice(groups, own["first"], own["last"] - own["first"] + 1), ""), key)).otherwise(""))

        new = F.when(F.size(cards) > 0, F.array_join(F.transform(groups, piece), "")).otherwise(text)
        return F.struct(new.alias("new"), F.size(cards).alias("n"))

    groups = F.regexp_extract_all(text, F.lit("[0-9]+[ -]?"), F.lit(0))
    return _with(groups, lambda groups: _with(apart(found(groups)), lambda cards: replaced(groups, cards)))


def _phone(text: Column, key: str) -> Column:
    """The country code stays; longer numbers than 15 digits are none."""
    code = F.regexp_extract(text, r"^\+([0-9]+)", 1)
    rest = F.substring(_digits(text), F.length(code) + 1, F.length(text))
    new = _refill(text, F.concat(code, _permute_digits(rest, key, "phone")))
    return F.when((F.length(rest) >= 4) & (F.length(_digits(text)) <= 15), new).otherwise(text)


def _address(text: Column, key: str) -> Column:
    """Four numbers up to 255 stay such."""
    parts = F.transform(F.split(text, r"\."), lambda part: part.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
    new = _with(permute(value, F.lit(65536), F.lit(65536), key, "address"), lambda new: F.concat_ws(
        ".", *(F.shiftright(new, bits).bitwiseAND(255).cast("string") for bits in (24, 16, 8, 0))))
    return F.when(F.forall(parts, lambda part: part <= 255), new).otherwise(text)


def _date(text: Column, key: str) -> Column:
    """Valid dates as year-month-day, day/month/year or else month/day/year, each staying in its form."""

    def moved(form: str) -> Column:
        days = F.datediff(F.try_to_date(text, form), F.lit(EPOCH).cast("date"))
        within = F.pmod(days, F.lit(ERA_DAYS))
        new = permute(within, F.lit(270), F.lit(270), key, "date").cast("int")
        return F.date_format(F.date_add(F.lit(EPOCH).cast("date"), days - within + new), form)

    slashed = F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy"), text)
    return F.when(F.substring(text, 5, 1) == "-", F.coalesce(moved("yyyy-MM-dd"), text)).otherwise(slashed)


def _email(text: Column, key: str) -> Column:
    """A mailbox has no fixed format to permute: it gets a keyed name at a domain that can't exist."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("email"), F.lower(text)), 256)
    return F.concat(F.lit("user"), F.substring(digest, 1, 16), F.lit("@mail.invalid"))


def pseudonym(text: Column, key: str) -> Column:
    """(new, n): one found value with pseudonyms, and how many; the value itself if it isn't valid in its format."""
    new = (F.when(F.contains(text, F.lit("@")), _email(text, key))
           .when(F.startswith(text, F.lit("+")), _phone(text, key))
           .when(text.rlike(f"^(?:{KINDS['date']})$"), _date(text, key))
           .when(text.rlike(f"^(?:{KINDS['address']})$"), _address(text, key)))
    return _with(new, lambda new: F.when(new.isNotNull(), F.struct(new.alias("new"), (new != text).cast("int").alias("n")))
                 .otherwise(_cards(text, key)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_pseudonyms") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col``, and in ``count_col`` how many were put in.

    Replaces e-mail addresses, phone numbers with country code, network
    addresses, card numbers with a right check digit, and real dates. Anything
    that only looks like one stays. A null text stays null, with count 0. A
    column that already has the name ``count_col`` is replaced.
    """
    pattern = "|".join(KINDS.values())
    text = F.col(text_col)
    some = text.rlike("[0-9@]")
    found = F.when(some, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    values = F.transform(found, lambda value: pseudonym(value, key))
    rows = docs.withColumn(count_col, values)
    pieces = F.zip_with(F.split(text, pattern, -1), F.col(count_col), lambda piece, value: F.concat(piece, F.coalesce(value["new"], F.lit(""))))
    replaced = F.when(F.size(F.col(count_col)) > 0, F.array_join(pieces, "")).otherwise(text)
    changed = F.aggregate(F.col(count_col), F.lit(0), lambda total, value: total + value["n"])
    return rows.withColumns({text_col: replaced, count_col: F.greatest(changed, F.lit(0)).cast("long")})
