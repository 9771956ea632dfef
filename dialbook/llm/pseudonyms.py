"""Format-preserving pseudonyms for personal data in text.

Email addresses, telephone numbers, payment cards, IPv4 addresses, dates and
hexadecimal access keys are found by pattern, validated, and replaced by a keyed
Feistel permutation of their own format: digits become digits, letters letters,
a card stays a valid card and a date a valid date.  The permutation depends only
on the key and the value, so equal values stay linked across documents, and the
holder of the key can undo it.

Dates are found as 1999-12-31, 31.12.1999, 31-12-1999, 12/31/1999 and 31/12/1999,
with or without leading zeros where the year comes last.  Email addresses may have up to
256 characters before the @ and a domain of up to 127 labels of 63 characters.  Telephone numbers are
found with a country code (+1 202 555 0143), with an area code in parentheses,
as 202-555-0143, and with a leading zero (0171-555-0143); blanks, dots and hyphens
may separate their groups.  Dates with names of months or years of two digits and
telephone numbers without separators are not found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERNS = {
    # begins only where a run of its characters does, or the last match ended
    "email": r"(?:(?<![\p{L}\p{N}._%+\-])|\G)[\p{L}\p{N}._%+\-]{1,256}+@(?:[A-Za-z0-9\-]{1,63}+\.){1,126}[A-Za-z]{2,}",
    "key": r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,}+(?![\p{L}\p{N}])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<!\d)(?<!\d-)\d{4}-\d{2}-\d{2}(?!-?\d)",
    "written_date": r"(?<!\d)(?<!\d[./\-])\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4}(?![./\-]?\d)",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .\-]?)?\(\d{2,4}\)[ .\-]?\d{3,4}[ .\-]?\d{3,4}(?!\d)"
             r"|\+\d{1,3}(?:[ .\-]?\d{2,4}){2,5}(?!\d)"
             r"|(?<!\d)(?<!\d[ .\-])(?:\d{3}[ .\-]\d{3}[ .\-]\d{4}|0\d{1,4}[ .\-]\d{3,4}[ .\-]?\d{3,4})"
             r"(?![ .\-]?\d)",
    "card": r"(?<!\d)\d(?:[ \-]?\d){12,18}(?!\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# SQL for the characters that may take the place of a character ``c``
LIKE_C = f"case when c rlike '[0-9]' then '{DIGITS}' when c rlike '[a-z]' then '{LOWER}' else '{UPPER}' end"
HEX_LIKE_C = f"case when c rlike '[0-9]' then '{DIGITS}' when c rlike '[a-f]' then 'abcdef' else 'ABCDEF' end"
ROUNDS = 8
# Dates from 1900 to 2099: 73049 days, split into two factors for the two halves.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (17, 4297)


def quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def feistel(values: str, sizes: str, key: str) -> str:
    """SQL for a keyed permutation of int arrays whose i-th entry lies in 0 to sizes[i] - 1.

    The two halves take turns: one is shifted by a keyed hash of the other, each
    entry modulo its own size, which any holder of the key can subtract again.
    Of long arrays the other half is hashed once, not anew for each entry.
    """
    def shifted(part: str, first: str, other: str) -> str:
        number = "cast(conv(substring(sha2(concat_ws('|', seed, at), 256), 1, 12), 16, 10) as bigint)"
        seed = f"concat_ws('|', {quoted(key)}, turn, array_join(cast({other} as array<string>), ','))"
        return let("seed", f"if(size(given.v) > 64, sha2({seed}, 256), {seed})",
                   f"transform({part}, (value, at) -> cast(pmod(value + {number}, given.s[{first} + at]) as int))")

    halves = "struct<l:array<int>,r:array<int>>"
    start = "named_struct('l', slice(given.v, 1, half), 'r', slice(given.v, half + 1, size(given.v)))"
    turn = (f"if(turn % 2 = 1, named_struct('l', {shifted('a.l', '0', 'a.r')}, 'r', a.r), "
            f"named_struct('l', a.l, 'r', {shifted('a.r', 'half', 'a.l')}))")
    rounds = (f"aggregate(sequence(1, {ROUNDS}), cast({start} as {halves}), "
              f"(a, turn) -> cast({turn} as {halves}), a -> concat(a.l, a.r))")
    return let("given", f"named_struct('v', {values}, 's', {sizes})",
               let("half", "cast(size(given.v) div 2 as int)", rounds))


def permuted_symbols(symbols: str, key: str, alphabet: str) -> str:
    """SQL that permutes an array of characters, each within the alphabet that ``alphabet`` gives for it."""
    new = feistel(f"transform({symbols}, c -> instr({alphabet}, c) - 1)",
                  f"transform({symbols}, c -> length({alphabet}))", key)
    return f"zip_with({symbols}, {new}, (c, v) -> substring({alphabet}, v + 1, 1))"


def permuted(text: str, key: str) -> str:
    """SQL that permutes the ASCII digits and letters of a short text; all else keeps its place."""
    symbol = "rlike '[0-9A-Za-z]'"
    # the n-th symbol of the text takes the n-th permuted one
    put_back = (f"array_join(transform(chars, (c, at) -> if(c {symbol}, "
                f"new[size(filter(slice(chars, 1, at + 1), d -> d {symbol})) - 1], c)), '')")
    return let("chars", f"split({text}, '')",
               let("symbols", f"filter(chars, c -> c {symbol})",
                   let("new", permuted_symbols("symbols", key, LIKE_C), put_back)))


def permuted_hex(text: str, key: str) -> str:
    """SQL that permutes hexadecimal digits of any number and keeps their case.

    A number has the same pseudonym in upper and in lower case.  Where both cases
    are mixed, letters stay letters, so that each keeps its case.
    """
    digits = f"case when {text} = lower({text}) then '{DIGITS}abcdef' when {text} = upper({text}) then '{DIGITS}ABCDEF' end"
    return let("digits", digits, let("symbols", f"split({text}, '')", "array_join({}, '')".format(
        permuted_symbols("symbols", key, f"coalesce(digits, {HEX_LIKE_C})"))))


def luhn_sum(digits: str) -> str:
    """SQL for the Luhn checksum of a digit string; a multiple of 10 for a valid card number."""
    return (f"aggregate(transform(split(reverse({digits}), ''), (d, at) -> if(at % 2 = 0, cast(d as int), "
            "2 * cast(d as int) - if(d > '4', 9, 0))), 0, (a, b) -> a + b)")


def written_date_pseudonym(moved: str, days: int) -> str:
    """SQL for the pseudonym of a match ``m`` that is a date with the year last.

    ``moved`` is SQL for the date that takes the place of day number ``day``.  With
    slashes the month is read first, otherwise the day.  A date that is valid only the
    other way round moves on until its day is above 12, so that it is read the same
    way again.
    """
    usual, other = (f"if(contains(m, '/'), '{a}', '{b}')" for a, b in (("M/d/y", "d/M/y"), ("d/M/y", "M/d/y")))
    number = lambda order: f"datediff(try_to_date(translate(m, '.-', '//'), {order}), date'{FIRST_DAY}')"
    again = let("day", f"datediff(d, date'{FIRST_DAY}')", moved)
    new = f"aggregate(sequence(1, 64), {moved}, (d, turn) -> if(swapped and day(d) <= 12, {again}, d))"
    zeros = "if(m rlike '^[0-9]{2}.[0-9]{2}.', 'dd/MM/yyyy', 'd/M/yyyy')"
    order = f"if(contains(m, '/') = swapped, {zeros}, translate({zeros}, 'dM', 'Md'))"
    text = f"translate(date_format({new}, {order}), '/', regexp_extract(m, '[./-]', 0))"
    return let("swapped", f"{number(usual)} is null",
               let("day", f"if(swapped, {number(other)}, {number(usual)})", f"if(day between 0 and {days - 1}, {text}, m)"))


def pseudonym(key: str) -> str:
    """SQL for the pseudonym of a match ``m``, or the match itself if it fails validation.

    Valid are: octets up to 255, calendar dates from 1900 to 2099, telephone
    numbers of 8 to 15 digits, cards that pass the Luhn check.  An email address
    keeps its domain and a telephone number its country code or, without one, a
    digit that it starts with.  A day has the same pseudonym in every notation that
    can tell day from month.
    """
    is_a = lambda kind: f"m rlike {quoted(f'^(?:{PATTERNS[kind]})$')}"
    low, high = DAY_FACTORS
    email = f"concat({permuted('substring_index(m, \'@\', 1)', key)}, '@', substring_index(m, '@', -1))"
    ip = let("octets", "cast(split(m, '[.]') as array<int>)",
             f"if(exists(octets, o -> o > 255), m, "
             f"array_join(cast({feistel('octets', 'array(256, 256, 256, 256)', key)} as array<string>), '.'))")
    moved = let("pair", feistel(f"array(cast(day div {high} as int), day % {high})", f"array({low}, {high})", key),
                f"date_add(date'{FIRST_DAY}', pair[0] * {high} + pair[1])")
    date = let("day", f"datediff(try_to_date(m, 'yyyy-MM-dd'), date'{FIRST_DAY}')",
               f"if(day between 0 and {low * high - 1}, cast({moved} as string), m)")
    written_date = written_date_pseudonym(moved, low * high)
    digits = "regexp_replace(m, '[^0-9]', '')"
    country = quoted(r"^(\+\d{1,3}(?=[ .\-(])|\d)?")
    phone = let("country", f"regexp_extract(m, {country}, 1)",
                f"concat(country, {permuted('substring(m, length(country) + 1)', key)})")
    check = luhn_sum("concat(regexp_replace(body, '[^0-9]', ''), '0')")
    card = let("body", permuted("substring(m, 1, length(m) - 1)", key), f"concat(body, pmod(-{check}, 10))")
    return f"""case
        when contains(m, '@') then {email}
        when {is_a('key')} then {permuted_hex('m', key)}
        when {is_a('ip')} then {ip}
        when {is_a('date')} then {date}
        when {is_a('written_date')} then {written_date}
        when {is_a('phone')} then if(length({digits}) between 8 and 15, {phone}, m)
        when {luhn_sum(digits)} % 10 = 0 then {card}
        else m end"""


def pseudonymise(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``replaced``, the number of values changed.

    Null texts stay null and texts without personal data stay as they are, both with
    0 replaced.  A column named ``replaced`` is overwritten; all others pass through.
    """
    # the first pass finds few texts with anything to replace, and only those are taken apart
    found = F.expr(f"""if(`{text}` rlike '[0-9@]',
        transform(regexp_extract_all(`{text}`, {quoted(ANY)}, 0), m -> named_struct('old', m, 'new', {pseudonym(key)})),
        null)""")
    rebuilt = F.expr(f"""if(replaced > 0, {let("between", f"split(`{text}`, {quoted(ANY)}, -1)", """
        concat(between[0], array_join(transform(pii_values, (v, at) -> concat(v.new, between[at + 1])), ''))""")},
        `{text}`)""")
    return (documents.withColumn("pii_values", found)
            .withColumn("replaced", F.expr("coalesce(size(filter(pii_values, v -> v.old <> v.new)), 0)"))
            .withColumn("replaced", F.greatest("replaced", F.lit(0)))
            .withColumn(text, rebuilt).drop("pii_values"))
