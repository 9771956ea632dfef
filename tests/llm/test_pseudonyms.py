"""Pseudonyms of personal data; every value here is made up for the test."""

import re
import time
from datetime import date, datetime

from dialbook.llm.pseudonyms import pseudonymise


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


VALUES = {
    "email": "ann.lee7@mail.example.com", "phone": "+1 (017) 555-7713", "card": "4539 1488 0343 6467",
    "ip": "10.200.3.44", "date": "1984-02-29", "key": "04dbebab91ab85687d33eeaaf9ac699e1188f962"}


def test_values_keep_their_format_and_stay_linked(documents):
    rows = [(i, f"<{v}> and {v}, end") for i, v in enumerate(VALUES.values())]
    got = {r.doc_id: r for r in pseudonymise(documents(rows), "k1").collect()}
    other = {r.doc_id: r.text for r in pseudonymise(documents(rows), "k2").collect()}
    for i, (kind, value) in enumerate(VALUES.items()):
        text = got[i].text
        new = re.fullmatch(r"<(.*)> and (.*), end", text)
        assert new[1] == new[2] != value and got[i].replaced == 2 and text != other[i]
        if kind == "ip":
            assert all(int(o) < 256 for o in new[1].split("."))
        elif kind == "date":
            assert 1900 <= date.fromisoformat(new[1]).year < 2100
        else:
            assert re.sub(r"\d", "9", re.sub("[a-z]", "a", new[1])) == re.sub(
                r"\d", "9", re.sub("[a-z]", "a", value)) or kind == "key"
        if kind == "card":
            assert luhn(new[1])
        if kind == "key":
            assert re.fullmatch("[0-9a-f]{40}", new[1])


def test_access_keys_of_any_case_and_length(documents):
    key = VALUES["key"]
    mixed = key[:20].upper() + key[20:]
    texts = [f'token = "{key}"', f'TOKEN = "{key.upper()}"', mixed, key * 2, key.upper() * 500, key[:31]]
    got = sorted(pseudonymise(documents(list(enumerate(texts))), "k").collect(), key=lambda r: r.doc_id)
    assert [r.replaced for r in got] == [1, 1, 1, 1, 1, 0]
    assert got[1].text == got[0].text.upper() != texts[1]
    for row, text, digits in zip(got[2:5], texts[2:5], ("0-9A-Fa-f", "0-9a-f", "0-9A-F")):
        assert row.text != text and re.fullmatch(f"[{digits}]{{{len(text)}}}", row.text)
    assert re.sub(r"\d", "9", re.sub("[a-f]", "a", re.sub("[A-F]", "A", got[2].text))) == re.sub(
        r"\d", "9", re.sub("[a-f]", "a", re.sub("[A-F]", "A", mixed)))


def test_dates_with_the_year_last(documents):
    notations = ["%Y-%m-%d", "%d.%m.%Y", "%d-%m-%Y", "%m/%d/%Y", "%d/%m/%Y", "%m.%d.%Y"]
    days = [date(1999, 12, 31), date(1984, 2, 29), date(2021, 7, 13)]
    texts = [d.strftime(n) for d in days for n in notations]
    got = [r.text for r in sorted(pseudonymise(documents(list(enumerate(texts))), "k").collect(), key=lambda r: r.doc_id)]
    new = [datetime.strptime(t, notations[i % 6]).date() for i, t in enumerate(got)]
    for at, day in zip(range(0, len(new), 6), days):
        assert new[at] != day and new[at:at + 4] == [new[at]] * 4
        assert new[at + 4] == new[at + 5] != day and new[at + 4].day > 12
    few = pseudonymise(documents([(1, "on 1.2.1999, 3/4/2001.")]), "k").collect()[0]
    assert few.replaced == 2 and re.fullmatch(r"on \d+\.\d+\.\d{4}, \d+/\d+/\d{4}\.", few.text)


def test_national_telephone_numbers(documents):
    texts = ["202-555-0143", "202.555.0143", "call 202 555 0143.", "0171-555-0143", "01 100 2000", "030 5550143"]
    got = sorted(pseudonymise(documents(list(enumerate(texts))), "k").collect(), key=lambda r: r.doc_id)
    for row, text in zip(got, texts):
        assert row.replaced == 1 and row.text != text and re.sub(r"\d", "9", row.text) == re.sub(r"\d", "9", text)
        assert re.search(r"\d", row.text)[0] == re.search(r"\d", text)[0]


def test_different_values_get_different_pseudonyms(documents):
    days = [(i, date.fromordinal(710000 + i).isoformat()) for i in range(2000)]
    got = pseudonymise(documents(days), "k").collect()
    assert len({r.text for r in got}) == len(days)


def test_clean_null_and_invalid_texts_stay(documents):
    texts = [None, "", "no data", "4539 1488 0343 6468", "999.1.1.1", "2021-02-30", "version 1.2.3", "a@b", "1234567",
             "31.31.1999", "12/31/2199", "1.12.1999.4", "12-555-0143"]
    got = pseudonymise(documents(list(enumerate(texts))), "k").collect()
    assert [(r.text, r.replaced) for r in sorted(got, key=lambda r: r.doc_id)] == [(t, 0) for t in texts]


def test_long_unbroken_texts_take_little_time(documents):
    # texts made up for the test
    texts = {1: "a@b." + "b." * 20_000 + "com", 2: "Zk3x" * 250_000, 3: "x." * 500_000 + "@a.com", 4: "9" * 1_000_000,
             5: "ab12" * 250_000 + " write to jo@ex.com+alan@ex.org", 6: "1-" * 500_000, 7: "@" * 1_000_000}
    start = time.monotonic()
    got = {r.doc_id: (r.text, r.replaced) for r in pseudonymise(documents(list(texts.items())), "key").collect()}
    assert time.monotonic() - start < 60
    assert all(len(got[i][0]) == len(t) for i, t in texts.items())
    assert got[5][1] == 3 and "jo@" not in got[5][0] and "alan@" not in got[5][0]
