import re
from datetime import date
from ipaddress import IPv6Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepwell.llm.feistel import FeistelCipher
from keepwell.llm.pseudonyms import Pseudonymizer, pseudonymize
from tests.llm.texts import EDGE_CASE_TEXTS, column, documents

# The key and all numbers, addresses and credentials below are synthetic test data.
SECRET_KEY = b"a key that is only for tests"
FORWARD = Pseudonymizer(SECRET_KEY)
BACK = Pseudonymizer(SECRET_KEY, direction=-1)
PII_VALUES = {
    "card": ["4111111111111111", "5500 0055 5555 5559", "3782-822463-10005"],
    "phone": ["+1 (017) 555-7713", "017-555-7713", "+44 20 7946 0000"],
    "ssn": ["123-45-6789"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ip_address": ["192.0.2.44", "203.0.113.255"],
    "ipv6_address": [
        "2001:db8::1",
        "2001:0DB8:0000:00A0:0000:8A2E:0370:7334",
        "fe80::1ff:fe23:4567",
        "2001:db8:7::",
    ],
    "mac_address": ["00:00:5e:00:53:af", "00-00-5E-00-53-01"],
    "email": ["Ada.Example+7@mail.example.com", "ñandú@example.org"],
    "date": [
        "1984-02-29",
        "12/25/2020",
        "31/12/2020",
        "3.5.2021",
        "September 5, 1999",
        "17 May 2001",
    ],
    "access_key": ["AKIA" + "MADEUP0123456789"],
}
NON_PII_VALUES = [
    "4111111111111112",
    "1983-02-29",
    "666-45-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "DE88370400440532013000",
]
NON_PII_VALUES += [
    "Version 2.0.",
    "0.4111111111111111",
    "token = some_variable",
    "in 1999, 12 of 345",
]
NON_PII_VALUES += [
    "rows[2000::2]",
    "2024:12:30:45",
    "2001::db8::1",
    "24-12-30-10-45-00",
    "0a:1b:2c:3d:4e:5f:6a:7b",
]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 256])
def test_cipher_step_is_an_invertible_full_cycle_permutation(size):
    cipher, visited = FeistelCipher(SECRET_KEY), [0]
    for _ in range(size):
        visited.append(cipher.step(visited[-1], size, "test"))
    assert sorted(visited[1:]) == list(range(size))
    assert [cipher.step(value, size, "test", -1) for value in visited[1:]] == visited[
        :-1
    ]


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in PII_VALUES.items() for value in values],
)
def test_pseudonym_preserves_format_and_is_reversible_with_key(kind, value):
    text = f"é, see {value}.\nAgain: {value}"
    rewritten, spans = FORWARD.rewrite(text)
    (pseudonym,) = {rewritten[start:end] for _, start, end in spans}
    assert [span[0] for span in spans] == [kind, kind]
    assert pseudonym != value and rewritten == text.replace(value, pseudonym)
    assert re.sub(r"\w+", "x", pseudonym) == re.sub(r"\w+", "x", value)
    assert sum(map(str.isdigit, pseudonym)) == sum(map(str.isdigit, value))
    assert BACK.rewrite(rewritten)[0] == text
    assert Pseudonymizer(SECRET_KEY + b"!").rewrite(text)[0] != rewritten


@pytest.mark.parametrize("text", NON_PII_VALUES)
def test_values_that_fail_validation_are_unchanged(text):
    assert FORWARD.rewrite(text) == (text, [])


def test_pseudonyms_have_valid_check_digits():
    card = [int(digit) for digit in FORWARD.pseudonym("card", "4111111111111111")]
    assert (
        sum(card[1::2]) + sum(2 * digit - 9 * (digit > 4) for digit in card[::2])
    ) % 10 == 0
    iban = FORWARD.pseudonym("iban", "DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_equivalent_formats_map_to_same_pseudonym():
    def get_pseudonym(text):
        return re.sub(r"\W", "", FORWARD.rewrite(text)[0].lower())

    assert get_pseudonym("4111 1111 1111 1111") == get_pseudonym("4111111111111111")
    assert get_pseudonym("+1 (017) 555-7713") == "1" + get_pseudonym("017.555.7713")
    assert get_pseudonym("ADA@EXAMPLE.COM") == get_pseudonym("ada@example.com")
    assert (
        get_pseudonym('TOKEN = "00FF00FF12345678"')
        == get_pseudonym("token=00ff00ff12345678")
        != "token00ff00ff12345678"
    )
    assert f"{date.fromisoformat(get_pseudonym('1984-02-29')):%d%m%Y}" == get_pseudonym(
        "29.02.1984"
    )


@settings(deadline=None)
@given(st.ip_addresses(network="2001:db8:1::/48"))
def test_compressed_and_exploded_ipv6_map_to_same_pseudonym(address):
    notations = (address.compressed, address.exploded, address.exploded.upper())
    pseudonyms = [FORWARD.rewrite(notation)[0] for notation in notations]
    (pseudonym,) = set(map(IPv6Address, pseudonyms))
    assert pseudonym != address
    assert tuple(BACK.rewrite(pseudonym)[0] for pseudonym in pseudonyms) == notations


@settings(deadline=None)
@given(
    st.dates(date(1900, 1, 1), date(2099, 12, 31)),
    st.sampled_from(["%F", "%m/%d/%Y", "%-d/%-m/%Y", "%B %-d, %Y"]),
)
def test_dates_round_trip(day, date_format):
    text = day.strftime(date_format)
    assert text != FORWARD.rewrite(text)[0]
    assert text == BACK.rewrite(FORWARD.rewrite(text)[0])[0]


def test_pseudonymize_is_consistent_across_partitions_and_preserves_clean_documents(
    spark,
):
    texts = [
        *EDGE_CASE_TEXTS,
        "9" * 50_000,
        *[f"{EDGE_CASE_TEXTS[-1]} ada@example.com 123-45-6789"] * 3,
    ]
    docs = documents(spark, texts, ["rewritten", "n_pii"]).repartition(4)
    result = pseudonymize(docs, SECRET_KEY)
    assert result.columns == ["doc_id", "text", "rewritten", "n_pii", "pii_spans"]
    assert column(result, "text") == [*texts[:-3], *[FORWARD.rewrite(texts[-1])[0]] * 3]
    assert column(result, "n_pii") == [0] * (len(texts) - 3) + [2] * 3
    assert column(pseudonymize(result, SECRET_KEY, reverse=True), "text") == texts
    assert column(pseudonymize(docs, SECRET_KEY, kinds=["ssn"]), "n_pii")[-1] == 1
    assert pseudonymize(docs.limit(0), SECRET_KEY).collect() == []


def test_rejects_short_keys_and_unknown_pii_kinds(spark):
    with pytest.raises(ValueError, match="at least 16"):
        pseudonymize(documents(spark, []), b"short")
    with pytest.raises(ValueError, match="shoe_size"):
        pseudonymize(documents(spark, []), SECRET_KEY, kinds=["shoe_size"])


# Synthetic values whose surrounding text creates a longer or earlier false-positive match.
@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("paid in 2024 ", "4111 1111 1111 1111", ""),
        ("seat AB12 ", "4111 1111 1111 1111", " today"),
        ("", "BE68 5390 0754 7034", " 2024"),
        ("to ", "BE68 5390 0754 7034", " FROM 12 May"),
    ],
)
def test_overlapping_invalid_match_does_not_hide_valid_pii(before, value, after):
    pseudonymizer = Pseudonymizer(SECRET_KEY)
    pseudonym = pseudonymizer.rewrite(value)[0]
    assert pseudonym != value
    assert (
        pseudonymizer.rewrite(before + value + after)[0] == before + pseudonym + after
    )


def test_long_invalid_match_is_scanned_once():
    text = "sk-" * 200_000
    assert Pseudonymizer(SECRET_KEY).rewrite(text) == (text, [])
