"""Tests for PII pseudonymization. All names, addresses and numbers in this module are fake."""

import re
from ipaddress import IPv6Address

import pytest

from forgelens.llm import plans
from forgelens.llm.names import SCRIPTS
from forgelens.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support.frames import (
    make_df,
    get_physical_plan,
    collect_dicts,
    collect_tuples,
)

LATIN, CYRILLIC, GREEK = SCRIPTS

TEXTS = {
    "emails": "jo.doe7@corp.example|JO.DOE7@Corp.Example|al@corp.example",
    "phones": "+1 (415) 555-0134|415.555.0134|+49 30 1234567",
    "cards": "4111 1111 1111 1111|4111111111111111|3782-822463-10005",
    "accounts": "9807000011112223|0123000011112224|7000000011112225",
    "ordered": "order 4111111111111111",
    "banks": "DE89 3704 0044 0532 0130 00|DE89370400440532013000|GB82 WEST 1234 5698 7654 32",
    "unlisted": "Dr. Priya Raman saw John F. Kestrel, Maria de Souza and Carlos Vega Ortiz. Raman!",
    "ipv6": "2001:db8::8a2e:370:7334|2001:0DB8:0:0:0:8A2E:0370:7334|fd12:ab::1|face::add 12:30:45",
    "others": "10.0.113.7|078-05-1120",
    "latin": "Anna Schmidt met Dr. Peter O'Neil-Ray. Later SCHMIDT thanked Peter and Ms Schmidt.",
    "again": "Call Anna Schmidt on (415) 555-0134.",
    "cyrillic": "Мария Иванова и Сергей Петров",
    "greek": "Ελένη Παππά και Νίκος Παππάς",
    "clean": "Apache License 2.0, 1.2.3.4.5, 999.1.1.1, 2024-01-15, order 6000000000000001, Paul.",
}


def pseudonymize_texts(spark, key: str) -> dict[str, str]:
    result_df = replace_personal_data(
        make_documents_df(spark, list(TEXTS.values())), key
    )
    return dict(
        zip(
            TEXTS,
            (text for (text,) in collect_tuples(result_df.orderBy("doc_id"), "text")),
        )
    )


@pytest.fixture(scope="module")
def new(spark) -> dict[str, str]:
    return pseudonymize_texts(spark, "first key")


def shape(text: str) -> str:
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


@pytest.mark.parametrize(
    "name", ["emails", "phones", "cards", "accounts", "banks", "others"]
)
def test_replaces_values_and_preserves_format(new, name):
    assert shape(new[name]) == shape(TEXTS[name])
    assert not set(new[name].split("|")) & set(TEXTS[name].split("|"))


def test_entity_variants_get_consistent_surrogates_within_and_across_documents(new):
    email, uppercase_email, same_domain_email = new["emails"].split("|")
    assert (
        email == uppercase_email.lower()
        and email.split("@")[1] == same_domain_email.split("@")[1] != "corp.example"
    )
    full_phone, local_phone, foreign_phone = new["phones"].split("|")
    assert digits(full_phone) == "1" + digits(local_phone) == "1" + digits(new["again"])
    assert foreign_phone.startswith("+49 ")
    assert new["again"].split()[1:3] == new["latin"].split()[:2]


def test_card_surrogates_preserve_network_prefix_and_pass_luhn_check(new):
    spaced_visa, visa, amex = map(digits, new["cards"].split("|"))
    assert spaced_visa == visa and (visa[:2], amex[:2]) == ("41", "37")
    for number in (visa, amex):
        doubled = "".join(
            str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(number))
        )
        assert sum(map(int, doubled)) % 10 == 0


def test_detects_card_labelled_as_order_number(new):
    assert new["ordered"] == "order " + new["cards"].split("|")[1]


def test_iban_surrogates_preserve_country_code_and_have_valid_check_digits(new):
    spaced_de_iban, de_iban, gb_iban = new["banks"].replace(" ", "").split("|")
    assert spaced_de_iban == de_iban and (de_iban[:2], gb_iban[:2]) == ("DE", "GB")
    for iban in (de_iban, gb_iban):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_compressed_and_expanded_ipv6_forms_get_same_surrogate(new):
    compressed, expanded, local, non_address = new["ipv6"].split("|")
    assert (
        IPv6Address(compressed)
        == IPv6Address(expanded)
        != IPv6Address(TEXTS["ipv6"].split("|")[0])
    )
    assert re.sub(r"\w", "x", new["ipv6"]) == re.sub(r"\w", "x", TEXTS["ipv6"])
    assert (
        expanded == expanded.upper()
        and local.startswith("f")
        and local not in TEXTS["ipv6"]
    )
    assert non_address == "face::add 12:30:45"


def test_replaces_surnames_after_unlisted_names_initials_and_particles(new):
    pattern = r"Dr\. (\w+) (\w+) saw (\w+) F\. (\w+), (\w+) de (\w+) and (\w+) (\w+) (\w+)\. \2!"
    before, after = (
        re.fullmatch(pattern, texts["unlisted"]).groups() for texts in (TEXTS, new)
    )
    assert all(map(str.__ne__, before, after)) and len(set(after)) == len(before)


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    pattern = r"(\w+) (\w+) met Dr\. (\w+) (\w+)\. Later (\w+) thanked \3 and Ms \2\."
    female_name, female_surname, male_name, male_surname, uppercase_surname = (
        re.fullmatch(pattern, new["latin"]).groups()
    )
    assert female_name in set(LATIN.female_names.split()) - {"Anna"}
    assert male_name in set(LATIN.male_names.split()) - {"Peter"}
    assert uppercase_surname == female_surname.upper() and female_surname not in (
        "Schmidt",
        male_surname,
    )
    for name, script in (("cyrillic", CYRILLIC), ("greek", GREEK)):
        female_name, female_surname, _, male_name, male_surname = new[name].split()
        assert (
            female_name in script.female_names.split()
            and male_name in script.male_names.split()
        )
        assert female_surname.endswith(tuple(script.feminine_endings.split()))
        assert male_surname.endswith(tuple(script.endings.split()))
        assert not re.search("[A-Za-z]", new[name])
        assert not {female_name, female_surname, male_name, male_surname} & set(
            TEXTS[name].split()
        )


def test_leaves_non_pii_lookalikes_unchanged(new):
    assert new["clean"] == TEXTS["clean"]


def test_different_keys_produce_different_surrogates(spark, new):
    second_key_texts = pseudonymize_texts(spark, "second key")
    assert [name for name in TEXTS if second_key_texts[name] == new[name]] == ["clean"]


def test_collision_resolution_in_small_value_space_is_order_independent(spark):
    values = [f"{n}@a.example" for n in range(100)]
    values += [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    rows = [("email" if "@" in value else "ip_address", value) for value in values]
    forward, backward = (
        dict(
            collect_tuples(assign_surrogates(entities_df, "key"), "value", "surrogate")
        )
        for entities_df in (
            make_df(spark, "kind string, value string", r) for r in (rows, rows[::-1])
        )
    )
    assert forward == backward and forward.keys() == set(values)
    assert len(set(forward.values()) - set(values)) == len(values)


def test_replaces_only_pii_in_sample(spark, sample, sample_texts):
    result_df = plans.surrogate_texts(spark, sample)
    output_texts = dict(collect_tuples(result_df, "doc_id", "text"))
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.com|\+1 \(\d{3}\) [\d-]{8}|(?:\d+\.){3}\d+|\b\d{16}\b"
    )
    assert len(output_texts) == len(sample_texts) and any(
        pii_pattern.search(t) for _, t in sample_texts
    )
    for doc_id, text in sample_texts:
        assert not [
            value
            for value in pii_pattern.findall(text)
            if value in output_texts[doc_id]
        ]
        assert re.sub(r"\S*\d\S*", "", output_texts[doc_id]) == re.sub(
            r"\S*\d\S*", "", text
        )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, f"{LONG_TEXT} 10.1.2.3"),
        (None, "10.1.2.3"),
        (None, "10.1.2.3"),
    ]
    result_df = replace_personal_data(
        with_conflicting_columns(make_documents_df(spark, rows)), "key"
    )
    actual = collect_tuples(
        result_df.orderBy("n_replaced", "doc_id"), "doc_id", "text", "n_replaced"
    )
    surrogate_ip = actual[-2][1]
    assert sorted(actual[:-3], key=repr) == sorted(
        ((*row[:2], 0) for row in EDGE_CASE_ROWS), key=repr
    )
    assert actual[-3:] == [(None, surrogate_ip, 1)] * 2 + [
        (9, f"{LONG_TEXT} {surrogate_ip}", 1)
    ]
    assert surrogate_ip != "10.1.2.3" and conflicting_columns_preserved(
        result_df, "n_replaced"
    )


def test_handles_empty_input(spark):
    assert (
        collect_dicts(replace_personal_data(make_documents_df(spark, []), "key")) == []
    )
