"""All names, addresses, numbers and keys here are made up for the tests."""

import ipaddress
import re

import pytest

from claimspark.llm.person_names import NAME_LEXICONS
from claimspark.llm.pii import replace_personal_data
from claimspark.sources.scratch import materialize
from tests.comparing import collect_rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents

PII_SAMPLES = {
    "email": "Jo.Doe42@Mail7.example.com|jo.doe42@mail7.example.com|иван@пример.рф",
    "phone": "+1 (415) 555-0132|415.555.0132|+49 30 5550132|(415) 555 0132",
    "card": "4111 1111 1111 1111|4111111111111111|3400-000000-00009",
    "other": "203.0.113.7|2001:DB8::8a2e:370|000-12-3456|DE89 3704 0044 0532 0130 00",
    "latin": "Anna Schmidt|Peter Schmidt|Dr. O'Brien|Schmidt|Anna|O'Brien|Schmidts",
    "elsewhere": "Mrs. Schmidt|4111-1111-1111-1111",
    "scripts": "Ольга Петрова|Иван Петров|Ελένη Παππά|Νίκος Παππάς",
    "longer": "Mr. Tunde Okafor|Juan García López|John F. Kennett|Paul van Dijk|Prof. Dr. Weberlin",
    "titled": "Mrs. Ngozi Adeyemi|Herr Dr. Luca Krause|Dr. Zofia Wren|Prof. Olek Wren|Ms. Лада Ким",
    "not given": "Sr. Ortega Ruiz|Mr. Adeyemi Cole",
    "titled again": "Dr. Ngozi Cole|Ngozi",
    "street": "221B Quill Street|12 rue Hugo Brel|Calle Mayor, 5|Amselstraße 14a|Amselstr. 7",
    "touching": "Calle Mayor 203.0.113.7|12 rue Brel Jo.Doe42@Mail7.example.com",
    "roads": "3 Roads lead there|the Street 5|12 rue|Weg 5|Paul van|Dr. de",
    "harmless": "Apache License 2.0|1.2.3.4.5|999.1.1.1|2024-01-15|12:30:45|3.14159265358979|Anna",
}


def run_pii_replacement(spark, rows, key="test key") -> list[tuple]:
    result = replace_personal_data(documents(spark, rows), key)
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES, "n_replaced"]
    return sorted(
        collect_rows(result.select("doc_id", "text", "n_replaced")),
        key=lambda r: r[0] or 0,
    )


@pytest.fixture(scope="module")
def after(scattered) -> dict[str, list[str]]:
    rows = run_pii_replacement(scattered, enumerate(PII_SAMPLES.values()))
    return {name: text.split("|") for name, (_, text, _) in zip(PII_SAMPLES, rows)}


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "aA"[c.isupper()] if c.isalpha() else c for c in text
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("name", ["email", "phone", "card", "street"])
def test_surrogates_differ_but_preserve_format(after, name):
    for original, surrogate in zip(
        PII_SAMPLES[name].split("|"), after[name], strict=True
    ):
        assert surrogate != original and shape(surrogate) == shape(original)


def test_format_variants_of_an_entity_map_to_same_surrogate(after):
    assert after["email"][0].lower() == after["email"][1]
    assert extract_digits(after["phone"][0]) == "1" + extract_digits(after["phone"][1])
    assert extract_digits(after["phone"][3]) == extract_digits(after["phone"][1])
    assert (
        extract_digits(after["card"][0])
        == after["card"][1]
        == extract_digits(after["elsewhere"][1])
    )


def test_surrogates_are_valid_for_their_pii_type(after):
    assert after["email"][1].endswith(".com") and after["phone"][2].startswith("+49 ")
    assert re.fullmatch(r"[а-я]+@[а-я]+\.рф", after["email"][2])
    for card in after["card"]:
        luhn_terms = [
            int(d) * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(card)))
        ]
        assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    ipv4, ipv6, ssn, iban = after["other"]
    assert not set(after["other"]) & set(PII_SAMPLES["other"].split("|"))
    assert ipaddress.IPv4Address(ipv4) and ipaddress.IPv6Address(ipv6)
    assert (shape(ipv4), shape(ssn), iban[:2]) == ("999.9.999.9", "999-99-9999", "DE")
    rearranged = (iban[4:] + iban[:4]).replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in rearranged)) % 97 == 1


def test_names_preserve_gender_script_and_coreference(after):
    (anna, schmidt), (peter, peter_surname), (title, obrien) = map(
        str.split, after["latin"][:3]
    )
    assert after["latin"][3:] == [schmidt, anna, obrien, "Schmidts"]
    assert (
        schmidt == peter_surname != "Schmidt"
        and after["elsewhere"][0] == f"Mrs. {schmidt}"
    )
    assert (
        title == "Dr." and obrien != "O'Brien" and anna != "Anna" and peter != "Peter"
    )
    given_names, surnames = zip(*map(str.split, after["scripts"]))
    name_pools = [
        names.split() for lexicon in NAME_LEXICONS.values() for names in lexicon.given
    ]
    assert all(
        name in pool
        for name, pool in zip([anna, peter, *given_names], name_pools, strict=True)
    )
    suffixes = ["(ва|на|ая)", "(ов|ин|ий)", "(η|ου)", "ς"]
    assert all(
        re.search(f"{suffix}$", name) for name, suffix in zip(surnames, suffixes)
    )


def test_unknown_given_name_gender_is_inferred_from_title_then_suffix(after):
    female_names, male_names = map(str.split, NAME_LEXICONS["Latin"].given)
    name_pools = [
        female_names,
        male_names,
        female_names,
        male_names,
        NAME_LEXICONS["Cyrillic"].given[0].split(),
    ]
    given_names = [name.split()[-2] for name in after["titled"]]
    assert all(name in pool for name, pool in zip(given_names, name_pools, strict=True))
    assert (
        given_names[0]
        == after["titled again"][0].split()[1]
        == after["titled again"][1]
    )


def test_first_of_two_surnames_is_not_treated_as_given_name(after):
    ortega, adeyemi = (name.split()[1] for name in after["not given"])
    assert not {ortega, adeyemi} & set(" ".join(NAME_LEXICONS["Latin"].given).split())
    assert ortega != "Ortega" and adeyemi == after["titled"][0].split()[-1]


def test_multi_word_names_keep_only_titles_initials_and_particles(after):
    pairs = zip(
        PII_SAMPLES["longer"].replace("|", " ").split(),
        " ".join(after["longer"]).split(),
    )
    assert [old for old, new in pairs if old == new] == [
        "Mr.",
        "F.",
        "van",
        "Prof.",
        "Dr.",
    ]


def test_address_preserves_only_street_type(after):
    patterns = [
        r"\w+ \w+ Street",
        r"\d+ rue .+",
        r"Calle .+",
        r"\w+straße \w+",
        r"\w+str\. \d",
    ]
    assert all(
        re.fullmatch(pattern, street)
        for pattern, street in zip(patterns, after["street"])
    )
    assert not re.search("Quill|Hugo|Brel|Mayor|Amsel", " ".join(after["street"]))


def test_address_match_does_not_overlap_adjacent_identifier(after):
    assert after["touching"][0] == f"Calle Mayor {after['other'][0]}"
    assert after["touching"][1].endswith(f" {after['email'][0]}")


@pytest.mark.parametrize("name", ["harmless", "roads"])
def test_non_pii_text_is_unchanged(after, name):
    assert "|".join(after[name]) == PII_SAMPLES[name]


def test_surrogates_depend_on_key_but_not_partitioning(spark, after):
    [(_, same_key_text, _)] = run_pii_replacement(spark, [(7, PII_SAMPLES["email"])])
    [(_, other_key_text, _)] = run_pii_replacement(
        spark, [(7, PII_SAMPLES["email"])], key="another ' key"
    )
    assert same_key_text == "|".join(after["email"]) != other_key_text


def test_key_does_not_leak_into_query_plans(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain(extended=True)
        return materialize(df)

    monkeypatch.setattr(
        "claimspark.llm.surrogates.materialize", explain_and_materialize
    )
    replace_personal_data(documents(spark, [(1, "10.0.0.1")]), "hidden key").explain(
        extended=True
    )
    plans = capsys.readouterr().out
    assert "seed" in plans and "hidden key" not in plans
    assert b"hidden key".hex() not in plans.lower()


def test_surrogates_stay_unique_when_value_space_is_exhausted(spark):
    female_names = NAME_LEXICONS["Greek"].given[0].split()
    originals = [
        *female_names,
        *(f"{user}@{domain}.org" for user in "aeiou" for domain in "aeio"),
    ]
    text = " ; ".join(
        f"Dr. {word}" if word in female_names else word for word in originals
    )
    [(_, result, n_replaced)] = run_pii_replacement(spark, [(1, text)])
    surrogates = set(result.replace("Dr. ", "").split(" ; "))
    assert len(surrogates) == n_replaced == len(originals)
    assert not surrogates & set(originals)


def test_handles_null_empty_duplicate_and_large_documents(spark):
    long_text = "x" * 1_000_000 + " 10.0.0.1" * 20_000
    rows = [
        (None, "10.0.0.1"),
        (1, None),
        (2, ""),
        *[(3, "10.0.0.1")] * 2,
        (4, long_text),
    ]
    result = run_pii_replacement(spark, rows)
    surrogate_ip = result[0][1]
    assert surrogate_ip != "10.0.0.1"
    assert result == [
        (
            doc_id,
            text and text.replace("10.0.0.1", surrogate_ip),
            (text or "").count("10.0.0.1"),
        )
        for doc_id, text in rows
    ]
    assert run_pii_replacement(spark, []) == []
