"""Keyed surrogates that preserve an entity's kind, gender, script and format."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.entities import STREET_TYPE_PATTERN, quote_sql_string
from claimspark.llm.person_names import (
    FEMALE_FAMILY_NAME_PATTERN,
    FEMALE_GIVEN_NAME_PATTERN,
    NAME_LEXICONS,
)
from claimspark.session import create_small_df
from claimspark.sources.scratch import materialize

# Surrogates get longer after this many attempts at one length, so an unused one is always found.
_ATTEMPTS_PER_LENGTH = 64
_MAX_ATTEMPTS_PER_ROUND = 32

# Each character is replaced from the first alphabet whose pattern it matches.
_ALPHABETS = {
    "[0-9]": "0123456789",
    "[aeiou]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnpqrstvwxyz",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{IsArabic}": "ابتجحدرسشصطعفقكلمنهوي",
    r"\p{IsHan}": "安白陈东方高华金林明南平山天文西",
    r"[\p{L}\p{N}]": "abcdefghijklmnopqrstuvwxyz",
}
# Matches the one- and two-digit country calling codes; all others have three digits.
_COUNTRY_CODE = "^([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|...)"


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return ``kind``, ``value`` and a unique ``surrogate`` for each of the distinct ``entities``.

    The input column ``female_lead`` is null unless titles identify a word as a given name, in which
    case it is the number of female mentions minus the number of male mentions.

    Candidates are generated from a keyed hash. A candidate is rejected if it equals the real value
    of any entity, is already assigned, or is also chosen by an entity that sorts earlier. Unassigned
    entities then retry with several candidates at once. As a result, no two entities share a
    surrogate and no surrogate is a real value.
    """
    reserved = entities.select(F.col("value").alias("surrogate"))
    pending = entities
    assignments = []
    first_attempt = 0
    for round_idx in count():
        num_attempts = min(8**round_idx, _MAX_ATTEMPTS_PER_ROUND)
        attempt_expr = f"explode(sequence({first_attempt}, {first_attempt + num_attempts - 1})) AS attempt"
        attempts = pending.selectExpr("*", attempt_expr)
        available = _propose_surrogates(attempts, key).join(
            reserved, "surrogate", "left_anti"
        )
        candidates = available.groupBy("kind", "value").agg(
            F.expr("min_by(surrogate, attempt) surrogate")
        )
        winners = candidates.groupBy("surrogate").agg(
            F.expr("min(struct(kind, value)) AS winner")
        )
        assignments.append(
            assigned := materialize(winners.select("winner.*", "surrogate"))
        )
        pending = materialize(pending.join(assigned, ["kind", "value"], "left_anti"))
        if not pending.count():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assigned.select("surrogate"))
        first_attempt = first_attempt + num_attempts


def match_mention_format() -> str:
    """Return SQL that applies a ``mention``'s case and separators to its ``surrogate``."""
    alnum_count = "length(regexp_replace({}, '[^0-9A-Z]', ''))".format
    # Align from the end, so a phone number written without a country code does not gain one.
    position = f"length(value) - {alnum_count('substr(mention, i + 2)')}"
    replace_char = (
        f"(c, i) -> if(c RLIKE '[0-9A-Z]', upper(substr(surrogate, {position}, 1)), c)"
    )
    match_case = r"(c, i) -> if(substr(mention, i + 1, 1) RLIKE r'\p{Lu}', upper(c), c)"
    return f"""CASE
        WHEN endswith(kind, '_name') THEN initcap(surrogate)
        WHEN kind IN ('card', 'ssn', 'iban', 'phone') THEN
            array_join(transform(split(mention, ''), {replace_char}), '')
            || substr(surrogate, length(value) + 1)
        ELSE array_join(transform(split(surrogate, ''), {match_case}), '') END"""


def _propose_surrogates(attempts: DataFrame, key: str) -> DataFrame:
    """Add a candidate ``surrogate`` for each entity and ``attempt``."""
    message = F.concat_ws(":", "kind", "value", "attempt")
    # A literal would expose the key in query plans and therefore in event logs.
    secret = create_small_df(attempts.sparkSession, [(key,)], "secret string").scalar()
    # Hash twice, as HMAC does, to prevent length extension attacks.
    seed = F.sha2(F.concat(secret, F.sha2(F.concat(secret, message), 256)), 256)
    extra_digits = _concat_repeated("growth", f"string({_draw(10, '-n')})")
    # Preserve the non-identifying part: a card's industry digit, a country code or a street type.
    preserved_start = f"if(kind = 'street', regexp_instr(value, {quote_sql_string(STREET_TYPE_PATTERN)}) - 1, 0)"
    preserved_length = f"""CASE kind WHEN 'card' THEN 1 WHEN 'iban' THEN 4
        WHEN 'phone' THEN length(regexp_extract(value, '{_COUNTRY_CODE}'))
        WHEN 'street' THEN length(regexp_extract(value, {quote_sql_string(STREET_TYPE_PATTERN)}, 0)) ELSE 0 END"""
    scrambled = (
        attempts.withColumns(
            {"seed": seed, "growth": F.expr(f"attempt DIV {_ATTEMPTS_PER_LENGTH}")}
        )
        .withColumns(
            {"kept_from": F.expr(preserved_start), "kept": F.expr(preserved_length)}
        )
        .withColumns(
            {"scrambled": F.expr(_scramble_value()), "extra": F.expr(extra_digits)}
        )
    )
    tld = "substring_index(value, '.', -1)"
    surrogate = f"""CASE if(female_lead IS NULL, kind, 'given_name')
        WHEN 'given_name' THEN {_generate_name(is_given=True)}
        WHEN 'family_name' THEN {_generate_name(is_given=False)}
        WHEN 'email' THEN extra || left(scrambled, length(value) - length({tld})) || {tld}
        WHEN 'ipv4' THEN {_generate_ipv4()}
        WHEN 'card' THEN {_append_luhn_digit("left(scrambled, length(value) - 1) || extra")}
        WHEN 'iban' THEN {_build_iban("left(value, 2)", "substr(scrambled, 5) || extra")}
        ELSE scrambled || extra END"""
    return materialize(
        scrambled.selectExpr(*attempts.columns, f"{surrogate} AS surrogate")
    )


def _draw(upper_bound: int | str, salt: str) -> str:
    """Return SQL for a pseudorandom integer below ``upper_bound``, independent for each salt."""
    return f"int(pmod(xxhash64(seed, {salt}), {upper_bound}))"


def _random_choice(options: str, salt: str) -> str:
    words = options.lower().split()
    return f"split('{' '.join(words)}', ' ')[{_draw(len(words), salt)}]"


def _concat_repeated(times: str, expr: str) -> str:
    """Return SQL that concatenates ``expr`` evaluated for each ``n`` from 1 to ``times``."""
    return (
        f"array_join(transform(array_remove(sequence(0, {times}), 0), n -> {expr}), '')"
    )


def _scramble_value() -> str:
    """Return SQL that randomizes each non-preserved letter and digit within its own alphabet."""

    def random_char(alphabet: str) -> str:
        return f"substr('{alphabet}', 1 + {_draw(len(alphabet), 'i')}, 1)"

    cases = " ".join(
        f"WHEN c RLIKE {quote_sql_string(p)} THEN {random_char(a)}"
        for p, a in _ALPHABETS.items()
    )
    return f"""array_join(transform(split(value, ''), (c, i) -> CASE
        WHEN i >= kept_from AND i < kept_from + kept THEN c
        WHEN kind = 'street' AND c RLIKE '[0-9]' THEN {random_char("123456789")}
        WHEN kind = 'ipv6' AND c != ':' THEN {random_char("0123456789abcdef")}
        {cases} ELSE c END), '')"""


def _generate_name(is_given: bool) -> str:
    """Return SQL for a name with the same script and gender as the value.

    Early attempts at a given name pick a common one. All other names are built from syllables.
    """
    cases = []
    inferred_female = f"if(female_lead = 0, value RLIKE {quote_sql_string(FEMALE_GIVEN_NAME_PATTERN)}, female_lead > 0)"
    for script, lexicon in reversed(NAME_LEXICONS.items()):
        stem = _concat_repeated(
            "growth + 1" if is_given else "growth + 2",
            _random_choice(lexicon.syllables, "n"),
        )
        endings = lexicon.given_endings if is_given else lexicon.family_endings
        female, male = (
            f"{stem} || {_random_choice(options, '0')}" for options in endings
        )
        is_female = f"value RLIKE {quote_sql_string(FEMALE_FAMILY_NAME_PATTERN)}"
        if is_given:
            female = (
                f"if(growth = 0, {_random_choice(lexicon.given[0], '0')}, {female})"
            )
            male = f"if(growth = 0, {_random_choice(lexicon.given[1], '0')}, {male})"
            listed_as_female = f"value IN {tuple(lexicon.given[0].lower().split())}"
            is_female = (
                f"if(kind = 'given_name', {listed_as_female}, {inferred_female})"
            )
        in_script = (
            "true"
            if script == "Latin"
            else "value RLIKE " + quote_sql_string(rf"^\p{{Is{script}}}")
        )
        cases.append(f"WHEN {in_script} THEN if({is_female}, {female}, {male})")
    return f"CASE {' '.join(cases)} END"


def _generate_ipv4() -> str:
    """Return SQL for an IPv4 address whose octets have the same widths as the value's.

    Later attempts allow any width and, if all of those are in use, append extra digits.
    """
    return f"""array_join(transform(split(value, '[.]'), (number, i) -> CASE
        WHEN growth > 0 THEN {_draw(256, "i")}
        WHEN length(number) = 1 THEN {_draw(10, "i")}
        WHEN length(number) = 2 THEN 10 + {_draw(90, "i")}
        ELSE 100 + {_draw(156, "i")} END), '.') || substr(extra, 2)"""


def _append_luhn_digit(digits: str) -> str:
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)]"
    terms = f"transform(split(reverse({digits}), ''), (d, i) -> if(i % 2 = 0, {doubled}, int(d)))"
    return (
        f"{digits} || pmod(-aggregate({terms}, 0, (total, term) -> total + term), 10)"
    )


def _build_iban(country: str, account: str) -> str:
    mod97_step = (
        "(rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97"
    )
    remainder = f"aggregate(split({account} || {country} || '00', ''), 0, {mod97_step})"
    return f"{country} || lpad(98 - {remainder}, 2, '0') || {account}"
