"""Spark SQL expressions that detect personally identifiable information (PII) in text.

A *mention* is a span of text. Its *entity* is a ``kind`` plus a ``value`` normalized for case and
separators, so differently formatted mentions of the same thing resolve to one entity.
"""

from claimspark.llm.person_names import (
    ACADEMIC_TITLES,
    FEMALE_TITLES,
    MALE_TITLES,
    NAME_LEXICONS,
    PARTICLES,
    TITLES,
)

_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_CAPITALIZED_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_PARTICLE = f"(?:(?:{'|'.join(PARTICLES)}) )?"

# Street types in English, French, Spanish and German (where they are word suffixes).
_ENGLISH_STREET = "(?:Ave|Avenue|Blvd|Boulevard|Drive|Lane|Rd|Road|St|Street)"
_FRENCH_STREET = "(?i:allée|avenue|boulevard|chemin|impasse|rue)"
_SPANISH_STREET = "(?i:avenida|calle|paseo|plaza)"
_GERMAN_STREET = r"(?:allee|gasse|platz|str\.|strasse|straße|weg)"
_STREET_NAME = f"{_PARTICLE}{_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD}){{0,2}}"
# A trailing house number must not be the start of a longer identifier.
_TRAILING_HOUSE_NUMBER = r"\d{1,4}[a-z]?(?![ .:-]\d|@)"
_ADDRESS_PATTERNS = (
    rf"\d{{1,5}}[A-Za-z]? {_STREET_NAME} {_ENGLISH_STREET}",
    rf"\d{{1,4}},? {_FRENCH_STREET} {_STREET_NAME}",
    f"{_SPANISH_STREET} {_STREET_NAME},? {_TRAILING_HOUSE_NUMBER}",
    rf"(?=\p{{L}}++\.? \d)\p{{Lu}}\p{{Ll}}{{2,30}}{_GERMAN_STREET} {_TRAILING_HOUSE_NUMBER}",
)
# Matches the street type in an address, case-insensitively.
STREET_TYPE_PATTERN = (
    f"(?i){_WORD_START}(?:{_ENGLISH_STREET}|{_FRENCH_STREET}|{_SPANISH_STREET}){_WORD_END}"
    rf"|{_GERMAN_STREET}(?= \d)"
)

# Identifier patterns by kind. If several match at the same position, the first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){1,2}(?: ?\d{4}){2,5}(?: ?\d{1,3})?"
    + _WORD_END,
    "ipv6": rf"(?:{_HEX}(?::{_HEX}){{7}}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}}){_WORD_END}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
    + _WORD_END,
    "ssn": r"\d{3}-\d\d-\d{4}" + _WORD_END,
    "phone": r"(?:(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11})" + _WORD_END,
    "street": rf"(?:{'|'.join(_ADDRESS_PATTERNS)}){_WORD_END}(?![\p{{L}}\p{{N}}_.%+-]{{0,63}}+@)",
}
# Every identifier contains one of these characters, which are much cheaper to scan for.
_IDENTIFIER_PREFILTER = "[0-9@:]"

_GIVEN_NAMES = [
    name for s in NAME_LEXICONS.values() for names in s.given for name in names.split()
]
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(_GIVEN_NAMES)})"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_NAME_PART = rf"(?:\p{{Lu}}\. ?){{0,2}}{_PARTICLE}{_CAPITALIZED_WORD}{_WORD_END}"
# A high-confidence name: titles or a known given name, followed by one to three capitalised words
# to allow for middle names and double family names.
_FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? {_PARTICLE}\p{{Lu}}){_WORD_START}"
    rf"(?:(?:{_TITLE}){{1,3}}+|{_GIVEN_NAME_PATTERN} ){_NAME_PART}(?: (?!{_TITLE}){_NAME_PART}){{0,2}}"
)


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def may_contain_mentions(text: str) -> str:
    """Build a cheap prefilter predicate that is false only if the text has no mentions."""
    checks = [
        f"{text} RLIKE {quote_sql_string(pattern)}"
        for pattern in (_IDENTIFIER_PREFILTER, _FULL_NAME)
    ]
    return f"coalesce({' OR '.join(checks)}, false)"


def extract_full_names(text: str) -> str:
    """Extract the distinct full names, including titles, as a semicolon-separated string."""
    return f"array_join(array_distinct(regexp_extract_all({text}, {quote_sql_string(_FULL_NAME)}, 0)), ';')"


def build_mention_pattern(full_names: str) -> str:
    """Build a per-text regex that matches identifiers and each word of the text's full names.

    If a name appears in full once, its parts are also matched where they appear on their own.
    """
    without_titles = (
        f"regexp_replace({full_names}, {quote_sql_string(_WORD_START + _TITLE)}, '')"
    )
    words = f"regexp_extract_all({without_titles}, {quote_sql_string(_CAPITALIZED_WORD)}, 0)"
    names = f"array_join(sort_array(array_distinct({words}), false), '|')"
    prefix = (
        rf"{_WORD_START}(?:{'|'.join(IDENTIFIER_PATTERNS.values())}|(?=\p{{Lu}})(?:"
    )
    return f"concat({quote_sql_string(prefix)}, {names}, {quote_sql_string(f'){_WORD_END})')})"


def extract_name_roles(full_names: str) -> str:
    """Extract a struct that groups the words of the full names by role.

    ``last`` holds the last word of each name. ``female``, ``male`` and ``either`` hold the first
    word of each multi-word name that follows a female, male or academic title, respectively.
    """

    def build_first_name_pattern(titles: list[str]) -> str:
        return rf"{_WORD_START}(?:{'|'.join(titles)})\.? (?:{_TITLE})*+({_CAPITALIZED_WORD}) "

    patterns = {
        "last": f"({_CAPITALIZED_WORD})(?:;|$)",
        "female": build_first_name_pattern(FEMALE_TITLES),
        "male": build_first_name_pattern(MALE_TITLES),
        "either": build_first_name_pattern(ACADEMIC_TITLES),
    }
    roles = (
        f"regexp_extract_all({full_names}, {quote_sql_string(p)}) {r}"
        for r, p in patterns.items()
    )
    return f"struct({', '.join(roles)})"


def female_lead(roles: str, mention: str) -> str:
    """Score a given name by its title: 1 if female, -1 if male, 0 if neutral, otherwise null."""
    return f"""CASE
        WHEN array_contains({roles}.female, {mention}) THEN 1
        WHEN array_contains({roles}.male, {mention}) THEN -1
        WHEN array_contains({roles}.either, {mention}) THEN 0 END"""


def classify_mention(mention: str) -> str:
    """Classify a mention as a key of ``IDENTIFIER_PATTERNS``, ``given_name`` or ``family_name``."""
    cases = [
        f"WHEN {mention} RLIKE {quote_sql_string(f'^{pattern}$')} THEN '{kind}'"
        for kind, pattern in (
            IDENTIFIER_PATTERNS | {"given_name": _GIVEN_NAME_PATTERN}
        ).items()
    ]
    return f"CASE {' '.join(cases)} ELSE 'family_name' END"


def normalize_mention(kind: str, mention: str) -> str:
    """Normalize a mention to its canonical value. Phone numbers default to the US country code."""
    digits = f"regexp_replace({mention}, '[^0-9]', '')"
    return f"""CASE
        WHEN {kind} = 'phone' THEN if(startswith({mention}, '+'), {digits}, lpad({digits}, 11, '1'))
        WHEN {kind} IN ('card', 'ssn', 'iban') THEN lower(translate({mention}, ' -', ''))
        ELSE lower({mention}) END"""
