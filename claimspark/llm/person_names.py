"""Lexicons, titles and patterns for personal names in each supported script."""

from typing import NamedTuple


class NameLexicon(NamedTuple):
    """Common names and the parts used to generate synthetic ones, as whitespace-separated strings.

    ``given``, ``given_endings`` and ``family_endings`` are ``(female, male)`` pairs.
    """

    given: tuple[str, str]
    syllables: str
    given_endings: tuple[str, str]
    family_endings: tuple[str, str]


NAME_LEXICONS = {
    "Latin": NameLexicon(
        given=(
            """Alice Amélie Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima
            Hannah Helga Ingrid Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie
            Mary María Monika Nathalie Olivia Patricia Priya Sarah Sofía Sophie Susan Ursula""",
            """Ahmed Alejandro Andreas Antonio Carlos Charles Daniel David François Hans Jacques
            James Javier John Joseph José Juan Jürgen Klaus Lukas Manuel Matthew Michael Miguel
            Mohammed Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William
            Wolfgang""",
        ),
        syllables="bar bel cor dal fer gal hal jor kel lor mar nor ros sel tor val",
        given_endings=("a ia ina ella", "o us an ius"),
        family_endings=("son berg ez ton ier ley", "son berg ez ton ier ley"),
    ),
    "Cyrillic": NameLexicon(
        given=(
            "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        ),
        syllables="бел вер гор дан зор кор лад мил рад сар тим яр",
        given_endings=("а ина ана ица", "ан ий ослав омир"),
        family_endings=("ова ина ская", "ов ин ский"),
    ),
    "Greek": NameLexicon(
        given=(
            "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
            "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
        ),
        syllables="βαρ γαλ δαμ θερ καλ λαρ μαν νικ παρ σαρ φιλ χαρ",
        given_endings=("ία ίνα ούλα", "ίας ίνος έας"),
        family_endings=("άκη ίδου οπούλου", "άκης ίδης όπουλος"),
    ),
}

# Honorifics indicating that the following capitalised words are a name.
FEMALE_TITLES = "Frau Madame Miss Mlle Mme Mrs Ms".split()
MALE_TITLES = "Herr Monsieur Mr".split()
ACADEMIC_TITLES = "Dr Prof".split()
# These often precede two family names, so they do not imply that the first word is a given name.
SPANISH_TITLES = "Señor Señora Sr Sra".split()
TITLES = FEMALE_TITLES + MALE_TITLES + ACADEMIC_TITLES + SPANISH_TITLES

# Lowercase particles that can precede part of a name.
PARTICLES = "da,de,de la,de los,del,des,di,du,van,van den,van der,von,von der".split(
    ","
)

# Suffixes of predominantly female given names in Latin, Cyrillic and Greek script.
FEMALE_GIVEN_NAME_PATTERN = "(a|ette|ine|[ая]|[αάηή])$"

# Suffixes of exclusively female family names: Russian forms, and Greek forms without a final sigma.
FEMALE_FAMILY_NAME_PATTERN = r"([ое]ва|ёва|ина|ая|[αάηή]|ο[υύ])$"
