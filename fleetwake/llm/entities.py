"""Patterns, name lists and alphabets for detecting and replacing personal data (PII) in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Ana Anna Barbara Carmen Claire Elena Elizabeth Emily Emma
        Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria
        María Marie Mary Nancy Olivia Patricia Priya Sandra Sarah Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Bob Brian Carlos Charles Daniel David Edward François
        George Hans Henry Jacques James John José Joseph Juan Kevin Klaus Luis Matthew Michael
        Miguel Paul Peter Pierre Richard Robert Stefan Steven Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
# Family name suffixes that indicate gender.
GENDERED_SUFFIXES = """dóttir ev eva ov ova ová ska ski son
    ев ева ин ина ов ова ская ский ης ος ου""".split()
# Street designators: a word after the name, a suffix of the name, or a word before the name.
STREET_TYPES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street".split()
STREET_SUFFIXES = "allee gasse platz strasse straße weg".split()
STREET_PREFIXES = (
    "allée avenida avenue boulevard calle chemin impasse paseo plaza quai rue".split()
)
# Particles allowed between a street prefix and the street name.
PARTICLES = "de del des du la las los".split()
# Replacement alphabets by character class: digits, and each script's vowels and consonants.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילסעקרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह",
    r"\p{IsHan}": "东云光华国天安山文明林永海清玉",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}

_WORD_START = r"(?<![\p{Ll}\p{Lu}\d])"
_WORD_END = r"(?![\p{Ll}\p{Lu}\d])"
_NUMBER_START = r"(?<!\d[.,-])"
_NUMBER_END = rf"{_WORD_END}(?![.-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}"
_HEX_GROUP = rf"(?::{_HEX}{{1,4}})"
_HEX_END = rf"{_WORD_END}(?!::?{_HEX}|\.\d)"
_NAME_WORD = r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}{1,30}"
_HOUSE_NUMBER = rf"(?=\d){_NUMBER_START}\d{{1,5}}[A-Fa-f]?{_NUMBER_END}"
_PREFIXED_STREET = (
    rf"(?i:{'|'.join(STREET_PREFIXES)})(?: (?:{'|'.join(PARTICLES)})){{0,2}}"
    rf"(?:[ -]{_NAME_WORD}){{1,3}}{_WORD_END}"
)

# Fixed-format entities. If two patterns match at the same position, the first takes precedence.
ENTITY_PATTERNS = {
    "email": r"(?<![\p{L}._%+-])[\p{L}\d._%+-]++@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    "iban": rf"[A-Z]{{2}}\d\d ?[A-Z\d]{{4}}(?: ?\d{{4}}){{2,6}}(?: ?\d{{1,3}})?{_WORD_END}",
    "ip": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}{_WORD_END}(?!\.\d)",
    # Match only global and local addresses to avoid false positives on code like a::b or x[2000::2].
    "ipv6": rf"(?=[23Ff])(?i:[23]{_HEX}{{3}}(?=:{_HEX})|f[cd]{_HEX}{{2}}|fe80)"
    rf"(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}}){_HEX_END}",
    "mac": rf"(?={_HEX}{{2}}:)(?<!\b{_HEX}{{2}}:){_HEX}{{2}}(?::{_HEX}{{2}}){{5}}{_HEX_END}",
    "ssn": rf"(?=\d){_NUMBER_START}\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}",
    "card": rf"(?=\d){_NUMBER_START}"
    rf"(?:\d{{4}}(?:[ -]?\d{{4}}){{3}}|3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}}){_NUMBER_END}",
    "phone": rf"(?=[+(\d]){_NUMBER_START}"
    r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    rf"|\+\d{{1,3}}(?: ?\(\d{{1,4}}\))?(?:[ .-]?\d){{7,11}}){_NUMBER_END}",
    "street": rf"{_HOUSE_NUMBER}(?: {_NAME_WORD}){{1,3}} (?:{'|'.join(STREET_TYPES)}){_WORD_END}"
    rf"|{_HOUSE_NUMBER},? {_PREFIXED_STREET}"
    rf"|(?=\p{{Lu}})(?:{_PREFIXED_STREET},?|.\p{{Ll}}{{5,40}}+(?= \d)"
    rf"(?<={'|'.join(STREET_SUFFIXES)})) {_HOUSE_NUMBER}",
}
ENTITY_KINDS = [*ENTITY_PATTERNS, "given_name", "family_name"]

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_FULL_NAME = (
    rf"(?=\p{{Lu}}){_WORD_START}(?:(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}"
    rf"|(?=(?:{'|'.join(_ALL_GIVEN_NAMES)})[ -]\p{{Lu}}))"
    rf"({_NAME_WORD}(?: \p{{Lu}}\.)?(?:[ -]{_NAME_WORD}){{0,2}}){_WORD_END}"
)


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regular expression that matches every entity mention in ``text``.

    A person's name is detected by a title or a known given name followed by capitalised words. Each
    word of the name then matches anywhere in that text, including on its own or in upper case.
    """
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_FULL_NAME)), " ")
    words = F.array_distinct(F.regexp_extract_all(full_names, F.lit(_NAME_WORD), 0))
    variants = F.transform(
        words, lambda word: F.concat_ws("|", F.lit(""), word, F.upper(word))
    )
    # Start the name group with a never-matching alternative, since the text may contain no names.
    prefix = (
        rf"{_WORD_START}(?:{'|'.join(ENTITY_PATTERNS.values())}|(?=\p{{Lu}})(?:(?!)"
    )
    return F.concat(F.lit(prefix), F.array_join(variants, ""), F.lit(f"){_WORD_END})"))


def classify_mention(mention: Column) -> Column:
    """Classify a mention as one of ``ENTITY_KINDS``."""
    cases = [
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in ENTITY_PATTERNS.items()
    ]
    is_given_name = F.lower(mention).isin([name.lower() for name in _ALL_GIVEN_NAMES])
    return F.coalesce(
        *cases, F.when(is_given_name, "given_name").otherwise("family_name")
    )
