"""Finds personal data and secrets in text, with built-in functions.

A *mention* is a cue that may stay, such as a country code or `token = "`, followed by a value that
must go. Mentions of one kind with the same *identity* mean the same, however they are written.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. A surrogate is drawn from the same list.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Helen "
        "Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary "
        "Monika Nancy Olivia Patricia Priya Sabine Sarah Sophie Susan"
    ),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Bob Carlos Charles Daniel David François George Hans Jacques James "
        "Javier John José Joseph Juan Jürgen Klaus Luis Mark Matthew Michael Miguel Paul Peter "
        "Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang"
    ),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Common Chinese surnames: those that seldom start another word, and those that often do.
HAN_SURNAMES = "王李张刘陈杨赵吴徐孙胡朱郭罗郑梁宋唐韩冯邓曹彭肖董袁潘蒋蔡"
_AMBIGUOUS_HAN_SURNAMES = "黄周马高林何谢曾"

# Latin, Greek and Cyrillic letters, and digits. Scripts without spaces may touch a mention.
_WORD_CHARS = r"A-Za-z0-9À-ɏΆ-ϿЀ-ӿ"
_START = rf"(?<![{_WORD_CHARS}])"
_END = rf"(?![{_WORD_CHARS}])"

_TITLES_BY_GENDER = {
    "female": "Mrs|Ms|Miss|Frau|Mme|Mlle|Madame|Sra|Señora|[Гг]оспожа|[Κκ]υρία",
    "male": "Mr|Herr|Monsieur|Sr|Señor|[Гг]осподин|[Κκ]ύριος",
}
_TITLES = rf"(?:Dr|Prof|{'|'.join(_TITLES_BY_GENDER.values())})\.?"
# Capitalised words that often follow a name without being part of it.
_NAME_STOPWORDS = (
    "The|This|That|These|Those|There|Then|They|She|It|Its|We|You|His|Her|Our|And|But|If|In|On|At|"
    "As|For|From|With|When|What|Please|Thanks|Der|Die|Und|Les|Une|Los|Las|Una|"
    "University|College|School|Institute|Hospital|Street|Avenue|Road|Foundation|Museum|"
    "Dear|President|Chancellor|Minister|Senator"
)
_NAME = (
    rf"(?!(?:{_NAME_STOPWORDS}){_END})"
    + r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
)
_GIVEN_NAME_PATTERN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_PERSON = (
    rf"(?=[\p{{Lu}}гκ]){_START}(?:{_TITLES} |(?=(?:{_GIVEN_NAME_PATTERN}) {_NAME}))"
    rf"({_NAME}(?: {_NAME}){{0,2}}){_END}"
)

# Words that tend to stand before a person's name, and after it.
_CUES_BEFORE = (
    "met|told|asked|married|interviewed|[Aa]ccording to|[Tt]hanks to|[Ww]ritten by|[Ss]igned by|"
    "Dear|President|Chancellor|Minister|Senator"
)
_CUES_AFTER = (
    "said|says|met|told|asked|wrote|married|died|was born|"
    "sagte|schrieb|a dit|a écrit|dijo|escribió|сказала?|είπε"
)
# The pair is only looked at, so that each word can also start the next one.
_PAIR = rf"(?=\p{{Lu}}){_START}(?=({_NAME} {_NAME}){_END})(?!{_TITLES} )"
_CUED_PAIR = (
    rf"{_PAIR}(?:(?<={_START}(?:{_CUES_BEFORE}) )|(?=\1 (?:{_CUES_AFTER}){_END}))"
)

# Chinese has no capitals or spaces. A name is told by a title after it, by an introduction before
# it, or by standing alone in a text of another script.
_HAN = "[一-鿿]"
_HAN_TITLES_BY_GENDER = {"female": "女士|小姐", "male": "先生"}
_HAN_SURNAME = f"{_HAN}(?<=[{HAN_SURNAMES}{_AMBIGUOUS_HAN_SURNAMES}])"
_HAN_NAME = f"{_HAN_SURNAME}(?:(?![{HAN_SURNAMES}]){_HAN}){{1,2}}"
_HAN_PERSON = (
    f"{_HAN_NAME}(?:(?=教授|博士|老师|医生|{'|'.join(_HAN_TITLES_BY_GENDER.values())})"
    f"|(?!{_HAN})(?<=(?:(?:[我名]叫|姓名[:：]){_HAN}|[a-z] [{HAN_SURNAMES}]){_HAN}{{1,2}}))"
)

_DOMAIN = rf"(?:[{_WORD_CHARS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"[0-9A-Fa-f]{1,4}"
_IBAN = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{1,4}){2,7})"
_SECRET_NAME = r"(?i:(?:api|access|secret|private)[_-]?key|secret|token|passw(?:or)?d)"
# A value without any letter or digit, such as a row of stars, is a mask and hides nothing.
_QUOTED_SECRET = r"""(?=[^\s"'\p{L}\d]*+[\p{L}\d])[^\s"']{6,}+"""

# Kind, cue and value of each pattern. Where two fit, the first counts.
_PATTERNS = (
    ("email", "", rf"[{_WORD_CHARS}][{_WORD_CHARS}._%+-]{{0,63}}+@{_DOMAIN}"),
    ("secret", rf"""{_SECRET_NAME}["']? {{0,4}}[=:] {{0,4}}["']""", _QUOTED_SECRET),
    (
        "secret",
        rf"{_SECRET_NAME} {{0,4}}[=:] {{0,4}}",
        r"(?=[A-Za-z_+/-]*+\d)[\w+/-]{8,}+",
    ),
    ("secret", r"AKIA|gh[oprsu]_|xox[abp]-|sk_live_", r"[A-Za-z0-9-]{16,}+"),
    ("iban", "", _IBAN),
    (
        "card",
        "",
        r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
    ),
    ("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    ("ipv4", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    ("ipv6", "", rf"(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}}"),
    (
        "phone",
        r"(?:\+?1[ .-]?)?",
        r"(?:\(\d{3}\) ?|\d{3}[.-]|[2-9]\d\d )\d{3}[ .-]\d{4}",
    ),
    ("phone", r"\+(?:\d{1,3}[ .-]|\d)", r"(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,11}"),
)
_ANY_PATTERN = "|".join(f"(?:{cue})(?:{value})" for _, cue, value in _PATTERNS)
# Each pattern above needs one of these, which are much quicker to look for.
_NEEDED_SIGN, _NEEDED_WORD = r"[0-:@=_-]", "AKIA"

DIGIT_KINDS = ("card", "ssn", "phone")
NAME_KINDS = ("given_name", "surname")
CASELESS_KINDS = ("email", "ipv6", *NAME_KINDS)


def has_mention(text: Column) -> Column:
    """Whether `mention_pattern` finds anything without being told of people; false for null."""
    possible = text.rlike(_NEEDED_SIGN) | text.contains(_NEEDED_WORD)
    found = (possible & text.rlike(f"{_START}(?:{_ANY_PATTERN}){_END}")) | text.rlike(
        _PERSON
    )
    return F.coalesce(found | text.rlike(_HAN_PERSON), F.lit(False))


def mention_pattern(text: Column, people: Column) -> Column:
    """The pattern of all mentions in this text.

    A person is introduced by a title or a listed given name, or is one of the known `people`, an
    array that may be null. Each part of such a name is then a mention wherever it stands in the
    text, also alone or in capitals.
    """
    introduced = _extract_all(text, _PERSON, 1), _extract_all(text, _HAN_PERSON, 0)
    # Descending order puts a name before any shorter one that it starts with.
    parts = F.sort_array(
        split_name_parts(F.concat(*introduced, F.coalesce(people, F.array()))), False
    )
    names = F.transform(
        parts, lambda part: F.concat(F.lit("|"), part, F.lit("|"), F.upper(part))
    )
    return F.concat(
        F.lit(f"{_START}(?:{_ANY_PATTERN}"), F.array_join(names, ""), F.lit(f"){_END}")
    )


def split_name_parts(names: Column) -> Column:
    """The distinct words of an array of names."""
    return F.array_remove(
        F.array_distinct(F.split(F.array_join(names, " "), "[ -]")), ""
    )


def extract_cued_words(text: Column) -> Column:
    """The distinct capitalised words that stand where only a person's name fits."""
    return split_name_parts(
        F.concat(_extract_all(text, _PERSON, 1), _extract_all(text, _CUED_PAIR, 1))
    )


def extract_capitalised_pairs(text: Column) -> Column:
    """Every two words in a row that are written like a name, without repeats."""
    return F.array_distinct(_extract_all(text, _PAIR, 1))


def has_capitalised_pair(text: Column) -> Column:
    return F.coalesce(text.rlike(_PAIR), F.lit(False))


def extract_prose_words(text: Column) -> Column:
    """The distinct words outside addresses, paths and handles, where names lose their capitals."""
    prose = F.regexp_replace(text, r"(?<!\S)(?=\S*?(?:[@_/]|\.\p{Ll}))\S++", "")
    return F.array_distinct(_extract_all(prose, r"(?:O['’])?\p{L}++", 0))


def extract_titled_names(text: Column) -> Column:
    """A struct that lists by gender the given names beside a title, as in "Ms. Zelda Quill"."""

    def titled(gender: str) -> Column:
        after = _extract_all(
            text, rf"{_START}(?:{_TITLES_BY_GENDER[gender]})\.? ({_NAME}) {_NAME}", 1
        )
        before = _extract_all(
            text, f"{_HAN_NAME}(?={_HAN_TITLES_BY_GENDER[gender]})", 0
        )
        return split_name_parts(F.concat(after, before)).alias(gender)

    return F.struct(*map(titled, _TITLES_BY_GENDER))


def parse_mention(mention: Column) -> Column:
    """The `kind` and the `value` of a mention. The kind is null if a checksum is wrong."""
    checks = {
        "card": luhn_checksum(_extract_digits(mention)) == 0,
        "iban": iban_checksum(mention) == 1,
    }

    def parsed(kind: Column, value: Column) -> Column:
        return F.struct(kind.alias("kind"), value.alias("value"))

    readings = []
    for name, cue, value in _PATTERNS:
        whole = f"^(?:{cue})({value})$"
        kind = F.when(checks[name], name) if name in checks else F.lit(name)
        reading = parsed(kind, F.regexp_extract(mention, whole, 1))
        readings.append(F.when(mention.rlike(whole), reading))
    name_kind = F.when(
        mention.rlike(f"(?iu)^(?:{_GIVEN_NAME_PATTERN})$"), "given_name"
    ).otherwise("surname")
    return F.coalesce(*readings, parsed(name_kind, mention))


def identity(kind: Column, value: Column) -> Column:
    """A value without the punctuation or case that doesn't change what it refers to."""
    return (
        F.when(kind.isin(*DIGIT_KINDS), _extract_digits(value))
        .when(kind.isin(*CASELESS_KINDS), F.lower(value))
        .when(kind == "iban", F.replace(value, F.lit(" ")))
        .otherwise(value)
    )


def luhn_checksum(digits: Column) -> Column:
    """The checksum of a card number, which is 0 for a valid one."""

    def weighted(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.ascii(F.when(place % 2 == 1, doubled).otherwise(digit)) - ord("0")

    terms = F.transform(F.split(F.reverse(digits), ""), weighted)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def iban_checksum(account: Column) -> Column:
    """The checksum of a bank account (ISO 13616), which is 1 for a valid one."""

    def append(remainder: Column, symbol: Column) -> Column:
        number = F.conv(symbol, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(F.replace(rotated, F.lit(" ")), ""), F.lit(0), append)


def _extract_all(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")
