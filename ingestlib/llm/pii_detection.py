"""Detect PII with Spark's built-in regex functions and normalize each mention to a canonical entity value."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ingestlib.functions.sql import let, literal, named_struct

# Common given names by script and gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """alice anna barbara camille carmen claire elena elizabeth emily emma isabel jane jennifer
        julia laura linda lucia maria marie mary olivia sarah sophie susan""".split(),
    (
        "latin",
        "male",
    ): """andrew antonio carlos daniel david george hans james javier john jose juan klaus louis luis
        michael paul peter pierre richard robert stefan thomas william""".split(),
    (
        "cyrillic",
        "female",
    ): "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    ("greek", "female"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία".split(),
    (
        "greek",
        "male",
    ): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Titles that precede a name, particles within a name, and gendered family name suffixes.
_TITLES = "Dr Dra Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra".split()
_PARTICLES = "da de der di van von".split()
_GENDER_ENDINGS = "[oe]va?|sk[aiy]|[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|η"
# English street suffixes.
_STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way".split()

# Latin, Greek and Cyrillic letters. Scripts without spaces are excluded because numbers directly adjoin their words.
_LETTERS = "a-zA-ZÀ-ÖØ-öø-ɏΆ-ӿ"
_START = f"(?<![{_LETTERS}0-9])"
_END = f"(?![{_LETTERS}0-9])"
_NUMBER_START = r"(?<!\d[.-])"
_NUMBER_END = rf"{_END}(?![.-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_KEYWORD = (
    r"""(?i:token|secret|password|passwd|key)["']?\s{0,3}[=:]\s{0,3}["']?|Bearer\s"""
)

_NUMBERS = {
    "card": r"\d{16}|[3-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "ip_address": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "phone": r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\(?\d\)?){6,13}[ -]?\d",
}
_HEXTETS = r"\p{XDigit}{1,4}(?::\p{XDigit}{1,4})"
_CODES = {
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "ipv6_address": rf"(?=\p{{XDigit}}{{4}}:)(?:{_HEXTETS}{{7}}|{_HEXTETS}{{1,5}}::{_HEXTETS}{{0,4}})",
    "street_address": rf"\d{{1,5}}[A-Za-z]?(?: \p{{Lu}}\p{{Ll}}{{1,30}}+){{1,3}} (?:{'|'.join(_STREET_WORDS)})",
}
_DOMAIN = rf"(?:[{_LETTERS}0-9-]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}"
_EMAIL = rf"[{_LETTERS}0-9][{_LETTERS}0-9._%+-]{{0,63}}+@{_DOMAIN}{_END}"
_SECRET = (
    rf"(?=[A-Za-z_+/-]{{0,64}}+\d)(?<={_KEYWORD})[\w+/-]{{8,}}+"
    rf"|AKIA[0-9A-Z]{{16}}{_END}|(?:gh[pousr]_|sk[_-]|xox[abp]-)(?=[A-Za-z_-]{{0,64}}+\d)[\w-]{{20,}}+"
)
_ANY_NUMBER = (
    rf"(?=[\d(+]){_NUMBER_START}(?:{'|'.join(_NUMBERS.values())}){_NUMBER_END}"
)
_FORMATTED = f"{_START}(?:{_SECRET}|{_EMAIL}|(?:{'|'.join(_CODES.values())}){_END}|{_ANY_NUMBER})"

_GIVEN = "|".join(name.capitalize() for name in ALL_GIVEN_NAMES)
_TITLE = rf"(?:{'|'.join(_TITLES)})\.? "
_NAME = r"(?:O')?\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
_NEXT_NAME = rf" (?:\p{{Lu}}\. |(?:{'|'.join(_PARTICLES)}) ){{0,2}}{_NAME}{_END}"
_NAME_TRIGGER = rf"(?:(?:{_TITLE}){{1,3}}+|(?=(?:{_GIVEN}){_NEXT_NAME}))"
_PERSON = rf"(?=\p{{Lu}}){_START}{_NAME_TRIGGER}({_NAME}{_END}(?:{_NEXT_NAME}){{0,2}})"


def with_mentions(df: DataFrame) -> DataFrame:
    """Add the PII ``mentions`` in ``text`` and the ``gaps`` before, between and after them. Both are NULL for NULL text.

    Each mention has a ``spelling`` (the matched text), a ``kind``, and a normalized ``value`` shared by all variants
    of the entity. The kinds are email, phone, card, iban, national_id, ip_address, ipv6_address, street_address,
    secret, given_name and family_name. A person is matched as up to three names that follow a title or start with a
    known given name. Each of those names is then matched throughout the document, even on its own or in uppercase.
    """
    people_sql = f"regexp_extract_all(text, {literal(_PERSON)}, 1)"
    names_sql = f"array_join(array_distinct(regexp_extract_all(array_join({people_sql}, ' '), {literal(_NAME)}, 0)), '|')"
    name_pattern_sql = f"concat({literal(f'|{_START}(?:')}, names, '|', upper(names), {literal(f'){_END}')})"
    with_matches = (
        df.selectExpr("*", f"{names_sql} AS names")
        .selectExpr(
            "* EXCEPT (names)",
            f"concat({literal(_FORMATTED)}, if(names = '', '', {name_pattern_sql})) AS pattern",
        )
        .selectExpr("*", "regexp_extract_all(text, pattern, 0) AS spellings")
    )
    return with_matches.selectExpr(
        "* EXCEPT (pattern, spellings)",
        f"transform(spellings, spelling -> {_parse_mention('spelling')}) AS mentions",
        "if(array_size(spellings) = 0, array(text), split(text, pattern)) AS gaps",
    )


def _parse_mention(spelling: str) -> str:
    def build_struct(kind: str) -> str:
        return named_struct(
            {"spelling": spelling, "kind": kind, "value": _value(spelling, kind)}
        )

    return let(_classify_mention(spelling), build_struct)


def _classify_mention(spelling: str) -> str:
    patterns = (
        _NUMBERS
        | _CODES
        | {
            "email": _EMAIL,
            "secret": r".*\d.*|AKIA.{16}",
            "given_name": f"(?iu:{_GIVEN})",
        }
    )
    cases = (
        f"WHEN {spelling} RLIKE {literal(f'^(?:{pattern})$')} THEN '{kind}'"
        for kind, pattern in patterns.items()
    )
    return f"CASE {' '.join(cases)} ELSE 'family_name' END"


def _value(spelling: str, kind: str) -> str:
    """Build the SQL expression that normalizes a mention.

    Adds the country code to phone numbers, and strips gendered family name suffixes and street suffixes.
    """
    digits_sql = rf"regexp_replace({spelling}, '\\D', '')"
    return f"""CASE
        WHEN {kind} IN ('card', 'national_id') OR {kind} = 'phone' AND startswith({spelling}, '+') THEN {digits_sql}
        WHEN {kind} = 'phone' THEN lpad({digits_sql}, 11, '1')
        WHEN {kind} = 'family_name' THEN regexp_replace(lower({spelling}), '(?<=...)(?:{_GENDER_ENDINGS})$', '')
        WHEN {kind} = 'street_address' THEN regexp_replace(lower({spelling}), ' [a-z]+$', '')
        WHEN {kind} IN ('secret', 'iban') THEN replace({spelling}, ' ')
        ELSE lower({spelling}) END"""
