"""Pseudonymize PII with synthetic values of the same kind, so that texts stay natural and consistent.

Each entity's surrogate is derived from a keyed hash of its value, so it is the same in every document.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import hmac
import string
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from ingestlib.functions.sql import let, literal
from ingestlib.llm.documents import carried
from ingestlib.llm.pii_detection import GIVEN_NAMES, with_mentions
from ingestlib.operators.joins import lookup_join
from ingestlib.workspace import materialize, create_small_df

MAX_FORMAT_ATTEMPTS = 8

_SURROGATE_SCHEMA = "kind string, value string, surrogate string"
_FALLBACK_TAG = "concat('[', kind, '-', left(seed, 16), ']')"

# Each character is replaced from the alphabet of the first class it matches. Unmatched characters are unchanged.
_WORD_CLASSES = {
    "[0-9]": string.digits,
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζκλμνπρτφχ",
}
_SECRET_CLASSES = {
    "[0-9]": string.digits,
    "[a-z]": string.ascii_lowercase,
    "[A-Z]": string.ascii_uppercase,
}
_HEX_CLASSES = {"[0-9]": string.digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}


def replace_personal_data(documents: DataFrame, key: str | None = None) -> DataFrame:
    """Replace each PII mention that ``with_mentions`` detects in ``text`` with its entity's surrogate.

    Each mention's punctuation, casing and gender suffix are preserved. Returns every row with its other columns,
    followed by ``text``, ``n_replaced`` and ``replacements`` (kind and surrogate, in order); input columns with
    these names are overwritten. See ``assign_surrogates`` for ``key``. Only documents with mentions are shuffled.
    Intermediate results in the shared folder contain the original values, so secure it like the input.

    Texts are scanned in full regardless of length. Those without mentions, including NULL and empty texts, are
    returned unchanged. Duplicate rows and NULL ids get no special handling, and empty input returns no rows.
    """
    rows = documents.select(
        carried(documents, "text", "n_replaced", "replacements"),
        col("text").cast("string"),
    )
    annotated, _ = materialize(
        with_mentions(rows)
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    )
    has_mentions = coalesce(array_size("mentions"), lit(0)) > 0

    mentions = annotated.select(
        "row", posexplode("mentions").alias("place", "mention")
    ).select("*", "mention.*")
    replacement = f"struct(kind, {_format_like_mention('kind', 'spelling', 'value', 'surrogate')} AS surrogate) AS replacement"
    replacements = (
        lookup_join(
            mentions, assign_surrogates(mentions, key), ["kind", "value"], "inner"
        )
        .selectExpr("row", f"struct(place, {replacement}) AS placed")
        .groupBy("row")
        .agg(expr("sort_array(collect_list(placed)).replacement AS replacements"))
    )
    unchanged = annotated.filter(~has_mentions).withColumn("replacements", array())
    return unchanged.unionByName(
        annotated.filter(has_mentions).join(replacements, "row")
    ).selectExpr(
        "carried.*",
        "array_join(zip_with(gaps, replacements, (gap, next) -> concat_ws('', gap, next.surrogate)), '') AS text",
        "bigint(array_size(replacements)) AS n_replaced",
        "replacements",
    )


def assign_surrogates(
    entities: DataFrame,
    key: str | None = None,
    format_attempts: int = MAX_FORMAT_ATTEMPTS,
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``value``) pair.

    Digits map to digits, and letters to vowels or consonants of the same script. Cards and accounts get valid
    check digits, addresses stay valid, and phone numbers keep their region. A surrogate that collides with any
    original value or another entity's surrogate is regenerated. After ``format_attempts`` collisions, the entity
    falls back to a tag such as ``[ip_address-1f3a...]``. Given names are a small closed set, so each is instead
    mapped to another name of the same script and gender.

    The same secret ``key`` produces the same surrogates across runs, except for collisions. If omitted, the key is
    derived from the full set of entities, so it is reproducible on the same corpus and unknown to anyone without it.
    """
    digest = expr(
        "concat_ws(':', bit_xor(xxhash64(1, kind, value)), bit_xor(xxhash64(2, kind, value)))"
    )
    originals, corpus_key = materialize(
        entities.select("kind", "value").distinct(), digest
    )
    key = corpus_key if key is None else key

    given_names = create_small_df(
        entities.sparkSession, _given_name_cycles(key), _SURROGATE_SCHEMA
    )
    assigned = [given_names]
    pending = originals.filter("kind <> 'given_name'")
    for attempt in count():
        seed = f"sha2(concat({literal(key)}, sha2(concat_ws(':', {literal(key)}, {attempt}, kind, value), 256)), 256)"
        surrogate = (
            _generate_surrogate("kind", "value", "seed")
            if attempt < format_attempts
            else _FALLBACK_TAG
        )
        candidates = pending.selectExpr("*", f"{seed} AS seed").selectExpr(
            "kind", "value", f"{surrogate} AS surrogate"
        )
        reserved = reduce(
            DataFrame.union, (df.select("surrogate") for df in assigned)
        ).union(originals.select("value"))
        flagged, collision_count = materialize(
            _flag_accepted_candidates(candidates, reserved), count_if(~col("accepted"))
        )
        assigned.append(flagged.filter("accepted").drop("accepted"))
        pending = flagged.filter("NOT accepted").select("kind", "value")
        if not collision_count:
            return reduce(
                DataFrame.union,
                assigned[1:],
                originals.join(broadcast(given_names), ["kind", "value"]),
            )


def _flag_accepted_candidates(candidates: DataFrame, reserved: DataFrame) -> DataFrame:
    """Flag a candidate as ``accepted`` unless it is reserved or shared with an entity that sorts earlier."""
    combined = candidates.unionByName(reserved, allowMissingColumns=True)
    owners = combined.groupBy("surrogate").agg(
        expr("min(struct(kind, value)) AS holder")
    )
    joined = lookup_join(candidates, owners, ["surrogate"], "inner")
    return joined.selectExpr(
        "kind", "value", "surrogate", "holder = struct(kind, value) AS accepted"
    )


def _given_name_cycles(key: str) -> list[tuple[str, str, str]]:
    """Map each name one-to-one to a different name of the same script and gender, using a keyed cyclic permutation."""
    rows = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        rows += [
            ("given_name", name, next_name)
            for name, next_name in zip(cycle, cycle[1:] + cycle[:1])
        ]
    return rows


def _generate_surrogate(kind: str, value: str, seed: str) -> str:
    """Build a SQL expression that generates a surrogate of the same kind and format as ``value``."""
    octet = f"""CASE length(octet) WHEN 1 THEN 1 + {_seeded_index(seed, 'place', 9)} WHEN 2 THEN 10 + {_seeded_index(seed, 'place', 90)}
        ELSE 100 + {_seeded_index(seed, 'place', 155)} END"""
    suffix = f"substring_index({value}, '.', -1)"
    region_length = f"if(left({value}, 1) IN ('1', '7'), 1, 2)"

    def apply_format(scrambled: str) -> str:
        return f"""CASE {kind}
            WHEN 'email' THEN concat(left({scrambled}, length({scrambled}) - length({suffix})), {suffix})
            WHEN 'phone' THEN overlay({scrambled} PLACING left({value}, {region_length}) FROM 1)
            WHEN 'card' THEN {let(f"concat(left({value}, 2), substr({scrambled}, 4))", _with_check_digit)}
            WHEN 'street_address' THEN regexp_replace({scrambled}, '^0', '1')
            ELSE {scrambled} END"""

    is_hex = rf"{kind} = 'ipv6_address' OR {kind} = 'secret' AND {value} RLIKE '^\\p{{XDigit}}+$'"
    account = _scramble(f"substr({value}, 5)", seed, _SECRET_CLASSES)
    return rf"""CASE
        WHEN {kind} = 'ip_address' THEN array_join(transform(split({value}, '\\.'), (octet, place) -> {octet}), '.')
        WHEN {kind} = 'iban' THEN {let(account, partial(_build_iban, f"left({value}, 2)"))}
        WHEN {is_hex} THEN {_scramble(value, seed, _HEX_CLASSES)}
        WHEN {kind} = 'secret' THEN {_scramble(value, seed, _SECRET_CLASSES)}
        ELSE {let(_scramble(value, seed, _WORD_CLASSES), apply_format)} END"""


def _seeded_index(seed: str, position: str, n_choices: int) -> str:
    return f"int(pmod(xxhash64({seed}, {position}), {n_choices}))"


def _scramble(value: str, seed: str, char_classes: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN letter RLIKE {literal(pattern)} THEN substr('{alphabet}', 1 + {_seeded_index(seed, 'place', len(alphabet))}, 1)"
        for pattern, alphabet in char_classes.items()
    )
    return _map_characters(value, f"CASE {cases} ELSE letter END")


def _map_characters(text: str, replacement: str) -> str:
    """Build SQL that maps each character to ``replacement``, an expression over ``letter`` and its 0-based ``place``."""
    return f"array_join(transform(split({text}, ''), (letter, place) -> {replacement}), '')"


def _with_check_digit(digits: str) -> str:
    doubled = "if(place % 2 = 0, translate(letter, '0123456789', '0246813579'), letter)"
    luhn_terms = (
        f"transform(split(reverse({digits}), ''), (letter, place) -> int({doubled}))"
    )
    return f"concat({digits}, pmod(-aggregate({luhn_terms}, 0, (total, term) -> total + term), 10))"


def _build_iban(country: str, account: str) -> str:
    digits = _map_characters(
        f"concat({account}, {country}, '00')", "conv(letter, 36, 10)"
    )
    remainder = f"aggregate(split({digits}, ''), 0, (rest, digit) -> (10 * rest + int(digit)) % 97)"
    return f"concat({country}, lpad(98 - {remainder}, 2, '0'), {account})"


def _format_like_mention(
    kind: str, mention_text: str, value: str, surrogate: str
) -> str:
    """Build SQL that formats the surrogate like the mention. Digits are right-aligned to allow for a country code."""
    remaining_digits = f"regexp_count(substr({mention_text}, place + 1), '[0-9A-Z]')"
    digit = f"if(letter RLIKE '[0-9A-Z]', substr({surrogate}, -{remaining_digits}, 1), letter)"
    cased = rf"if(substr({mention_text}, place + 1, 1) RLIKE '\\p{{Lu}}', upper(letter), letter)"
    with_suffix = (
        f"concat({surrogate}, substr(lower({mention_text}), length({value}) + 1))"
    )
    return f"""CASE
        WHEN {kind} IN ('ip_address', 'secret') OR startswith({surrogate}, '[') THEN {surrogate}
        WHEN {kind} IN ('card', 'iban', 'national_id', 'phone') THEN {_map_characters(mention_text, digit)}
        WHEN {kind} = 'given_name' THEN if({mention_text} = upper({mention_text}), upper({surrogate}), initcap({surrogate}))
        ELSE {_map_characters(with_suffix, cased)} END"""
