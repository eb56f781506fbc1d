"""Replace PII with format-preserving pseudonyms, using only Spark SQL.

Each value is parsed into mixed-radix digits: decimal digits for a card number, four octets for an IP address, a day
number for a date. A keyed Feistel network encrypts the digits, and the result is rendered in the original format
with recomputed check digits (Bellare et al., "Format-preserving encryption", 2009). Pseudonyms therefore preserve
validity and length, and equal values map to the same pseudonym across documents without a lookup table.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class PiiFormat:
    """Rules to match, parse and render one PII type. The three SQL fields can reference the matched ``value``."""

    name: str
    pattern: str
    # SQL for the array of ``digit, base`` structs to encrypt.
    digits: str
    # SQL that renders the pseudonym from ``permuted``, the array of encrypted digits.
    written: str
    is_valid: str = "true"
    # Cheap prefilter regex found in every value. Texts that match no format's hint skip the full patterns.
    hint: str = "[0-9]"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _digit_struct_sql(digit: str, base: str | int) -> str:
    return f"struct(int({digit}) AS digit, int({base}) AS base)"


def _make_alphanumeric_format(
    name: str, pattern: str, is_secret: str, finish: str = "draft", **kwargs: str
) -> PiiFormat:
    """Build a format that maps digits to digits and ASCII letters to letters of the same case.

    ``is_secret`` is a SQL predicate for whether to encrypt the character at the zero-based index ``place``.
    ``finish`` is a SQL expression that post-processes the resulting ``draft``, e.g. to recompute check digits.
    """
    ascii_offset = (
        "CASE WHEN c BETWEEN '0' AND '9' THEN 48 WHEN c BETWEEN 'A' AND 'Z' THEN 65"
    )
    ascii_offset += " WHEN c BETWEEN 'a' AND 'z' THEN 97 END"
    char_struct = f"struct(place AS place, c AS c, IF({is_secret}, {ascii_offset}, NULL) AS first)"
    chars = (
        f"transform(regexp_extract_all(value, '(?s).', 0), (c, place) -> {char_struct})"
    )
    secret_filter = "filter({}, cell -> cell.first IS NOT NULL)"
    digit = _digit_struct_sql(
        "ascii(cell.c) - cell.first", "IF(cell.first = 48, 10, 26)"
    )
    replace_char = "(cell, n) -> struct(cell.place AS place, char(cell.first + n) AS c, cell.first AS first)"
    encrypted_chars = (
        f"zip_with({secret_filter.format('cells')}, permuted, {replace_char})"
    )
    draft = f"array_join(sort_array({encrypted_chars} || filter(cells, cell -> cell.first IS NULL)).c, '')"
    rendered = _let_sql("draft", _let_sql("cells", chars, draft), finish)
    return PiiFormat(
        name,
        pattern,
        f"transform({secret_filter.format(chars)}, cell -> {digit})",
        rendered,
        **kwargs,
    )


def _luhn_sum_sql(number: str) -> str:
    digits = f"reverse(regexp_extract_all({number}, '[0-9]', 0))"
    terms = f"transform({digits}, (d, i) -> IF(i % 2 = 0, int(d), int(d) * 2 - IF(int(d) > 4, 9, 0)))"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


def _iban_remainder_sql(iban: str) -> str:
    characters = (
        f"regexp_extract_all(substr({iban}, 5) || left({iban}, 4), '[0-9A-Z]', 0)"
    )
    return f"aggregate({characters}, 0, (rest, c) -> (rest * IF(c < 'A', 10, 100) + int(conv(c, 36, 10))) % 97)"


def _make_date_format(
    name: str, pattern: str, year_pos: int, month_pos: int, day_pos: int, template: str
) -> PiiFormat:
    """Build a format for dates from 1900 to 2099 (17 * 4297 days), given each field's one-based start position."""
    month_start = f"make_date(int(substr(value, {year_pos}, 4)), int(substr(value, {month_pos}, 2)), 1)"
    day = f"int(substr(value, {day_pos}, 2))"
    day_offset = f"datediff({month_start}, DATE '1900-01-01') + {day} - 1"
    digits = _let_sql(
        "n",
        day_offset,
        f"array({_digit_struct_sql('n div 4297', 17)}, {_digit_struct_sql('n % 4297', 4297)})",
    )
    date = "date_add(DATE '1900-01-01', permuted[0] * 4297 + permuted[1])"
    rendered = _let_sql(
        "d", date, f"format_string('{template}', year(d), month(d), day(d))"
    )
    return PiiFormat(
        name,
        rf"{_LEFT_BOUNDARY}{pattern}(?![0-9])",
        digits,
        rendered,
        f"{day} <= day(last_day({month_start}))",
    )


_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])"
_YEAR = r"(?:19|20)[0-9]{2}"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12][0-9]|3[01])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# Minimum value and range size for one-, two- and three-digit octets, so each octet keeps its digit count.
_OCTET_FLOOR = "array(0, 10, 100)[length(octet) - 1]"
_OCTET_BASE = "array(10, 90, 156)[length(octet) - 1]"
_HEX_GROUP = r"[0-9A-Fa-f]{1,4}"
_SECRET_LABEL = (
    r"(?i:password|passwd|secret|token|api[_-]?key)[\x22\x27]?[ ]?[=:][ ]?[\x22\x27]?"
)
_MAX_LABEL_LENGTH = len('password" = "')
_REMAINING_DIGITS_SQL = "regexp_count(substr(value, place + 1), '[0-9]')"

# If several formats match at the same position, the first one listed takes precedence.
FORMATS = (
    _make_alphanumeric_format(
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,256}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,63}",
        is_secret="place < length(value) - length(substring_index(value, '.', -1))",
        hint="@",
    ),
    _make_alphanumeric_format(
        "secret",
        rf"{_SECRET_LABEL}(?=[A-Za-z_+/-]{{0,1024}}[0-9])[0-9A-Za-z_+/-]{{8,}}+",
        # Secrets have no maximum length, so short-circuit to avoid rescanning the whole value for every character.
        is_secret=f"place >= {_MAX_LABEL_LENGTH} OR place >= length(regexp_substr(value, r'{_SECRET_LABEL}'))",
    ),
    _make_alphanumeric_format(
        "access_key",
        rf"{_LEFT_BOUNDARY}(?:A[KS]IA[0-9A-Z]{{16}}|gh[opsu]_[0-9A-Za-z]{{36}})",
        is_secret="place >= 4",
        hint="A[KS]IA|gh._",
    ),
    _make_alphanumeric_format(
        "iban",
        rf"{_LEFT_BOUNDARY}[A-Z]{{2}}[0-9]{{2}}(?:[0-9A-Z]{{11,30}}|(?: [0-9A-Z]{{4}}){{2,7}}(?: [0-9]{{1,3}})?)(?![0-9A-Z])",
        is_secret="place >= 4",
        finish=_let_sql(
            "blank",
            "overlay(draft, '00', 3)",
            f"overlay(draft, format_string('%02d', 98 - {_iban_remainder_sql('blank')}), 3)",
        ),
        is_valid=f"{_iban_remainder_sql('value')} = 1",
    ),
    _make_alphanumeric_format(
        "phone",
        rf"{_LEFT_BOUNDARY}(?:(?:\+?1[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[.-])[0-9]{{3}}[ .-][0-9]{{4}}"
        r"|\+[1-9](?:[ -]?[0-9]){8,14})(?![0-9])",
        is_secret=f"{_REMAINING_DIGITS_SQL} <= 10 AND NOT (place = 1 AND startswith(value, '+'))",
    ),
    _make_alphanumeric_format(
        "card",
        rf"{_LEFT_BOUNDARY}(?:[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4}}){{3}}"
        r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
        is_secret="place BETWEEN 1 AND length(value) - 2",
        finish=_let_sql(
            "body",
            "left(draft, length(draft) - 1)",
            f"body || pmod(-{_luhn_sum_sql('body || 0')}, 10)",
        ),
        is_valid=f"{_luhn_sum_sql('value')} % 10 = 0",
    ),
    # Valid SSNs exclude areas 000, 666 and 900-999, group 00 and serial 0000.
    PiiFormat(
        "social_security",
        rf"{_LEFT_BOUNDARY}(?!000|666)[0-8][0-9]{{2}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}}(?![0-9])",
        digits=_let_sql(
            "n",
            "cast(split(value, '-') AS ARRAY<INT>)",
            f"array({_digit_struct_sql('n[0] - IF(n[0] > 666, 2, 1)', 898)},"
            f" {_digit_struct_sql('n[1] - 1', 99)}, {_digit_struct_sql('n[2] - 1', 9999)})",
        ),
        written="format_string('%03d-%02d-%04d',"
        " permuted[0] + IF(permuted[0] < 665, 1, 2), permuted[1] + 1, permuted[2] + 1)",
    ),
    PiiFormat(
        "ip_address",
        rf"{_LEFT_BOUNDARY}(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])",
        digits=f"transform(split(value, '[.]'), octet -> {_digit_struct_sql(f'int(octet) - {_OCTET_FLOOR}', _OCTET_BASE)})",
        written=f"array_join(zip_with(split(value, '[.]'), permuted, (octet, n) -> string(n + {_OCTET_FLOOR})), '.')",
    ),
    PiiFormat(
        "ipv6_address",
        rf"(?<![0-9A-Za-z:])(?=[A-Fa-f:]{{0,38}}[0-9])"
        rf"(?:(?:{_HEX_GROUP}:){{7}}{_HEX_GROUP}|(?:{_HEX_GROUP}:){{1,6}}(?::{_HEX_GROUP}){{1,6}})(?![0-9A-Za-z:])",
        digits=f"transform(split(value, ':'), g -> {_digit_struct_sql('conv(0 || g, 16, 10)', 'pow(16, length(g))')})",
        written="array_join(zip_with(split(value, ':'), permuted, (g, n) -> lpad(lower(hex(n)), length(g), '0')), ':')",
        # Require a four-digit group to avoid false positives on slice syntax such as [1::2].
        is_valid="value RLIKE '[^:]{4}'",
    ),
    _make_date_format(
        "iso_date", rf"{_YEAR}-{_MONTH}-{_DAY}", 1, 6, 9, "%1$d-%2$02d-%3$02d"
    ),
    _make_date_format(
        "dotted_date", rf"{_DAY}\.{_MONTH}\.{_YEAR}", 7, 4, 1, "%3$02d.%2$02d.%1$d"
    ),
    _make_date_format(
        "month_first_date", rf"{_MONTH}/{_DAY}/{_YEAR}", 7, 1, 4, "%2$02d/%3$02d/%1$d"
    ),
    _make_date_format(
        "day_first_date", rf"{_DAY}/{_MONTH}/{_YEAR}", 7, 4, 1, "%3$02d/%2$02d/%1$d"
    ),
)


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace each valid PII value in ``text`` with its pseudonym under ``key``, keeping every row.

    Other columns, null texts and invalid matches (such as a wrong check digit or 30 February) are unchanged.
    Formatting variants of a value, such as a card number with and without spaces, map consistently. A card's first
    digit, country codes, top-level domains and non-ASCII letters remain in plaintext.

    Anyone with the key can reverse the pseudonyms, and query plans contain a value derived from it. To redact that
    value from logs, set ``spark.sql.redaction.string.regex`` to ``pseudonym-key-\\w+``.
    """
    if not key:
        raise ValueError("The key must not be empty")
    key_literal = f"'pseudonym-key-{hashlib.sha256(key.encode()).hexdigest()}'"

    def build_case_sql(get_sql: Callable[[PiiFormat], str]) -> str:
        return f"CASE kind {' '.join(f'WHEN {index} THEN {get_sql(fmt)}' for index, fmt in enumerate(formats))} END"

    when_clauses = (
        f"WHEN value RLIKE r'^(?:{fmt.pattern})$' THEN {index}"
        for index, fmt in enumerate(formats)
    )
    permuted = _let_sql(
        "digits",
        build_case_sql(lambda fmt: fmt.digits),
        feistel_sql("digits", key_literal),
    )
    rendered = _let_sql("permuted", permuted, build_case_sql(lambda fmt: fmt.written))
    is_valid = build_case_sql(lambda fmt: fmt.is_valid)
    pseudonym = _let_sql(
        "kind",
        f"CASE {' '.join(when_clauses)} END",
        f"IF({is_valid}, {rendered}, value)",
    )

    pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)
    replacements = (
        f"transform(regexp_extract_all(text, r'{pattern}', 0), value -> {pseudonym})"
    )
    segments = f"zip_with(split(text, r'{pattern}'), {replacements}, (gap, found) -> gap || coalesce(found, ''))"
    prefilter = "|".join(sorted({fmt.hint for fmt in formats}))
    return docs.withColumn(
        "text",
        F.expr(f"IF(text RLIKE r'{prefilter}', array_join({segments}, ''), text)"),
    )


def feistel_sql(digits: str, key: str) -> str:
    """Build SQL that encrypts an array of ``digit, base`` structs into an array of new digits.

    Rounds alternate between even and odd positions. One half is hashed with the key, and values derived from that
    hash are added to the other half, modulo each digit's base. Subtracting the same values inverts the round.
    """
    fixed_half = "array_join(filter(state, (d, i) -> i % 2 != turn % 2), ',')"
    seed = f"sha2(concat_ws('/', {key}, array_join({digits}.base, ','), string(turn), {fixed_half}), 256)"
    shift = "bigint(conv(left(sha2(seed || i, 256), 15), 16, 10))"
    next_state = f"transform(state, (d, i) -> IF(i % 2 = turn % 2, int((d + {shift}) % {digits}[i].base), d))"
    return f"aggregate(sequence(1, {FEISTEL_ROUNDS}), {digits}.digit, (state, turn) -> {_let_sql('seed', seed, next_state)})"
