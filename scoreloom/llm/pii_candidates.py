"""PII detection rules, candidate generators, and the features used to score candidates.

Patterns use Java regex syntax. Lookbehinds and possessive quantifiers keep matching linear and
avoid stack overflows on long runs of letters or digits; they do not change what is matched.
"""

from dataclasses import dataclass

from scoreloom.functions.sql import (
    Sql,
    case_when,
    let,
    matches,
    quote,
    struct,
    regex_replace,
)
from scoreloom.llm.spans import find_matches_with_context

_ANY_DIGIT = "[0-9]"
_DIGITS = regex_replace("m.value", "[^0-9]+", "")


def _passes_luhn(digits: Sql) -> Sql:
    term = "IF(i % 2 = 0, int(digit), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)])"
    terms = f"transform(regexp_extract_all(reverse(number), '[0-9]', 0), (digit, i) -> {term})"
    is_valid = f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"
    return let(
        "number", digits, f"IF(length(number) BETWEEN 13 AND 19, {is_valid}, false)"
    )


@dataclass(frozen=True)
class Rule:
    """A strict pattern whose match ``m`` is treated as PII whenever it passes ``check``.

    ``needs`` is a prefilter: a digit or substring that every match contains. Texts without it are
    skipped.
    """

    kind: str
    pattern: str
    check: Sql = "true"
    needs: str = _ANY_DIGIT


@dataclass(frozen=True)
class CandidateGenerator:
    """A high-recall pattern for possible PII. ``cues`` are keywords that often precede a match."""

    kind: str
    pattern: str
    cues: str
    needs: str = _ANY_DIGIT


_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"

RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        matches("m.value", rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    Rule("card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn(_DIGITS)),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 9 AND 15"),
)

_STANDALONE_TEMPLATE = "(?<![0-9A-Za-z])(?:{})(?![0-9A-Za-z])"
_DAY = r"[0-9]{1,2}(?:st|nd|rd|th|er|\.)?"
_SECRET_CUES = (
    "pass(?:word|wd|phrase|code|wort|e)?|pwd|contraseña|secret|token|key|bearer|credentials?"
    "|auth(?:orization|entication)?"
)
_KEY_BLOCK = "[A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "mailbox",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?: ?[\[(](?:at|AT)[\])] ?| at | AT | ?@ ?)"
        r"[\p{L}0-9-]++(?:(?: ?[\[(](?:dot|DOT)[\])] ?| dot | DOT |\.)[\p{L}0-9-]++)++",
        "e?-?mail|contact|write|reach|courriel|correo",
        needs="",
    ),
    CandidateGenerator(
        "host",
        _STANDALONE_TEMPLATE.format("(?<!:)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"),
        "ip|ipv6|mac|host|client|device|address",
        needs=":",
    ),
    CandidateGenerator(
        "account",
        _STANDALONE_TEMPLATE.format(
            "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
            "|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{8,19}"
        ),
        "account|acct|iban|card|visa|mastercard|bank|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "telephone",
        _STANDALONE_TEMPLATE.format(
            r"(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,4}){2,4}"
        ),
        "(?:tele)?phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    ),
    CandidateGenerator(
        "identity",
        _STANDALONE_TEMPLATE.format(
            "[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,8}[A-Z]?"
        ),
        "ssn|social security|passport|insurance|tax id|national id|ausweis|passeport|pasaporte",
    ),
    CandidateGenerator(
        "birthday",
        _STANDALONE_TEMPLATE.format(
            "[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:[0-9]{2}){1,2}"
            rf"|{_DAY}[ -](?:of |de )?\p{{L}}{{3,10}}+[.,]?[ -](?:de )?[0-9]{{4}}"
            rf"|[ADFJMNOS][a-z]{{2,8}}+\.? {_DAY},? [0-9]{{4}}"
        ),
        r"born|birth\w*|dob|d\.o\.b|geboren|geburts\w+|née?|naissance|naci\w+",
    ),
    CandidateGenerator(
        "address",
        _STANDALONE_TEMPLATE.format(r"[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}"),
        "address|lives?|living|resides?|home|ship|deliver",
    ),
    CandidateGenerator(
        "secret",
        r"""(?<=[=:"' ])(?<=[=:] ?["']?)[^\s"',;]{6,}+""",
        _SECRET_CUES,
        needs="",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+(?:\.[A-Za-z0-9_-]{10,}+)*+={0,2}",
        _SECRET_CUES,
        needs="",
    ),
    # Tokens that mix letters and digits, credentials embedded in URLs, and private key blocks.
    CandidateGenerator(
        "secret",
        r"""(?<![^\s"'(=])(?=[^\s"'(=0-9]*+[0-9])(?=[^\s"'(=A-Za-z]*+[A-Za-z])"""
        r"""[^\s"'(=]{5,}[^\s"'(=).,;:]""",
        _SECRET_CUES,
    ),
    CandidateGenerator(
        "secret", r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)", _SECRET_CUES, needs="://"
    ),
    CandidateGenerator(
        "secret",
        rf"-----BEGIN {_KEY_BLOCK}(?:(?:[^-]++|-(?!----))*+-----END {_KEY_BLOCK}"
        r"|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
        _SECRET_CUES,
        needs="PRIVATE KEY",
    ),
)

PII_KINDS = tuple(
    dict.fromkeys(detector.kind for detector in (*RULES, *CANDIDATE_GENERATORS))
)
GENERATED_KINDS = PII_KINDS[len(RULES) :]

# Keywords indicating that the number or code that follows is not personal data.
_NON_PII_CUES = (
    "order|invoice|ticket|isbn|version|build|commit|checksum|hash|sha|md5|serial|part|item|sku|"
    "total|price|population|published|released|updated|due|timestamp|page|file|url|name|type"
)
_UNIT_PATTERN = (
    "%|€|km|kg|ms|mb|gb|bytes|people|users|views|units|rows|dollars|euros|usd|eur"
)
_STREET_SUFFIX_PATTERN = (
    "street|st|road|rd|avenue|ave|lane|drive|boulevard|court|place|way"
)
_TLD_PATTERN = "com|org|net|edu|gov|info|io|co|uk|de|fr|es|it|nl"
_KEY_PREFIX_PATTERN = "AKIA|ASIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-|eyJ|-----BEGIN"


def find_candidate_spans(text: Sql, has_digit: Sql) -> Sql:
    """Build an array expression of the rule matches (kind, start, end) that pass their check."""

    def build_rule_spans(rule: Rule) -> Sql:
        span = struct(kind=quote(rule.kind), start="m.start", end="m.end")
        return f"transform(filter({_find_matches(rule, text, has_digit)}, m -> {rule.check}), m -> {span})"

    return f"concat({', '.join(map(build_rule_spans, RULES))})"


def candidates(text: Sql, has_digit: Sql) -> Sql:
    """Build an array expression of candidates (kind, start, end, features), which may overlap."""
    match_arrays = (
        f"transform({_find_matches(generator, text, has_digit)}, m -> {struct('m', kind=quote(generator.kind))})"
        for generator in CANDIDATE_GENERATORS
    )
    features = ", ".join(
        f"double({feature})" for feature in _feature_expressions("c.kind").values()
    )
    candidate = struct(
        kind="c.kind", start="m.start", end="m.end", features=f"array({features})"
    )
    return f"transform(concat({', '.join(match_arrays)}), c -> {let('m', 'c.m', candidate)})"


def _find_matches(
    detector: Rule | CandidateGenerator, text: Sql, has_digit: Sql
) -> Sql:
    all_matches = find_matches_with_context(text, detector.pattern)
    may_match = (
        has_digit
        if detector.needs == _ANY_DIGIT
        else f"contains({text}, {quote(detector.needs)})"
    )
    return f"IF({may_match}, {all_matches}, array())"


def _feature_expressions(kind: Sql) -> dict[str, Sql]:
    """Return numeric and boolean features of the match ``m``: format first, then context."""

    def count_matches(pattern: str) -> Sql:
        return f"regexp_count(m.value, {quote(pattern)})"

    def is_preceded_by(keywords: str) -> Sql:
        cue_pattern = rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^\n]{{0,24}}\z"
        return f"({matches('m.before', cue_pattern)} OR {matches('m.before_list', cue_pattern)})"

    cues_by_kind = {
        generator.kind: generator.cues for generator in CANDIDATE_GENERATORS
    }
    return {
        **{f"is_{name}": f"{kind} = {quote(name)}" for name in GENERATED_KINDS},
        "length": "length(m.value)",
        "digits": count_matches("[0-9]"),
        "capitals": count_matches("[A-Z]"),
        "separators": count_matches("[ .:/-]"),
        "letter_digit_changes": count_matches("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "passes_luhn": _passes_luhn(_DIGITS),
        "is_hexadecimal": matches("m.value", "^[0-9a-f]++$"),
        "opens_like_a_call": matches("m.value", r"^(?:[+(]|0[0-9]++[ ./-])"),
        "is_three_three_four": matches(
            "m.value", r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"
        ),
        "is_three_two_four": matches("m.value", "^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
        "opens_like_an_iban": matches("m.value", "^[A-Z]{2}[0-9]{2}"),
        "opens_like_a_key": matches("m.value", f"^(?:{_KEY_PREFIX_PATTERN})"),
        "is_a_login": "endswith(m.before, '://') AND startswith(m.after, '@')",
        "has_marked_at": matches("m.value", r"@| AT |[\[(](?:at|AT)"),
        "has_spelt_dot": matches("m.value", r"(?i)\Wdot\W"),
        "ends_in_a_domain": matches("m.value", rf"(?i)\W(?:{_TLD_PATTERN})$"),
        "names_a_street": matches(
            "m.value", rf"(?i) \p{{L}}++ (?:{_STREET_SUFFIX_PATTERN})\b"
        ),
        "has_own_cue": case_when(
            (f"{kind} = {quote(name)}", is_preceded_by(keywords))
            for name, keywords in cues_by_kind.items()
        ),
        "has_harmless_cue": is_preceded_by(_NON_PII_CUES),
        "is_assigned": matches("m.before", r"""= ?["']?\z"""),
        "follows_a_currency": matches("m.before", r"[$€£] ?\z"),
        "has_unit": matches("m.after", rf"(?i)^ ?(?:{_UNIT_PATTERN})(?!\p{{L}})"),
    }
