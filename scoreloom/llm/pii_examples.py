"""Synthetic sentences with labelled PII, plus hard negatives that resemble PII.

These train the default model when a corpus has no labelled spans. All values are randomly
generated; none come from real people.
"""

import random
import re
import string
from typing import Any

# In a format, '%' plus a letter expands to a random character from that alphabet. An optional
# count, as in '%4d', sets the number of characters.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "h": "abcdef",
    "X": "0123456789ABCDEF",
    "s": "!#$%&*+?@_",
    "K": string.ascii_uppercase + "234567",
    "b": string.ascii_letters + string.digits,
}

_PHONE_FORMATS = [
    "(%n%2d) %3d-%4d",
    "%n%2d-%3d-%4d",
    "%n%2d.%3d.%4d",
    "+1 (%n%2d) %3d-%4d",
]
_PHONE_FORMATS += [
    "0%2d %4d %4d",
    "0%n %2d %2d %2d %2d",
    "0%3d/%6d",
    "+%2n %3d %3d %3d",
]
_EMAIL_FORMATS = ["%6a [at] %5a [dot] com", "%4a.%6a(at)%7a.org", "%5a at %6a dot net"]
_EMAIL_FORMATS += [
    "%7a AT %4a DOT edu",
    "%5a @ %6a.de",
    "%3aé%2a@%6a.fr",
    "%5a.%2d@%4a%d.%7a.com",
]
_NETWORK_ADDRESS_FORMATS = [
    "2001:%3x:%4x::%4x",
    "fe80::%4x:%4x:%4x:%4x",
    ":".join(["%4x"] * 8),
    "%2x:" * 5 + "%2x",
]
_NETWORK_ADDRESS_FORMATS += [
    "%2h:" * 5 + "%2h",
    "%2X:" * 5 + "%2X",
    "%4h::%4h",
    "%4x:%3x:%2x::%x",
]
_ACCOUNT_FORMATS = [
    "DE%2d %4d %4d %4d %4d %2d",
    "GB%2d%4A%14d",
    "FR%2d %4d %4d %4d %4d %4d %3d",
    "%C",
]
_STREET_FORMATS = [
    "%n%d %A%6a Street",
    "%n%2d %A%4a %A%5a Road",
    "%n %A%5a Ave",
    "%n%3d %A%7a Lane",
]
_API_KEY_FORMATS = [
    "AKIA%16K",
    "ASIA%16A",
    "ghp_%36b",
    "sk-%32b",
    "xoxb-%11d-%24b",
    "AIza%35b",
]
_DIGEST_FORMATS = ["%18x", "%32x", "%40x", "%64x", "%24b"]
_DATE_FORMATS = ["19%2d-0%n-1%d", "1%d/0%n/19%2d", "2%n.0%n.20%2d"]
_DATE_FORMATS += [
    "%n/1%d/%2d",
    "March %n, 19%2d",
    "Sep 2%dth 20%2d",
    "1%d %A%5a 19%2d",
    "%n. %4a 19%2d",
]
_PASSWORD_FORMATS = [
    "%A%5a%2d!",
    "%10b%d",
    "%7a%3d",
    "%A%a%d%2a%d%3a%s%d",
    "%5a%d",
    "%4a%s%A%4a%4d",
]
_PRIVATE_KEY_FORMATS = [
    f"-----BEGIN {key_type}PRIVATE KEY-----\n{'%64b\n' * n_lines}-----END {key_type}PRIVATE KEY-----"
    for key_type, n_lines in [("", 1), ("RSA ", 6), ("EC ", 2)]
]
_NUMBER_FORMATS = ["%n%7d", "%n%8d", "%n%9d", "%n%11d"]
_WORD_FORMATS = [
    "%21a",
    "%A%23a",
    "%22A",
    "%34a",
    "%9a-%8a-%7a",
    "%6a/%8a/%9a",
    "%8a_%7a_%9a",
]
_WORD_FORMATS += ["%3a%A%6a%A%5a%A%8a", "%30A"]

_NEUTRAL_TEMPLATES = ["{}", "{}", "see {} for more", "it is {}.", "and {}, too"]
_SECRET_TEMPLATES = [
    "password={}",
    'token = "{}"',
    "api_key: {}",
    "secret='{}'",
    "pwd: {}",
]

# (PII kind or None for a negative example, value formats, sentence templates)
_CASES: list[tuple[str | None, list[str], list[str]]] = [
    ("mailbox", _EMAIL_FORMATS, [*_NEUTRAL_TEMPLATES, "email {}", "write to {}"]),
    ("mailbox", ["%6a at %5a.com", "%4a.%5a at %7a.org"], ["email {}", "contact {}"]),
    (
        "host",
        _NETWORK_ADDRESS_FORMATS,
        [*_NEUTRAL_TEMPLATES, "client {}", "IP address {}"],
    ),
    ("account", _ACCOUNT_FORMATS, [*_NEUTRAL_TEMPLATES, "IBAN {}", "pay to {}"]),
    ("account", ["%C"], _NEUTRAL_TEMPLATES),
    (
        "account",
        [*_NUMBER_FORMATS, "%4d %4d %4d %4d"],
        ["account number {}", "card {}", "Konto {}"],
    ),
    ("telephone", _PHONE_FORMATS, [*_NEUTRAL_TEMPLATES, "call {}", "Tel. {}"]),
    (
        "telephone",
        ["%n%9d", "%3d %3d %3d", "%4d %4d"],
        ["phone {}", "call me on {}", "fax {}"],
    ),
    ("identity", ["%3d-%2d-%4d"], [*_NEUTRAL_TEMPLATES, "SSN {}"]),
    (
        "identity",
        ["%9d", "%A%8d", "%2A%6d%A"],
        ["passport {}", "SSN {}", "insurance number {}"],
    ),
    (
        "birthday",
        _DATE_FORMATS,
        ["born on {}", "date of birth {}", "DOB {}", "geboren am {}"],
    ),
    ("address", _STREET_FORMATS, [*_NEUTRAL_TEMPLATES, "lives at {}", "ship to {}"]),
    ("secret", _API_KEY_FORMATS, [*_NEUTRAL_TEMPLATES, "key={}"]),
    ("secret", _DIGEST_FORMATS, [*_SECRET_TEMPLATES, "Bearer {}"]),
    ("secret", _PASSWORD_FORMATS, _SECRET_TEMPLATES),
    (
        "secret",
        _PASSWORD_FORMATS,
        ["the password was {}", "Passwort {}", "set the passphrase to {}."],
    ),
    (
        "secret",
        ["%5a:%9b", ":%12b", "%4a:%6a", "%7a:%A%5a%d!"],
        ["%5a://{}@%4a", "ftp://{}@%2a/"],
    ),
    ("secret", _PRIVATE_KEY_FORMATS, _NEUTRAL_TEMPLATES),
    (
        None,
        ["%A%2a%4d", "%3A-%2d", "%4a%2d%a", "%4dx%4d", "%6a%d.%3a", "%A%5a%d"],
        _NEUTRAL_TEMPLATES,
    ),
    (
        None,
        ["look at %4a.%2a", "%5a at %6a.%4a", "%4a at %7a.com", "%3a at %5a.es"],
        _NEUTRAL_TEMPLATES,
    ),
    (
        None,
        ["1%d:%2d:%2d", "%d:%2d:%2d", "%d:%d:%d"],
        [*_NEUTRAL_TEMPLATES, "at {} sharp"],
    ),
    (
        None,
        _NUMBER_FORMATS,
        [
            *_NEUTRAL_TEMPLATES,
            "order {}",
            "timestamp {}",
            "{} bytes",
            "${}",
            "{} people",
        ],
    ),
    (
        None,
        ["978-%d-%3d-%5d-%d", "%n%2d %3d %3d", "%n%d.%3d.%3d", "19%2d-20%2d"],
        _NEUTRAL_TEMPLATES,
    ),
    (
        None,
        ["%3d-%3d-%4d", "%3d-%2d-%4d", "%C"],
        ["part {}", "invoice {}", "serial number {}"],
    ),
    (
        None,
        ["%2A%7d", "%A%6d", "%2d.%4d%3d", "%2d %2d %2d %2d", "%2d.%3d.%2d.%3d"],
        _NEUTRAL_TEMPLATES,
    ),
    (None, ["%F", "%F", "%13d", "%18d"], _NEUTRAL_TEMPLATES),
    (None, _DATE_FORMATS, [*_NEUTRAL_TEMPLATES, "published {}", "due on {}"]),
    (None, ["%n%d %A%6a %A%5a", "20%2d %A%4a %A%7a %A%3a"], _NEUTRAL_TEMPLATES),
    (
        None,
        _DIGEST_FORMATS[1:],
        [*_NEUTRAL_TEMPLATES, "commit {}", "checksum: {}", "hash={}"],
    ),
    (None, _WORD_FORMATS, [*_NEUTRAL_TEMPLATES, "the key {}", "pass {}"]),
    (
        None,
        ["%7a", "%A%8a", "%6a.%3a", "%6d"],
        ["name={}", "note: {}", "type = '{}'", "key: {}"],
    ),
    (
        None,
        ["//%7a.org/%5a", "//%5a.com/%4a/%6d"],
        ["https:{}", "get a token at https:{}"],
    ),
]


def generate_synthetic_examples(
    n_per_case: int = 100, seed: int = 0
) -> list[dict[str, Any]]:
    """Generate rows with ``text`` and its ground-truth ``spans``."""
    rng = random.Random(seed)
    examples = []
    for kind, formats, templates in _CASES * n_per_case:
        value = _expand_format(rng.choice(formats), rng)
        template = _expand_format(rng.choice(templates), rng)
        prefix, suffix = (
            f"{_generate_filler(rng)} {template} {_generate_filler(rng)}".split("{}")
        )
        span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
        examples.append(
            {"text": prefix + value + suffix, "spans": [span] if kind else []}
        )
    return examples


def _generate_filler(rng: random.Random) -> str:
    return " ".join(
        _expand_format(f"%{rng.randint(4, 8)}a", rng) for _ in range(rng.randint(0, 2))
    )


def _expand_format(fmt: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[2] in "CF":
            return _generate_card_number(rng, is_sound=match[2] == "C")
        return "".join(rng.choices(_ALPHABETS[match[2]], k=int(match[1] or 1)))

    return re.sub(r"%([0-9]*)([A-Za-z])", expand_placeholder, fmt)


def _generate_card_number(rng: random.Random, is_sound: bool) -> str:
    """Generate a 16-digit number that passes the Luhn check (format '%C') or fails it ('%F')."""
    digits = rng.choices(range(10), k=15)
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    error = 0 if is_sound else rng.randint(1, 9)
    return "".join(map(str, [*digits, (error - total) % 10]))
