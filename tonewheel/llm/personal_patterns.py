"""PII patterns: high-precision rule-based matchers, and candidate matchers for the classifier."""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

CONTEXT_CHARACTERS = 40
# Context keywords, grouped by the kind of value they precede. The last group signals non-PII ids.
CUE_WORDS = (
    {"password", "passwd", "pwd", "token", "secret", "key", "apikey", "bearer", "auth"},
    {"phone", "tel", "telephone", "mobile", "cell", "fax", "call"},
    {"ssn", "social", "security", "passport", "taxpayer"},
    {"born", "birth", "birthday", "dob"},
    {
        "order",
        "invoice",
        "ticket",
        "serial",
        "isbn",
        "commit",
        "sha",
        "checksum",
        "uuid",
        "id",
    },
)
# Access key prefixes used by well-known services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "eyJ",
)
STREET = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard)"
CONTEXT_WORD = regex.compile(r"\p{L}+")
ASSIGNMENT = regex.compile(r"""[=:]\s*["']?\Z""")
CHARACTER_RUN = regex.compile(r"[0-9]+|[A-Z]+|[a-z]+")


class Span(NamedTuple):
    """A text span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class SpanMatcher(NamedTuple):
    """A regex whose ``value`` group, or else its full match, is a span if it passes ``accepts``.

    ``hint`` is an RE2 prefilter that must match every text containing a span. It runs in linear
    time over whole batches, so only a few texts need to be scanned in Python.
    """

    kind: str
    hint: str
    pattern: str
    accepts: Callable[[str], bool] = bool


def passes_luhn(value: str) -> bool:
    """Return whether the digits in ``value`` pass the Luhn checksum used by payment cards."""
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    chars = [char for char in value if char.isascii() and char.isalnum()][:34]
    return int("0" + "".join(str(int(char, 36)) for char in chars[4:] + chars[:4])) % 97


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if "0" <= char <= "9"]


def _is_ipv4_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


# The lookbehinds only prevent a failed match from being retried within the same run of characters.
BASE_MATCHERS = (
    SpanMatcher(
        "email",
        "@[A-Za-z0-9-]",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanMatcher(
        "ip",
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
    ),
    SpanMatcher(
        "card",
        r"[0-9](?:[ -]?[0-9]){12}",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: 13 <= len(_extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    SpanMatcher(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda v: 9 <= len(_extract_digits(v)) <= 15,
    ),
)

CANDIDATE_MATCHERS = (
    SpanMatcher(
        "secret",
        "[0-9][A-Za-z]|[A-Za-z][0-9]|" + "|".join(KEY_PREFIXES),
        r"(?<![\w+/-])[A-Za-z0-9_+/-]{16,}+(?!\w)",
        lambda value: value.startswith(KEY_PREFIXES)
        or not (value.isalpha() or value.isdigit()),
    ),
    SpanMatcher(
        "secret",
        "[=:]",
        r"""(?<=[\w"'] ?)[=:] ?["']?(?P<value>[^\s"',;]{6,}+)""",
    ),
    SpanMatcher(
        "local_phone",
        r"[0-9]{3}[ .-]?[0-9]{4}",
        r"(?<![\w+.-])\(?[0-9]{3,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])",
    ),
    SpanMatcher(
        "national_id",
        r"[0-9]{2}[ -]?[0-9]{4}",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    ),
    SpanMatcher(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    ),
    SpanMatcher(
        "birth_date",
        r"[0-9][./-][0-9]+[./-][0-9]",
        r"(?<![\w.-])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b",
    ),
    SpanMatcher(
        "ipv6",
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    SpanMatcher(
        "masked_email",
        r"dot[\]) ]",
        r"(?<![\w.])[\w.]++ ?[\[( ]at[\]) ] ?[\w-]++(?: ?[\[( ]dot[\]) ] ?\w++)++",
    ),
    SpanMatcher(
        "street_address",
        rf"[0-9] (?:[A-Z][a-z]+ )+{STREET}",
        rf"\b[0-9]{{1,5}} (?:[A-Z][a-z]++ ){{1,3}}{STREET}\b",
    ),
)
KINDS = tuple(
    dict.fromkeys(matcher.kind for matcher in (*BASE_MATCHERS, *CANDIDATE_MATCHERS))
)


def matches(
    texts: pa.Array, matchers: Sequence[SpanMatcher]
) -> Iterator[tuple[int, str, int, Span]]:
    """Yield (row, text, matcher index, span) per match. Spans from one matcher never overlap."""
    for matcher_index, matcher in enumerate(matchers):
        pattern = regex.compile(matcher.pattern)
        group = "value" if pattern.groupindex else 0
        passes_prefilter = pc.match_substring_regex(texts, matcher.hint).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(passes_prefilter).tolist():
            text = texts[row].as_py()
            for match in pattern.finditer(text):
                if matcher.accepts(match[group]):
                    yield row, text, matcher_index, Span(
                        matcher.kind, *match.span(group)
                    )


def extract_features(text: str, matcher_index: int, span: Span) -> list[float]:
    """Build a candidate span's feature vector from its matcher, format and preceding words."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start].lower()
    preceding_words = CONTEXT_WORD.findall(left_context)[::-1]
    char_counts, size = Counter(value), len(value)

    def char_fraction(predicate: Callable[[str], bool]) -> float:
        return (
            sum(count for char, count in char_counts.items() if predicate(char)) / size
        )

    return [
        *(matcher_index == index for index in range(len(CANDIDATE_MATCHERS))),
        size,
        *map(
            char_fraction,
            (str.isdigit, str.isupper, str.islower, "0123456789abcdef".__contains__),
        ),
        *(char_counts[char] for char in " -./:_(["),
        -sum(count / size * math.log2(count / size) for count in char_counts.values()),
        len(CHARACTER_RUN.findall(value)) / size,
        value.startswith(KEY_PREFIXES),
        span.kind == "iban" and iban_remainder(value) == 1,
        bool(ASSIGNMENT.search(left_context)),
        *(
            next(
                (
                    1 / distance
                    for distance, word in enumerate(preceding_words, 1)
                    if word in cues
                ),
                0,
            )
            for cues in CUE_WORDS
        ),
    ]
