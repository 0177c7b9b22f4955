"""Detect PII mentions with Java regular expressions and resolve each to a canonical entity.

No pattern repeats a group without a bound, so matching takes linear time and constant stack space.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlens.llm.privacy import lexicon
from tierlens.llm.privacy.lexicon import (
    GIVEN_NAMES,
    IBAN_COUNTRIES,
    STREET_WORDS,
    TITLES,
)


class MentionPattern(NamedTuple):
    """Regexes for a mention: a `label` prefix that is preserved, and the `body` that is replaced."""

    label: str
    body: str


def _any_of(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_IPV6_PATTERNS = [
    rf"(?:{_HEXTET}:){{7}}{_HEXTET}",
    rf"(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}",
]
_CARD_PATTERNS = [r"\d{15,16}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}"]
_PHONE_PATTERNS = [
    r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
    r"(?=[(\d])(?<=\+\d{1,3}[ .-]?)(?:[ ()-]{0,2}\d){7,12}(?!\.\d)",
    # Space-separated digit groups count as a phone number only if they are not part of a longer sequence.
    r"(?=\d)(?<!\d )(?:\d{3} \d{3}[ -]\d{4}|0\d{1,4} \d{3,4} ?\d{3,4}|0[1-9](?: \d\d){4})(?![ .]\d)",
]
_IBAN_PATTERNS = [
    rf"{_any_of(countries.split())}\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
]

_AFTER, _BEFORE, _JOINED = (
    _any_of(STREET_WORDS[position]) + _END for position in ("after", "before", "joined")
)
_PROPER_NOUN = rf"(?!{_AFTER}|{_BEFORE})\p{{Lu}}\p{{Ll}}{{1,30}}"
_PROPER_NOUN_PHRASE = rf"{_PROPER_NOUN}+(?:[ -]{_PROPER_NOUN}+){{0,2}}"
_ARTICLES = r"(?:(?:de|del|des|du|la|las|los) ){0,2}"
# Exclude years and prefixes of longer numbers.
_HOUSE_NUMBER = rf"(?!(?:19|20)\d\d(?!\d))[1-9]\d{{0,3}}+[a-cA-C]?(?![.:-]\d| \d){_END}"
_STREET_PATTERNS = [
    rf"{_HOUSE_NUMBER},? (?:{_PROPER_NOUN_PHRASE} {_AFTER}|{_BEFORE} {_ARTICLES}{_PROPER_NOUN_PHRASE}{_END})",
    rf"(?=\p{{Lu}})(?:{_BEFORE} {_ARTICLES}{_PROPER_NOUN_PHRASE},?|{_PROPER_NOUN}+(?= \d)(?<={_JOINED})) {_HOUSE_NUMBER}",
]

# Matches only the street name within an address.
STREET_NAME = rf"{_START}(?:{_PROPER_NOUN}(?={_JOINED})|{_PROPER_NOUN_PHRASE})"

MENTION_PATTERNS = {
    "email": MentionPattern(
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    ),
    "secret": MentionPattern(
        r"""(?i:password|passwd|passphrase|secret|token|(?:api|access|private|secret)[_-]?key)["']? ?"""
        r"""(?:= ?["']?|: ?["']|: ?(?=[^\s\d]{0,64}+\d))""",
        r"""(?=[^\s"']{0,8}[\p{L}\p{N}])[^\s"']{6,}+""",
    ),
    "bearer_token": MentionPattern(
        "[Bb]earer ", r"(?=[\w.~+/-]{0,64}\d)[\w.~+/-]{11,4096}[\w~+/-]"
    ),
    "url_password": MentionPattern(
        r"[a-z][a-z\d+]{1,24}+://[^\s:/@]{0,64}+:", r"[^\s/@]{1,256}+@"
    ),
    "private_key": MentionPattern(
        "BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY-----",
        r"(?:[\w+/=\\\r\n]++|[:,] ?|-(?!-)){1,64}+",
    ),
    "access_key": MentionPattern(
        r"(?:AKIA|ASIA|gh[opsu]_|xox[abp]-|sk-(?=[\w-]{0,32}\d))", r"\w[\w-]{15,}+"
    ),
    "web_token": MentionPattern("eyJ", r"[\w-]{8,2048}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    "iban": MentionPattern("", r"(?=[A-Z]{2}\d\d)" + _any_of(_IBAN_PATTERNS) + _END),
    "ipv4": MentionPattern("", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d){_END}"),
    "ipv6": MentionPattern(
        "", r"(?=[a-fA-F:]{0,20}+\d)" + _any_of(_IPV6_PATTERNS) + _END
    ),
    "mac": MentionPattern(
        "",
        r"(?=..[:-])(?=[\d:-]{0,16}+[a-fA-F])\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}"
        + _END,
    ),
    "card": MentionPattern("", r"(?<!\d\.)" + _any_of(_CARD_PATTERNS) + _END),
    "national_id": MentionPattern("", r"\d{3}-\d{2}-\d{4}" + _END),
    "phone": MentionPattern(
        r"(?:\+(?:1|\d{1,3}(?=[ .(-])|\d\d)[ .-]?)?", _any_of(_PHONE_PATTERNS) + _END
    ),
    "street": MentionPattern("", _any_of(_STREET_PATTERNS)),
    "han_name": MentionPattern(
        "",
        rf"[{lexicon.HAN_SURNAMES}]\p{{IsHan}}{{1,2}}?(?={_any_of(lexicon.HAN_TITLES)}|{_END})",
    ),
}
PUNCTUATED_KINDS = ("card", "iban", "mac", "national_id", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac")
GIVEN_NAME_KINDS = ("female_name", "male_name")
NAME_KINDS = ("surname", *GIVEN_NAME_KINDS)


def _get_given_names(gender: str) -> list[str]:
    return [
        name
        for (_, name_gender), names in GIVEN_NAMES.items()
        if name_gender == gender
        for name in names
    ]


def _original_or_uppercase(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words in its original case or in uppercase."""
    return _any_of(variant for word in words for variant in (word, word.upper()))


_CAPITALISED_WORD = (
    r"(?:\p{Lu}['’](?=\p{Lu}))?+\p{Lu}(?:\p{Ll}{1,30}+(?:\p{Lu}\p{Ll}{1,30}+)?+|\p{Lu}{1,30}+)"
    + _END
)
_ALL_TITLES = [title for titles in TITLES.values() for title in titles]
_NAME = (
    rf"(?!{_original_or_uppercase(lexicon.NAME_STOPWORDS)}{_END}){_CAPITALISED_WORD}"
)
_INITIALS = r"(?:\p{Lu}\. ?){1,3}+"
_PARTICLES = rf"(?:{_any_of(lexicon.PARTICLES)}[ -]){{1,2}}"
_NEXT_NAME = rf"[ -](?:{_INITIALS}|{_PARTICLES})?{_NAME}"
_SURNAME_PATTERN = _any_of(
    [
        _original_or_uppercase(lexicon.SURNAMES) + _END,
        rf"\p{{Lu}}\p{{Ll}}{{2,20}}{_any_of(lexicon.SURNAME_SUFFIXES)}{_END}",
        r"(?:O['’]|Ma?c)\p{Lu}\p{Ll}",
        r"(?:van|von|bin) ",
        r"\p{Lu}\. \p{Lu}\p{Ll}",
    ]
)

# Every full name passes this lookahead, which rejects most capitalised words before the lexicon is searched.
_TWO_CAPITALS_LOOKAHEAD = (
    rf"(?=\p{{Lu}}[\p{{L}}'’]{{1,40}}+(?:\.?[ -]\p{{Lu}}| {_PARTICLES}\p{{Lu}}))"
)
_FULL_NAME = _TWO_CAPITALS_LOOKAHEAD + _any_of(
    [
        rf"(?:{_any_of(_ALL_TITLES)}\.? |{_original_or_uppercase(_ALL_TITLES)}\. ){{1,3}}"
        rf"(?:{_INITIALS}|{_PARTICLES})?{_CAPITALISED_WORD}(?:{_NEXT_NAME}){{0,3}}",
        rf"{_original_or_uppercase(_get_given_names('female') + _get_given_names('male'))}(?:{_NEXT_NAME}){{1,3}}",
        rf"{_NAME}(?=(?:[ -]{_NAME})? {_SURNAME_PATTERN})(?:{_NEXT_NAME}){{1,3}}",
        rf"(?<=(?i:\b{_any_of(lexicon.CUES_BEFORE)}),?\s){_NAME}(?:{_NEXT_NAME}){{1,3}}+(?! \p{{Lu}})",
        rf"{_NAME}(?:{_NEXT_NAME}){{1,2}}(?= {_any_of(lexicon.CUES_AFTER)}{_END})",
    ]
)
_STRUCTURED_PATTERNS = [
    pattern.label + pattern.body for pattern in MENTION_PATTERNS.values()
]

# A mention starts with a letter, a digit, "(" or "+", and never with a plain lowercase word followed by
# a space or the end of a sentence. Checking this first skips the other patterns at most positions.
_PLAIN_WORD_GUARD = r"(?=[\p{L}\p{N}(+])(?!\p{Ll}{1,30}+(?:[ ,\n](?![=:])|[.!?;]\s))"

ANY_MENTION_PATTERN = (
    _START + _PLAIN_WORD_GUARD + _any_of([*_STRUCTURED_PATTERNS, _FULL_NAME])
)
STRUCTURED_PATTERN = _START + _PLAIN_WORD_GUARD + _any_of(_STRUCTURED_PATTERNS)
STRUCTURED_OR_WORD_PATTERN = (
    _START + _PLAIN_WORD_GUARD + _any_of([*_STRUCTURED_PATTERNS, _CAPITALISED_WORD])
)


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def extract_full_names(text: Column) -> Column:
    """Extract capitalised word sequences identified as names by a title, known name, surname pattern or context cue."""
    return matches(text, _START + _FULL_NAME)


def split_full_name(full_name: Column) -> Column:
    """Split a full name into `(word, kind)` structs, dropping titles, initials and particles.

    The last word is classified as the surname.
    """
    words = F.filter(
        matches(full_name, _START + _CAPITALISED_WORD),
        lambda word: ~F.initcap(word).isin(_ALL_TITLES),
    )

    def classify_word(word: Column, index: Column) -> Column:
        kind = F.when(index == F.size(words) - 1, "surname")
        for gender in ("female", "male"):
            kind = kind.when(
                F.initcap(word).rlike(rf"^{_any_of(_get_given_names(gender))}$"),
                f"{gender}_name",
            )
        for gender in ("female", "male"):
            has_title = full_name.rlike(rf"(?iu)^{_any_of(TITLES[gender])}\.? ")
            kind = kind.when(has_title & (index == 0), f"{gender}_name")
        return kind.otherwise("surname")

    return F.transform(
        words,
        lambda word, index: F.struct(
            word.alias("word"), classify_word(word, index).alias("kind")
        ),
    )


def classify_structured_mention(mention: Column) -> Column:
    """Return the first kind in `MENTION_PATTERNS` that matches the entire mention, or null."""
    kinds = (
        F.when(mention.rlike(rf"^{label}{body}\z"), kind)
        for kind, (label, body) in MENTION_PATTERNS.items()
    )
    return F.coalesce(*kinds)


def extract_label(mention: Column, kind: Column) -> Column:
    """Extract the prefix that is preserved on replacement, such as a country code, a key prefix or `token=`."""
    labels = (
        F.when(kind == name, F.regexp_extract(mention, rf"^({label}){body}\z", 1))
        for name, (label, body) in MENTION_PATTERNS.items()
        if label
    )
    return F.coalesce(*labels, F.lit(""))


def canonicalize(body: Column, kind: Column) -> Column:
    """Normalise punctuation and case so that all variants of an entity map to the same value."""
    stripped = F.when(
        kind.isin(*PUNCTUATED_KINDS), F.regexp_replace(body, r"\W", "")
    ).otherwise(body)
    normalized = F.when(kind.isin(*CASE_INSENSITIVE_KINDS), F.lower(stripped)).when(
        kind.isin(*NAME_KINDS), F.initcap(stripped)
    )
    return normalized.when(kind.isNotNull(), stripped)
