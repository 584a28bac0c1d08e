"""Generate candidate PII spans with broad patterns and extract format and context features."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    concat,
    element_at,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
)

from courtform.functions.binding import let
from courtform.llm.pii.rules import is_card_number, find_matches

_MAILBOX = r"(?<![\w.+-])[\w.+-]++"
_SPELLED_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| dot |\.)"

# Candidate generators as (PII kind, pattern). They favour recall, and their matches may overlap.
GENERATORS = (
    (
        "contact",
        rf"{_MAILBOX} ?(?:[\[(](?i:at)[\])]|@) ?[\w-]++(?:{_SPELLED_DOT}\w++)*+",
    ),
    ("contact", rf"{_MAILBOX} at [\w-]++(?: dot \w++)++"),
    ("contact", r"\(?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+"),
    (
        "contact",
        r"(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    ("account", r"(?<![0-9])(?:[0-9]{8,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?![0-9])"),
    ("account", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ("identity", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    (
        "device",
        r"(?<![\w:])(?=[A-Fa-f:]*+[0-9])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b",
    ),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{8,}+"),
)
KINDS = tuple(dict.fromkeys(kind for kind, _ in GENERATORS))

# Patterns for the character count and format features of a matched value.
_CHAR_COUNT_PATTERNS = (
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    "[g-zG-Z]",
    " ",
    "-",
    r"\.",
    ":",
    "/",
    "_",
    r"[\[(]",
    "@",
)
_FORMAT_PATTERNS = (
    r"^(?:19|20)[0-9]{2}[./-][01][0-9][./-][0-3][0-9]|^[0-3][0-9][./-][01][0-9][./-](?:19|20)",
    r"(?i)\bdot\b",
    r"^\(?0",
    r"^[A-Z]{2}[0-9]{2}",
    r"^(?:AKIA|gh[pos]_|[sp]k[_-]|xox)",
)

# Keywords that typically precede each PII kind. Those under None indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "contact": ("call", "phone", "tel", "mobile", "fax", "contact", "mail", "write to"),
    "account": ("account", "card", "iban", "visa", "bank", "pay with"),
    "identity": ("ssn", "social security", "passport", "tax id"),
    "device": ("ip", "mac", "host", "address"),
    "secret": ("token", "key", "secret", "password", "bearer", "auth"),
    None: (
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "commit",
        "sha",
        "checksum",
        "build",
    ),
}
_LEFT_CONTEXT_PATTERNS = (
    *(
        rf"(?i)(?<![a-z])(?:{'|'.join(keywords)})\b\W*(?:\w+\W+)?\z"
        for keywords in CONTEXT_KEYWORDS.values()
    ),
    r"[=:] ?[\"']?\z",
    r"[\w+]\z|[0-9][ .:-]\z",
    r"[$€£#/]\z",
)
_RIGHT_CONTEXT_PATTERNS = (
    r"^[\w@]|^[.:-]\w",
    r"^ [0-9]",
    r"(?i)^ ?(?:€|eur|usd|km|kg|bytes|people)\b",
)


def may_contain_pii(text: Column) -> Column:
    """Cheap prefilter that is true for any text a strict rule or generator could match."""
    return text.rlike(r"[0-9@\[(]") | text.contains(" dot ")


def candidates(text: Column) -> Column:
    """Return all candidate spans with ``kind``, ``start``, ``end`` and integer ``features``."""

    def find_candidates(kind: str, pattern: str) -> Column:
        matches = find_matches(text, lit(pattern))
        return transform(matches, lambda match: match.withField("kind", lit(kind)))

    def featurize(match: Column) -> Column:
        span_fields = (match[name].alias(name) for name in ("kind", "start", "end"))
        return struct(*span_fields, _extract_features(match).alias("features"))

    return transform(
        concat(*(find_candidates(*generator) for generator in GENERATORS)), featurize
    )


def _extract_features(match: Column) -> Column:
    value = match["value"]
    flags = array(
        *(match["kind"] == kind for kind in KINDS),
        is_card_number(value),
        *map(value.rlike, _FORMAT_PATTERNS),
        *map(match["before"].rlike, _LEFT_CONTEXT_PATTERNS),
        *map(match["after"].rlike, _RIGHT_CONTEXT_PATTERNS),
    )
    counts = array(
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in _CHAR_COUNT_PATTERNS),
    )
    group_sizes = let(
        transform(split(value, r"[\W_]+"), lambda group: length(group)),
        lambda sizes: array(
            size(sizes), sizes[0], element_at(sizes, -1), array_max(sizes)
        ),
    )
    return concat(flags.cast("array<int>"), counts, group_sizes)
