"""Regex-based candidate generation and feature extraction for PII spans."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from vanebook.llm.spans import find_match_spans


class CandidateGenerator(NamedTuple):
    """Each match of ``pattern`` is a candidate. ``cues`` matches keywords that often precede real PII of this kind."""

    kind: str
    pattern: str
    cues: str


_MAIL_CUES = "mail|contact|write|reach"
_PHONE_CUES = r"phone|\btel\b|call|mobile|fax|cell"
_HOST_CUES = r"\bip|host|address|server|client"
_PASSWORD_NAMES = "password|passphrase|passwd|pwd"
_SECRET_NAMES = (
    f"{_PASSWORD_NAMES}|secret|token|(?<![a-z])key|(?:api|access|auth|private)key"
)

# The possessive quantifiers and lookbehinds do not change what matches. On very long character runs, they prevent
# stack overflows and avoid rescanning the run from every position.
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![\w.%+-])|\G)[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
    ),
    CandidateGenerator("ip", r"\d(?<!\d\d)\d*+\.\d++\.\d++\.\d++", _HOST_CUES),
    CandidateGenerator("card", r"\d(?:[ -]?\d)++", "card|visa|amex|credit|debit"),
    CandidateGenerator("phone", r"\+\d[ ().\d-]+\d", _PHONE_CUES),
    CandidateGenerator(
        "local_phone",
        r"[(\d](?<![\d+(].)\d{1,4}\)?[ ./-]?\d{3,4}[ .-]?\d{3,5}(?!\d)",
        _PHONE_CUES,
    ),
    CandidateGenerator(
        "national_id",
        r"\d(?<!\d\d)\d\d[ -]?\d\d[ -]?\d{4}(?!\d)",
        "ssn|social security|tax id|national id",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b",
        "iban|account|bank|transfer",
    ),
    CandidateGenerator(
        "ipv6", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}\b", _HOST_CUES
    ),
    CandidateGenerator(
        "masked_email",
        r"(?<![\w.+-])[\w.+-]++ ?[(\[](?i:at)[)\]] ?[\w-]++(?:(?:\.| ?[(\[](?i:dot)[)\]] ?)[\w-]++)++",
        _MAIL_CUES,
    ),
    CandidateGenerator(
        "secret",
        r"""(?<=[=:]|[=:][ "']|[=:] ["'])[\w+/!@#$%^&*~-]{6,}+""",
        _SECRET_NAMES,
    ),
    CandidateGenerator(
        "access_key",
        r"(?<![\w-])(?=[\w-]{20})(?:AKIA|ASIA|gh[ops]_|xox[bp]-|[ps]k[_-]|[A-Za-z_-]*+\d)[\w-]*+",
        f"{_SECRET_NAMES}|bearer",
    ),
    CandidateGenerator(
        "url_password",
        r"(?<=:)(?<=://[^\s/:@]{0,64}:)[^\s/@]++(?=@)",
        "sql|postgres|mongo|redis|ftp|http",
    ),
    CandidateGenerator(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----|(?:\s++[\w+/=]{40,}+)++)",
        _SECRET_NAMES,
    ),
)
KINDS = tuple(generator.kind for generator in GENERATORS)

# Every generator pattern requires one of these, so most plain prose is ruled out in a single scan.
_PREFILTER_PATTERN = r"[\d@=:(\[_-]|A[KS]IA"
_NON_PII_CUES = "order|invoice|isbn|version|serial|track|commit|checksum|sha|item|ticket|build|price|total|page|date|part no|sku"
_KEY_PREFIX_PATTERN = "^(?:AKIA|ASIA|gh[ops]_|xox[bp]-|[ps]k[_-])"


def find_candidates(text: Column) -> Column:
    """Return all candidate spans with ``start``, ``end``, ``kind``, ``certain`` and ``features``. Spans may overlap."""
    candidates = concat(
        *(_generate_candidates(text, generator) for generator in GENERATORS)
    )
    return when(
        text.rlike(_PREFILTER_PATTERN), transform(candidates, _featurize_span)
    ).otherwise(array())


def _generate_candidates(text: Column, generator: CandidateGenerator) -> Column:
    def tag_span(span: Column) -> Column:
        has_cue = span["before"].rlike(f"(?i){generator.cues}")
        return span.withField("kind", lit(generator.kind)).withField("cued", has_cue)

    return transform(find_match_spans(text, lit(generator.pattern)), tag_span)


def _featurize_span(span: Column) -> Column:
    value = span["value"]
    before = span["before"]
    after = span["after"]
    kind = span["kind"]
    char_counts = [
        regexp_count(value, lit(pattern))
        for pattern in (".", r"\d", "[A-Z]", "[a-z]", r"\W", ":")
    ]
    flags = [
        *(kind == name for name in KINDS),
        value.rlike(_KEY_PREFIX_PATTERN),
        value.rlike(r"^\p{XDigit}++$"),
        value.rlike(r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$|^\d{3}-\d\d-\d{4}$|::"),
        span["cued"],
        before.rlike(rf"(?i)\b(?:{_NON_PII_CUES})(?![a-z])"),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(rf"""(?i)(?:{_PASSWORD_NAMES})["']?(?:: |=| ?[=:] ?["'])\z"""),
        before.rlike(r"(?:[\w/.#+-]|\d\)? |-----\s)\z"),
        after.rlike(r"^(?:\w|[ .,/-]\d)"),
    ]
    features = array(
        *(least(count, lit(64)) for count in char_counts),
        *(flag.cast("int") for flag in flags),
    )
    return struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        kind.alias("kind"),
        _is_certain(kind, value).alias("certain"),
        features.alias("features"),
    )


def _is_certain(kind: Column, value: Column) -> Column:
    """Check whether the format alone confirms PII: any email, or a valid IP, card or international phone number."""
    digits = regexp_replace(value, r"\D+", "")
    has_valid_octets = forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(kind == "card", length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(kind == "email")
    )


def _passes_luhn(digits: Column) -> Column:
    weighted_digits = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    checksum = aggregate(
        weighted_digits,
        lit(0),
        lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
    )
    return checksum % 10 == 0
