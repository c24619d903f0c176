"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lowercase ASCII alphanumeric tokens separated by single spaces, with
"licence" spelled "license". For example, "Version 2.0" becomes "version 2 0".
"""

from typing import NamedTuple

# Every sentence that can start a rule contains one of these keywords, so texts without any skip sentence splitting.
KEYWORDS = (
    "licen",
    "under",
    "terms",
    "governed",
    "reserved",
    "permission",
    "redistribution",
    "domain",
)
# Every other recognised sentence contains one of these keywords.
CLAUSE_WORDS = ("provided", "advertising", "endorse", "later", "commons", "cc by")

_GRANT_PREFIX_PATTERN = (
    r"(?:(?:licensed|released|distributed|available|published|provided|shared|offered|modify it) under"
    r"|subject to the terms of|governed by|spdx license identifier|^license)"
)


def _build_grant_pattern(license_pattern: str) -> str:
    """Build a regex matching a non-negated grant of the given licence. A mere mention of its name does not match."""
    return rf"(?<!not )(?<!no longer )(?<!never )(?<!n t ){_GRANT_PREFIX_PATTERN} (?:\w+ ){{0,12}}?(?:{license_pattern})"


def _version(version_pattern: str) -> str:
    return rf"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?v?{version_pattern}"


_GPL = r"(?:gnu general public|(?<!lesser )(?<!affero )gpl)"
_LGPL = r"(?:(?:lesser|library) (?:general public|gpl)|lgpl)"
_AGPL = r"(?:affero (?:general public|gpl)|agpl)"
_NO_GNU_VERSION = r"(?!(?:\w+ ){0,30}?(?:[al]?gpl)?v?[23]\b)"
_CC_BY = r"(?:cc by|creative commons (?:attribution|by))"
_NC = r"(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = r"(?:sa|share ?alike)"
_CC_VERSION = rf"{_CC_BY} (?:(?!or |and )[a-z]+ ){{0,5}}?"

# Sentence patterns keyed by ID. The wording comes from the licence texts and their standard notices.
SENTENCE_PATTERNS = {
    "all_rights_reserved": r"all rights reserved",
    "mit_notice": _build_grant_pattern(r"mit(?: license| or\b|$)"),
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_keep_notice": r"this permission notice (?:\w+ ){0,6}?shall be included in all copies",
    "isc_permission": r"permission to use copy modify (?:\w+ ){0,9}?with or without fee is hereby granted",
    "as_is": r"software is provided (?:\w+ ){0,8}?as is",
    "bsd_permission": r"redistribution and use in source and binary forms",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features",
    "bsd_endorsement": r"used to endorse or promote products derived",
    "bsd_2_notice": _build_grant_pattern(r"bsd 2 clause|2 clause bsd|simplified bsd"),
    "bsd_3_notice": _build_grant_pattern(
        r"bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd"
    ),
    "apache_2_notice": _build_grant_pattern(rf"apache(?: software)?{_version('2')}"),
    "mpl_2_notice": _build_grant_pattern(rf"(?:mozilla public|mpl){_version('2')}"),
    "mpl_1_1_notice": _build_grant_pattern(rf"(?:mozilla public|mpl){_version('1 1')}"),
    "epl_1_notice": _build_grant_pattern(rf"(?:eclipse public|epl){_version('1')}"),
    "epl_2_notice": _build_grant_pattern(rf"(?:eclipse public|epl){_version('2')}"),
    "artistic_2_notice": _build_grant_pattern(rf"artistic{_version('2')}"),
    "boost_notice": _build_grant_pattern(r"boost software license|bsl 1 0"),
    "isc_notice": _build_grant_pattern(r"isc(?: license| or\b|$)"),
    "zlib_notice": _build_grant_pattern(r"zlib(?: license| libpng| or\b|$)"),
    "unlicense_notice": _build_grant_pattern(r"unlicense"),
    "gfdl_notice": _build_grant_pattern(r"gnu free documentation|gfdl"),
    "odbl_notice": _build_grant_pattern(r"open database license|odbl"),
    "agpl_3_notice": _build_grant_pattern(_AGPL + _version("3")),
    "lgpl_2_notice": _build_grant_pattern(_LGPL + _version("2(?! 1)")),
    "lgpl_2_1_notice": _build_grant_pattern(_LGPL + _version("2 1")),
    "lgpl_3_notice": _build_grant_pattern(_LGPL + _version("3")),
    "gpl_2_notice": _build_grant_pattern(_GPL + _version("2")),
    "gpl_3_notice": _build_grant_pattern(_GPL + _version("3")),
    "agpl_notice": _NO_GNU_VERSION + _build_grant_pattern(_AGPL),
    "lgpl_notice": _NO_GNU_VERSION + _build_grant_pattern(_LGPL),
    "gpl_notice": _NO_GNU_VERSION + _build_grant_pattern(_GPL),
    "or_later": r"(?:gpl|general public license)\w* (?:\w+ ){0,16}?or (?:at your option )?(?:any )?later",
    "cc_by_nc_nd_notice": _build_grant_pattern(f"{_CC_BY} {_NC} {_ND}"),
    "cc_by_nc_sa_notice": _build_grant_pattern(f"{_CC_BY} {_NC} {_SA}"),
    "cc_by_nc_notice": _build_grant_pattern(rf"{_CC_BY} {_NC}(?! (?:{_ND}|{_SA})\b)"),
    "cc_by_nd_notice": _build_grant_pattern(f"{_CC_BY} {_ND}"),
    "cc_by_sa_notice": _build_grant_pattern(f"{_CC_BY} {_SA}"),
    "cc_by_notice": _build_grant_pattern(rf"{_CC_BY}(?! (?:{_NC}|{_ND}|{_SA})\b)"),
    "cc_version_2": f"{_CC_VERSION}2 0",
    "cc_version_3": f"{_CC_VERSION}3 0",
    "cc_version_4": f"{_CC_VERSION}4 0",
    "cc0_notice": _build_grant_pattern(r"cc0|creative commons zero"),
    "unlicense_dedication": r"free and unencumbered software released into the public domain",
    "public_domain": r"(?<!not )(?:released|dedicated|placed) (?:in|into|to) the public domain",
}

# Fallback for sentences that grant an unrecognised licence.
UNKNOWN_GRANT_PATTERN = _build_grant_pattern(r"license") + r"|spdx license identifier"

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "unknown",
    "proprietary",
)


class Rule(NamedTuple):
    """Maps a sequence of consecutive sentence IDs to a licence (its SPDX identifier, if any) and a category."""

    sentences: str
    license: str
    category: str


def _build_gnu_rules(sentence_id: str, license_id: str) -> list[Rule]:
    return [
        Rule(f"{sentence_id} or_later", f"{license_id}-or-later", "copyleft"),
        Rule(sentence_id, f"{license_id}-only", "copyleft"),
    ]


def _build_creative_commons_rules(
    sentence_id: str, license_id: str, category: str
) -> list[Rule]:
    versioned_rules = [
        Rule(
            f"{sentence_id} cc_version_{version}", f"{license_id}-{version}.0", category
        )
        for version in (2, 3, 4)
    ]
    return [*versioned_rules, Rule(sentence_id, license_id, category)]


# Rules are applied in order and consume the sentences they match, so a longer sequence must precede any it contains.
RULES = (
    Rule(
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement",
        "BSD-4-Clause",
        "permissive",
    ),
    Rule(
        "bsd_permission bsd_source bsd_binary bsd_endorsement",
        "BSD-3-Clause",
        "permissive",
    ),
    Rule("bsd_permission bsd_source bsd_binary", "BSD-2-Clause", "permissive"),
    Rule("bsd_3_notice", "BSD-3-Clause", "permissive"),
    Rule("bsd_2_notice", "BSD-2-Clause", "permissive"),
    Rule("mit_permission mit_keep_notice", "MIT", "permissive"),
    Rule("mit_permission as_is", "MIT-0", "permissive"),
    Rule("mit_notice", "MIT", "permissive"),
    Rule("isc_permission as_is", "ISC", "permissive"),
    Rule("apache_2_notice", "Apache-2.0", "permissive"),
    Rule("mpl_2_notice", "MPL-2.0", "copyleft"),
    Rule("mpl_1_1_notice", "MPL-1.1", "copyleft"),
    Rule("epl_1_notice", "EPL-1.0", "copyleft"),
    Rule("epl_2_notice", "EPL-2.0", "copyleft"),
    Rule("artistic_2_notice", "Artistic-2.0", "copyleft"),
    Rule("boost_notice", "BSL-1.0", "permissive"),
    Rule("isc_notice", "ISC", "permissive"),
    Rule("zlib_notice", "Zlib", "permissive"),
    Rule("unlicense_notice", "Unlicense", "public_domain"),
    Rule("gfdl_notice", "GFDL", "copyleft"),
    Rule("odbl_notice", "ODbL-1.0", "copyleft"),
    *_build_gnu_rules("agpl_3_notice", "AGPL-3.0"),
    *_build_gnu_rules("lgpl_2_notice", "LGPL-2.0"),
    *_build_gnu_rules("lgpl_2_1_notice", "LGPL-2.1"),
    *_build_gnu_rules("lgpl_3_notice", "LGPL-3.0"),
    *_build_gnu_rules("gpl_2_notice", "GPL-2.0"),
    *_build_gnu_rules("gpl_3_notice", "GPL-3.0"),
    Rule("agpl_notice", "AGPL", "copyleft"),
    Rule("lgpl_notice", "LGPL", "copyleft"),
    Rule("gpl_notice", "GPL", "copyleft"),
    *_build_creative_commons_rules(
        "cc_by_nc_nd_notice", "CC-BY-NC-ND", "non_commercial"
    ),
    *_build_creative_commons_rules(
        "cc_by_nc_sa_notice", "CC-BY-NC-SA", "non_commercial"
    ),
    *_build_creative_commons_rules("cc_by_nc_notice", "CC-BY-NC", "non_commercial"),
    *_build_creative_commons_rules("cc_by_nd_notice", "CC-BY-ND", "no_derivatives"),
    *_build_creative_commons_rules("cc_by_sa_notice", "CC-BY-SA", "copyleft"),
    *_build_creative_commons_rules("cc_by_notice", "CC-BY", "permissive"),
    Rule("cc0_notice", "CC0-1.0", "public_domain"),
    Rule("unlicense_dedication public_domain", "Unlicense", "public_domain"),
    Rule("public_domain", "Public-Domain", "public_domain"),
    Rule("bsd_permission", "Unknown", "unknown"),
    Rule("mit_permission", "Unknown", "unknown"),
    Rule("unknown_grant", "Unknown", "unknown"),
)

# Many open licences begin with "all rights reserved", so this rule applies only when no other rule matches.
ALL_RIGHTS_RESERVED_RULE = Rule(
    "all_rights_reserved", "All-Rights-Reserved", "proprietary"
)
