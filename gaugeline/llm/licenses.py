"""Detect licences by sentence matching, using only Spark SQL in a single pass without a shuffle.

Each text is split into sentences, which are normalised and mapped to the IDs of known licence
sentences. The ID sequence is then matched against ordered rules. The approach follows
German, Manabe and Inoue, "A sentence-matching method for automatic license identification" (2010).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gaugeline.functions.sql import with_columns, literal, literal_list
from gaugeline.llm.batches import DOC_ID, passthrough_columns, pack_columns

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Prefilter: every known sentence contains one of these keywords, so texts and sentences without one are skipped.
KEYWORD_PATTERN = (
    r"licen[sc]|copyright|rights|permission|redistribut|warrant|public\s+domain|endorse|advertising"
    r"|creative\s+commons|gpl|apache|\bcc[\s-]?(?:by|0)|under\s+(?:the\s+)?(?:mit|bsd|isc|mpl)\b"
)

_COMMENT_MARKS = r"(?m)^[ \t]*+(?:/?\*++/?|//++|#++|--++|;++)"
_SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s++|\n[ \t\r]*+\n"
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    (r"n['’]t\b", " not"),
    (r"(?<=\d)\.0\b", ""),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}]+", " "),
    (r"(?:\bversion |\bv ?|(?<=gpl)v?)(?=\d)", " "),
    (r" +", " "),
)

_GRANT = (
    r"(?:(?:licensed|released|distributed|published|available|provided|offered|shared|modify it|covered|governed|is)"
    r" (?:to you )?(?:under|by)|subject to|license identifier|^ license|(?:or|and) under|license (?:or|and))"
    r"(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)? "
)
_PUBLISHER = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
)
_GPL = rf"(?:gnu )?(?:general public license(?: gpl)?|gpl){_PUBLISHER}"
_LGPL = rf"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl){_PUBLISHER}"
_CC_BY = r"(?:cc by|creative commons (?:attribution|by))"
_CC_TERMS = {
    "": ("", "permissive"),
    "-SA": (" (?:sa|share ?alike)", "copyleft"),
    "-ND": (" (?:nd|no ?deriv[a-z]*)", "restricted"),
    "-NC": (" (?:nc|non ?commercial)", "restricted"),
    "-NC-SA": (" (?:nc|non ?commercial) (?:sa|share ?alike)", "restricted"),
    "-NC-ND": (" (?:nc|non ?commercial) (?:nd|no ?deriv[a-z]*)", "restricted"),
}

# SPDX identifier -> (category, regex for the normalised licence name in a grant sentence).
_NAMED_LICENSES = {
    "MIT": ("permissive", r"(?:mit|expat)(?= license| $| or | and | see )"),
    "ISC": ("permissive", r"isc(?= license| $)"),
    "Apache-2.0": ("permissive", r"apache(?: software)?(?: license)? 2"),
    "BSD-2-Clause": ("permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "BSD-3-Clause": (
        "permissive",
        r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    ),
    "BSL-1.0": ("permissive", r"(?:boost software license|bsl) 1(?! \d)"),
    "Zlib": ("permissive", r"zlib(?= license| $)"),
    "MPL-2.0": ("weak_copyleft", r"(?:mozilla public license|mpl) 2"),
    "EPL-2.0": ("weak_copyleft", r"(?:eclipse public license|epl) 2"),
    "LGPL-2.1": ("weak_copyleft", rf"{_LGPL} 2 1"),
    "LGPL-3.0": ("weak_copyleft", rf"{_LGPL} 3"),
    "GPL-2.0": ("copyleft", rf"{_GPL} 2"),
    "GPL-3.0": ("copyleft", rf"{_GPL} 3"),
    "GPL-1.0-or-later": ("copyleft", rf"(?>{_GPL})(?! [23] )"),
    "AGPL-3.0": (
        "copyleft",
        rf"(?:gnu )?(?:affero general public license|agpl){_PUBLISHER} 3",
    ),
    "CC0-1.0": (
        "public_domain",
        r"(?:creative commons )?(?:cc ?0|creative commons zero)",
    ),
    "Unlicense": ("public_domain", r"unlicense"),
    **{
        f"CC-BY{suffix}-{version}.0": (
            category,
            f"{_CC_BY}{terms}(?: license)? {version}",
        )
        for suffix, (terms, category) in _CC_TERMS.items()
        for version in (3, 4)
    },
}

# Sentence ID -> regex over normalised text. A standalone licence name counts as a grant.
SENTENCE_PATTERNS = {
    "denial": rf"(?:not|never|no longer)(?: be| been)?(?= {_GRANT})",
    "copyright": r"copyright (?:c )?\d{4}",
    "all_rights": r"all rights reserved",
    "public_domain": r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "unencumbered": r"this is free and unencumbered software",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"this permission notice (?:including the next paragraph )?shall be included in all copies",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "apache_title": r"apache license 2 january 2004",
    "gpl2_title": r"gnu general public license 2 june 1991",
    "gpl3_title": r"gnu general public license 3 29 june 2007",
    "or_later": r"or (?:at your option )?(?:any later version|later)",
    "as_is": r"software is provided (?:by [a-z0-9 ]{1,80} )?as is",
    **{
        f"grant:{name}": f"{_GRANT}{pattern}|^ (?:the )?{pattern}(?: license| international| mit)*(?= $)"
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
}


@dataclass(frozen=True)
class LicenseRule:
    """A sequence of consecutive sentence IDs that identifies a licence. A trailing `?` makes an ID optional."""

    license: str
    category: str
    sentences: tuple[str, ...]


_BSD = ("bsd_permission", "bsd_source", "bsd_binary")

# Each rule consumes the sentences it matches, so longer notices must precede the shorter ones they contain.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD, "bsd_advertising", "other?", "bsd_endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "other?", "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", ("mit_permission", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_permission", "as_is")),
    LicenseRule("ISC", "permissive", ("isc_permission",)),
    LicenseRule("Unlicense", "public_domain", ("unencumbered", "public_domain")),
    LicenseRule("Apache-2.0", "permissive", ("apache_title",)),
    LicenseRule("GPL-2.0", "copyleft", ("gpl2_title",)),
    LicenseRule("GPL-3.0", "copyleft", ("gpl3_title",)),
    *(
        LicenseRule(
            f"{name}-or-later", _NAMED_LICENSES[name][0], (f"grant:{name}", "or_later")
        )
        for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
    ),
    *(
        LicenseRule(name, category, (f"grant:{name}",))
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", ("public_domain",)),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", ("all_rights",)),
)

_RESULT_COLUMNS = ("license", "category", "licenses", "sentence_ids", "n_unknown")


def scan_licenses(
    docs_df: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keyword_pattern: str = KEYWORD_PATTERN,
    passthrough: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Return `license`, `category`, `licenses`, `sentence_ids` and `n_unknown` for each `text`.

    `licenses` lists the distinct licences detected, in order of appearance. Negated grants, such as
    "not licensed under", are ignored. `license` is the most restrictive one, with ties going to the first;
    "all rights reserved" applies only if no licence is granted. `sentence_ids` lists the matched
    sentences in order. `n_unknown` counts unmatched sentences that mention a licence and are worth
    reviewing. Null, empty or non-matching text yields empty arrays and a null licence and category.
    """
    split_expr = f"split(regexp_replace(lowered, {literal(_COMMENT_MARKS)}, ' '), {literal(_SENTENCE_END)})"
    normalised_expr = f"""transform(filter({split_expr}, s -> s RLIKE {literal(r"\p{L}{2}")}),
        s -> IF(s RLIKE {literal(keyword_pattern)}, {_normalise("s")}, NULL))"""
    df = docs_df.selectExpr(
        pack_columns(passthrough_columns(passthrough, _RESULT_COLUMNS)),
        "lower(text) AS lowered",
    )
    df = with_columns(
        df,
        sentences=f"IF(lowered RLIKE {literal(keyword_pattern)}, {normalised_expr}, array())",
    )
    match_expr = (
        f"IF(s IS NULL, array('other'), {_match_sentences('s', sentence_patterns)})"
    )
    df = with_columns(df, ids=f"flatten(transform(sentences, s -> {match_expr}))")
    df = with_columns(
        df, licenses=f"IF(size(ids) = 0, array(), {_apply_rules('ids', rules)})"
    )

    categories = {rule.license: rule.category for rule in rules}
    category_map = f"map_from_arrays(array({literal_list(categories)}), array({literal_list(categories.values())}))"
    rank = f"array_position(array({literal_list([*reversed(CATEGORIES[:-1]), CATEGORIES[-1]])}), {category_map}[name])"
    ranked_licenses = (
        f"transform(licenses, (name, place) -> struct({rank}, place, name))"
    )
    return with_columns(df, license=f"array_min({ranked_licenses}).name").selectExpr(
        "carried.*",
        "license",
        f"{category_map}[license] AS category",
        "licenses",
        "filter(ids, id -> id NOT IN ('other', 'unknown')) AS sentence_ids",
        "CAST(size(filter(ids, id -> id = 'unknown')) AS bigint) AS n_unknown",
    )


def _normalise(sentence: str) -> str:
    """Build SQL that reduces a sentence to space-delimited words and standardises "license" and version numbers."""
    sentence = f"' ' || {sentence} || ' '"
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = (
            f"regexp_replace({sentence}, {literal(pattern)}, {literal(replacement)})"
        )
    return sentence


def _match_sentences(sentence: str, sentence_patterns: Mapping[str, str]) -> str:
    """Build SQL that lists matching sentence IDs by position. A notice without full stops can match several."""
    whole_word_patterns = {
        name: f"(?<![^ ])(?:{pattern})(?= )"
        for name, pattern in sentence_patterns.items()
    }
    positions = ", ".join(
        f"named_struct('place', regexp_instr({sentence}, {literal(pattern)}), 'id', {literal(name)})"
        for name, pattern in whole_word_patterns.items()
    )
    matches = f"sort_array(filter(array({positions}), found -> found.place > 0)).id"
    return f"coalesce(nullif({matches}, array()), array(IF(contains({sentence}, ' licens'), 'unknown', 'other')))"


def _apply_rules(ids: str, rules: Sequence[LicenseRule]) -> str:
    """Build SQL that replaces each rule's matches with `<licence>`, in order, and extracts the distinct licences."""
    sequence = f"regexp_replace(' ' || array_join({ids}, ' ') || ' ', ' denial grant:[^ ]+', ' other')"
    for rule in rules:
        patterns = (
            rf"(?: \Q{name.removesuffix('?')}\E(?= )){'?' * name.endswith('?')}"
            for name in rule.sentences
        )
        sequence = f"regexp_replace({sequence}, {literal(''.join(patterns))}, {literal(f' <{rule.license}>')})"
    return f"array_distinct(regexp_extract_all({sequence}, '<([^>]+)>'))"
