"""Tokenize company and person names and build match keys from the tokens."""

from crmweave.functions.sql import literal, is_in
from crmweave.functions.text import WHITESPACE, concat_with_space

# Maps legal suffixes to their abbreviation or Latin transliteration.
LEGAL_SUFFIX_ABBREVIATIONS = {
    "limited": "ltd",
    "incorporated": "inc",
    "corporation": "corp",
    "company": "co",
    "ооо": "ooo",
    "зао": "zao",
    "оао": "oao",
    "ип": "ip",
}
# All recognized legal entity suffixes.
LEGAL_SUFFIXES = (
    *LEGAL_SUFFIX_ABBREVIATIONS,
    *LEGAL_SUFFIX_ABBREVIATIONS.values(),
    *"llc plc gmbh sarl bv nv sa ag srl pty llp".split(),
)
# Words that do not help distinguish company names.
STOP_WORDS = tuple("the of in for to an at by with from a".split())
# Honorifics that are not part of a person's name.
TITLES = tuple(
    "mr mrs ms miss dr prof sir lord lady duke baron earl count countess rev fr".split()
)
# Maps groups of similar-sounding consonants to their digit in the phonetic key.
SOUNDEX_CODES = {"bfpv": "1", "cgjkqsxz": "2", "dt": "3", "l": "4", "mn": "5", "r": "6"}

# Mirror table columns that contain a company name.
COMPANY_COLUMNS = ("company", "account_name")


def normalize_nfkc(text: str) -> str:
    """Apply Unicode NFKC normalization.

    Spark has no built-in function for this, but it bundles ICU. Calling ICU for the few non-ASCII
    values keeps name matching inside the JVM.
    """
    normalized = f"reflect('com.ibm.icu.text.Normalizer', 'compose', {text}, true)"
    return f"IF(octet_length({text}) > length({text}), {normalized}, {text})"


def split_company_name(name: str) -> str:
    """Split a company name into lowercase tokens, dropping tags like ``(UK)`` and replacing ``&`` with ``and``."""
    tag_pattern = literal(r"\([a-z0-9]+\)")
    token_pattern = literal(r"[\p{L}\p{N}_]+")
    without_tags = f"regexp_replace(lower(coalesce({normalize_nfkc(name)}, '')), {tag_pattern}, ' ')"
    return (
        f"regexp_extract_all(replace({without_tags}, '&', ' and '), {token_pattern}, 0)"
    )


def filter_company_tokens(tokens: str) -> str:
    """Remove legal suffixes and stop words from company name tokens."""
    return f"filter({tokens}, word -> NOT {is_in('word', LEGAL_SUFFIXES + STOP_WORDS)})"


def legal_suffix(tokens: str) -> str:
    """Return the last legal suffix in abbreviated form, or an empty string if there is none."""
    last_suffix = (
        f"try_element_at(filter({tokens}, word -> {is_in('word', LEGAL_SUFFIXES)}), -1)"
    )
    entries = (
        f"{literal(token)}, {literal(LEGAL_SUFFIX_ABBREVIATIONS.get(token, token))}"
        for token in LEGAL_SUFFIXES
    )
    return f"coalesce(map({', '.join(entries)})[{last_suffix}], '')"


def tokenize_person_name(first: str, last: str) -> str:
    """Split a person's name into lowercase tokens, removing punctuation and titles."""
    punctuation_pattern = literal(rf"[^\p{{L}}\p{{N}}_\-{WHITESPACE}]+")
    cleaned = f"regexp_replace(lower({normalize_nfkc(concat_with_space(first, last))}), {punctuation_pattern}, '')"
    token_pattern = literal(r"[\p{L}\p{N}_-]+")
    return f"filter(regexp_extract_all({cleaned}, {token_pattern}, 0), word -> NOT {is_in('word', TITLES)})"


def join_tokens(tokens: str) -> str:
    """Join tokens with spaces, preserving their order."""
    return f"array_join({tokens}, ' ')"


def join_sorted_tokens(tokens: str) -> str:
    """Sort tokens and join them with spaces, so the result is independent of word order."""
    return f"array_join(sort_array({tokens}), ' ')"


def normalize_company_name(name: str) -> str:
    """Reduce a company name to its significant tokens, e.g. ``The Red Fox (UK) Ltd.`` becomes ``red fox``."""
    return join_tokens(filter_company_tokens(split_company_name(name)))


def canonicalize_company_name(name: str) -> str:
    """Normalize a company name and sort its tokens, e.g. ``The Red Fox (UK) Ltd.`` becomes ``fox red``."""
    return join_sorted_tokens(filter_company_tokens(split_company_name(name)))


def canonicalize_person_name(first: str, last: str) -> str:
    """Normalize a person's name and sort its tokens, e.g. ``Dr. Zoe``, ``O'Neil`` becomes ``oneil zoe``."""
    return join_sorted_tokens(tokenize_person_name(first, last))


def phonetic_key(normalized_name: str) -> str:
    """Build a Soundex-style key (a letter and three digits), or an empty string if there are no Latin letters.

    Unlike Spark's soundex, the key spans all words and vowels do not separate identical codes.
    """
    consonants = "".join(SOUNDEX_CODES)
    digits = "".join(code * len(group) for group, code in SOUNDEX_CODES.items())
    initial = f"regexp_extract({normalized_name}, '[a-z]', 0)"
    encoded = f"translate(regexp_replace({normalized_name}, '[^{consonants}]+', ''), '{consonants}', '{digits}')"
    repeat_pattern = literal(r"(.)\1++")
    start = f"IF(contains('{consonants}', {initial}), 2, 1)"
    codes = f"substring(regexp_replace({encoded}, {repeat_pattern}, '$1'), {start})"
    return f"IF({initial} = '', '', rpad(concat(upper({initial}), {codes}), 4, '0'))"
