"""Emptiness tests and the match keys of emails, phones and plain text."""

from crmweave.functions.sql import literal, matches

# The characters that count as white space, as opposed to the plain space that trim() removes.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# What an acceptable email address looks like.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# Anything shorter is an extension or a fragment rather than a phone number.
MIN_PHONE_DIGITS = 6


def is_empty(text: str) -> str:
    """Whether text is null or has no characters. A space is not empty."""
    return f"(coalesce({text}, '') = '')"


def trim_whitespace(text: str) -> str:
    """Text without leading and trailing white space of any kind."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_blank(text: str) -> str:
    """Whether text is null, empty or only white space."""
    return is_empty(trim_whitespace(text))


def folded(text: str) -> str:
    """Text in lower case without outer spaces."""
    return f"lower(trim({text}))"


def fully_folded(text: str) -> str:
    """Text in lower case without outer white space of any kind."""
    return f"lower({trim_whitespace(text)})"


def concat_with_space(first: str, last: str) -> str:
    """Two texts around a space, with nulls read as empty text."""
    return f"concat(coalesce({first}, ''), ' ', coalesce({last}, ''))"


def full_name(first: str, last: str) -> str:
    """First and last name around a space, or whichever of them is not null."""
    return f"coalesce(concat({first}, ' ', {last}), {first}, {last})"


def normalize_phone(phone: str) -> str:
    """A phone number reduced to digits and plus signs; null if it has too few digits."""
    long_enough = f"{phone} RLIKE '^(?:[^0-9]*+[0-9]){{{MIN_PHONE_DIGITS}}}'"
    return f"IF({long_enough}, regexp_replace({phone}, '[^0-9+]+', ''), NULL)"


def email_key(email: str) -> str:
    """A folded email address; null without an at sign."""
    return f"IF(contains({email}, '@'), {folded(email)}, NULL)"


def email_local_part(email: str) -> str:
    """The lower-cased text before the first at sign; null without one."""
    return f"IF(contains({email}, '@'), lower(substring_index({email}, '@', 1)), NULL)"


def is_valid_email(email: str) -> str:
    """Whether the whole, untrimmed text is an acceptable email address."""
    return matches(email, EMAIL_PATTERN)


def extract_url_host(link: str) -> str:
    """The lower-cased host of a link. Unlike parse_url, it tolerates an ill-formed path."""
    authority = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?)?([^/?#:]*)"
    return f"lower(regexp_extract({link}, {literal(authority)}, 1))"
