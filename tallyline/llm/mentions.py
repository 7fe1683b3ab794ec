"""Detection of known PII formats and other candidate identifiers in a single text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

import xxhash

FORMATS = ("email", "ip", "card", "phone")
SECRET = "secret"
REFUTED = "refuted"

# Patterns are possessive or anchored so long runs of letters or digits match in linear time.
_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATE = re.compile(
    r"""(?<![A-Za-z0-9])
    (?![A-Za-z]++(?![-_./+]?[A-Za-z0-9]))  # not a plain word
    [A-Za-z0-9]++
    (?: [-_./+][A-Za-z0-9]++
      | (?<=[0-9])(?<![0-9]{6})[ ][0-9]{1,5}+\b  # a space joins only short groups of digits
    )*+""",
    re.VERBOSE,
)
_MIN_CANDIDATE_LENGTH = 6
_DIGIT_GROUP_SEPARATOR = re.compile(" (?=[0-9])")
_MIN_LOCAL_DIGITS = 7

# Seed labels for credentials come from assignment keywords and common access key prefixes.
_SECRET_KEYWORD = re.compile(
    r"(?i)(?:password|passwd|secret|token|api[_ -]?key)\W{0,2}[=:]\W{0,2}\Z"
)
_ACCESS_KEY = re.compile(
    r"(?:AKIA|ASIA)[0-9A-Z]{16}|(?:gh[pous]_|xox[bp]-|sk_live_)[\w-]{16,}"
)

_CONTEXT_LENGTH = 40
_NEAREST_WORD = re.compile(r"([\W_]*)([^\W\d_]*)")
_DIGIT = re.compile("[0-9]")
_ALPHANUMERIC_RUN = re.compile("[A-Za-z0-9]+")
_HEX = re.compile("[0-9A-Fa-f]+")


def scan(text: str) -> tuple[list[dict], list[dict]]:
    """Return spans of known PII formats, plus mentions of these and other candidate identifiers.

    Each mention has a value hash, context and shape patterns, and a ``seed`` label: its kind if
    known, ``REFUTED`` if it fails format validation, and null otherwise.
    """
    if "@" not in text and not _DIGIT.search(text):
        return [], []
    matches = list(_find_format_matches(text))
    spans = [match for match in matches if match[0] != REFUTED]
    spans.sort(key=lambda span: (span[1], FORMATS.index(span[0])))
    invalid_spans = {match[1:] for match in matches if match[0] == REFUTED}
    matches += [
        match
        for match in _find_other_candidates(text, spans)
        if match[1:] not in invalid_spans
    ]
    mentions = [
        _build_mention(text, *match, _extract_context_patterns(text, *match[1:]))
        for match in matches
    ]
    mentions += [
        _build_mention(text, *match, [])
        for match in _find_local_phone_numbers(text, spans)
    ]
    return [
        {"kind": kind, "start": start, "end": end} for kind, start, end in spans
    ], mentions


def _find_format_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches for each format."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield "email", start, domain.end()
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        is_valid = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        yield "ip" if is_valid else REFUTED, *match.span()
    for match in _CARD.finditer(text):
        if 12 <= len(card_digits := _DIGIT.findall(match[0])) <= 19:
            yield "card" if _passes_luhn(card_digits) else REFUTED, *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(match[0])) <= 15:
            yield "phone", *match.span()


def _passes_luhn(card_digits: list[str]) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in card_digits[-2::-2])
    return (sum(map(int, card_digits[::-2])) + sum(doubled)) % 10 == 0


def _find_other_candidates(
    text: str, spans: list[tuple]
) -> list[tuple[str | None, int, int]]:
    """Find candidates containing a digit in the gaps between the sorted known-format spans."""
    candidates, cursor = [], 0
    for _, span_start, span_end in [*spans, (None, len(text), len(text))]:
        for match in _CANDIDATE.finditer(text, cursor, span_start):
            (start, end), value = match.span(), match[0]
            if len(value) >= _MIN_CANDIDATE_LENGTH and _DIGIT.search(value):
                keyword_match = _SECRET_KEYWORD.search(
                    text, max(start - _CONTEXT_LENGTH, 0), start
                )
                candidates.append(
                    (
                        (
                            SECRET
                            if keyword_match or _ACCESS_KEY.fullmatch(value)
                            else None
                        ),
                        start,
                        end,
                    )
                )
        cursor = max(cursor, span_end)
    return candidates


def _find_local_phone_numbers(
    text: str, spans: list[tuple]
) -> Iterator[tuple[str, int, int]]:
    """Yield phone number suffixes as extra seeds, since leading digit groups are often omitted."""
    for kind, start, end in spans:
        for sep in _DIGIT_GROUP_SEPARATOR.finditer(text, start, end):
            if (
                kind == "phone"
                and len(_DIGIT.findall(text, sep.end(), end)) >= _MIN_LOCAL_DIGITS
            ):
                yield kind, sep.end(), end


def _build_mention(
    text: str, seed: str | None, start: int, end: int, contexts: list[str]
) -> dict:
    value = text[start:end]
    value_hash = int.from_bytes(xxhash.xxh64_digest(value.encode(), 42), signed=True)
    patterns = [*contexts, _ALPHANUMERIC_RUN.sub(_token_shape, value)]
    return {
        "start": start,
        "end": end,
        "instance": value_hash,
        "seed": seed,
        "patterns": patterns,
    }


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the value's type placeholder combined with the previous word, next word and both."""
    value = text[start:end]
    has_letters = value.lower() != value.upper()
    placeholder = (
        "<address>" if "@" in value else "<code>" if has_letters else "<number>"
    )
    before = _nearest_context_word(text[max(start - _CONTEXT_LENGTH, 0) : start][::-1])[
        ::-1
    ].lower()
    after = _nearest_context_word(text[end : end + _CONTEXT_LENGTH]).lower()
    return sorted(
        {before + placeholder, placeholder + after, before + placeholder + after}
        - {placeholder}
    )


def _nearest_context_word(context: str) -> str:
    """Return the first word with its leading punctuation.

    The result is empty if a digit or the end of the string comes before any word.
    """
    punctuation, word = _NEAREST_WORD.match(context).groups()
    return word and f"{''.join(punctuation.split())} {word}"


def _token_shape(run: re.Match) -> str:
    char_class = (
        "digits" if run[0].isdigit() else "hex" if _HEX.fullmatch(run[0]) else "any"
    )
    return f"[{len(run[0])} {char_class}]"
