"""Pure-Python reference parsers for the text formats, independent of the Spark implementation."""

import json
import re


def count(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text.strip(" ")):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


def decode(content, charset="UTF-8"):
    try:
        return content.decode(charset)
    except UnicodeDecodeError:
        return None


def lines(text):
    *terminated_lines, remainder = (text or "").split("\n")
    return [line.removesuffix("\r") for line in terminated_lines] + (
        [remainder] if remainder else []
    )


def records(text):
    """Parse strict CSV into records, one character at a time. Return ``None`` if malformed."""
    rows, fields, value, state = [], [], "", "start"
    for index, character in enumerate(text):
        if state == "quoted":
            state = "closed" if character == '"' else state
            value += "" if character == '"' else character
        elif character == '"':
            if state == "plain":
                return None
            value += '"' if state == "closed" else ""
            state = "quoted"
        elif character in ",\n":
            fields = [*fields, value]
            value = ""
            state = "start"
            if character == "\n":
                rows, fields = [*rows, fields], []
        elif text[index : index + 2] != "\r\n":
            if state == "closed":
                return None
            value, state = value + character, "plain"
    if state == "quoted":
        return None
    return rows if not text or text.endswith("\n") else [*rows, [*fields, value]]


def fields(line):
    parsed = records(line + "\r\n")
    return parsed and parsed[0]


def pad_values(values, width):
    """Pad or truncate to ``width`` values, using ``None`` for empty and missing values."""
    return [value or None for value in [*values, *[""] * width][:width]]


def document(text):
    """Parse JSON into a single-element list, or return an empty list if it is not standard JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text or "", parse_constant=reject_constant)]
    except ValueError:
        return []
