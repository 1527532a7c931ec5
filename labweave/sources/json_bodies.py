"""Read the records of JSON response bodies one at a time, with every value as it was written.

A body is walked once to find where its records lie and whether it is valid to the end, and each record is then read on its
own. So a body of any size needs the memory of its text and of one record, and numbers keep their digits.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from json.decoder import scanstring

_SPACE = re.compile(r"[ \t\n\r]*")


class Number(str):
    """A JSON number kept as the text it was written as."""


class JsonObject(list):
    """A JSON object as its (name, value) pairs, in written order."""


def _reject(constant: str):
    raise ValueError(f"{constant} is not JSON")


DECODER = json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=_reject, object_pairs_hook=JsonObject)


def render(value) -> str:
    """Compact JSON text of a decoded value, numbers as written."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, JsonObject):
        return "{" + ",".join(f"{json.dumps(name, ensure_ascii=False)}:{render(held)}" for name, held in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(render, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _after(text: str, at: int, close: str) -> tuple[int, bool]:
    """Where the next member starts, or where the list or object ends."""
    at = _skip(text, at)
    sign = text[at : at + 1]
    if sign == close:
        return at + 1, True
    if sign != ",":
        raise ValueError(f"expected , or {close} at {at}")
    return _skip(text, at + 1), False


def _members(text: str, at: int) -> Iterator[tuple[str | None, int]]:
    """Name and start of each member of the object at ``at``. The caller sends back where the value ends; the last
    item is None with the end of the object."""
    at = _skip(text, at + 1)
    done = text[at : at + 1] == "}"
    at += done
    while not done:
        if text[at : at + 1] != '"':
            raise ValueError(f"expected a name at {at}")
        name, at = scanstring(text, at + 1, True)
        at = _skip(text, at)
        if text[at : at + 1] != ":":
            raise ValueError(f"expected : at {at}")
        end = yield name, _skip(text, at + 1)
        at, done = _after(text, end, "}")
    yield None, at


def _walk(text: str, at: int, visit) -> int:
    """Call ``visit(name, start)`` for each member of an object, which returns where the value ends; return its end."""
    members = _members(text, at)
    name, start = next(members)
    while name is not None:
        name, start = members.send(visit(name, start))
    return start


def _list_records(text: str, at: int) -> tuple[list[tuple[int, int]], int]:
    """(position, start) of each object in the list at ``at``, and the end of the list."""
    found, position = [], 0
    at = _skip(text, at + 1)
    done = text[at : at + 1] == "]"
    at += done
    while not done:
        if text[at : at + 1] == "{":
            found.append((position, at))
        _, end = DECODER.raw_decode(text, at)
        at, done = _after(text, end, "]")
        position += 1
    return found, at


def find_records(text: str, envelopes: Sequence[str]) -> list[tuple[int, int]] | None:
    """(position, start) of each record of a body; None if the body isn't valid JSON.

    A list gives its objects. An object gives those of the list under the first of ``envelopes`` that holds one, and is a
    record itself without such a list. Other values have no records.
    """
    lists: dict[str, list[tuple[int, int]] | None] = {}

    def visit(name: str, start: int) -> int:
        held = None
        if name in envelopes and text[start : start + 1] == "[":
            held, end = _list_records(text, start)
        else:
            _, end = DECODER.raw_decode(text, start)
        lists[name] = held
        return end

    try:
        at = _skip(text, 0)
        sign = text[at : at + 1]
        if sign == "[":
            found, end = _list_records(text, at)
        elif sign == "{":
            end = _walk(text, at, visit)
            found = next((lists[name] for name in envelopes if lists.get(name) is not None), [(0, at)])
        else:
            found, (_, end) = [], DECODER.raw_decode(text, at)
        return found if _skip(text, end) == len(text) else None
    except (ValueError, RecursionError):
        return None


def read_record(text: str, at: int) -> tuple[str, dict[str, str | None]]:
    """The record at ``at`` as JSON text, and its fields: strings as their content, null as None, other values as JSON text.

    Of fields with one spelling the last counts.
    """
    fields: dict[str, str | None] = {}

    def visit(name: str, start: int) -> int:
        value, end = DECODER.raw_decode(text, start)
        written = str(value) if isinstance(value, str) else None if value is None else render(value)
        fields[name] = written
        return end

    end = _walk(text, at, visit)
    return text[at:end], fields
