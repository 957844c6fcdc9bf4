"""Cutting a batch file's JSON text into the texts of its offers, chunk by chunk.

Spark's parsers limit the size of a document and of its numbers, reject repeated keys or rewrite values. Here a file is read as a
stream, so that only one offer need be in memory, and every offer keeps its text. The standard decoder takes most offers at
once; those cut by a chunk's end, nested deeply or otherwise odd are walked through token by token.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

_SPACE = re.compile(r"[ \t\n\r]*+")
_TOKEN = re.compile(r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?'
                    r"|true|false|null|[][{}:,]")
#: What a token that the text's end cuts off may look like.
_CUT = re.compile(r'(?:"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+(?:\\(?:u[0-9a-fA-F]{0,3})?)?|[-+.0-9a-zA-Z]*+)\Z')
#: Digits up to which other parsers take a number.
_PLAIN_DIGITS = 300


class Offer(NamedTuple):
    text: str
    #: For offers that other parsers reject or read differently: an object of the members' last values as text, else None.
    plain: str | None


class JsonStream:
    """Reads JSON values off chunks of text; raises ValueError where they aren't JSON."""

    def __init__(self, chunks: Iterable[str]):
        self.chunks, self.text, self.at, self.ended, self.odd = iter(chunks), "", 0, False, False
        self.decoder = json.JSONDecoder(object_pairs_hook=self._object, parse_constant=self._constant, parse_int=self._number,
                                        parse_float=self._number)

    def _object(self, pairs: list) -> dict:
        found = dict(pairs)
        self.odd |= len(found) < len(pairs)
        return found

    def _number(self, text: str) -> str:
        self.odd |= len(text) > _PLAIN_DIGITS
        return text

    @staticmethod
    def _constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def _more(self) -> bool:
        """Lets go of what has been read and at least doubles the rest; False at the end."""
        parts, size, needed = [self.text[self.at:]], 0, len(self.text) - self.at
        while size <= needed and not self.ended:
            chunk = next(self.chunks, None)
            self.ended = chunk is None
            parts.append(chunk or "")
            size += len(chunk or "")
        self.text, self.at = "".join(parts), 0
        return size > 0

    def peek(self) -> str:
        """The next character after white space; empty at the end."""
        while True:
            self.at = _SPACE.match(self.text, self.at).end()
            if self.at < len(self.text) or not self._more():
                return self.text[self.at:self.at + 1]

    def skip(self, *allowed: str) -> str:
        found = self.peek()
        if found not in allowed or not found:
            raise ValueError(f"expected one of {allowed}")
        self.at += 1
        return found

    def value(self) -> str:
        """The next value's text. `odd` tells whether other parsers may fail on it."""
        self.peek()
        self.odd = False
        try:
            _, end = self.decoder.raw_decode(self.text, self.at)
        except (ValueError, RecursionError):
            end = len(self.text)
        if self.text[end:end + 1] in ("", ".", "e", "E"):  # perhaps cut off, perhaps too deep, perhaps no JSON
            length = self._walk()  # which may move the start
            end = self.at + length
        found, self.at = self.text[self.at:end], end
        return found

    def _token(self, offset: int) -> tuple[str, int]:
        """The token `offset` characters on, and where it ends."""
        while True:
            start = _SPACE.match(self.text, self.at + offset).end()
            found = _TOKEN.match(self.text, start)
            if found and (self.ended or self.text[found.end():found.end() + 1] not in ("", ".", "e", "E")):
                return found[0], found.end() - self.at
            if self.ended or not found and not _CUT.match(self.text, start):
                raise ValueError("not JSON")
            self._more()

    def _walk(self) -> int:
        """The length of the value that starts here."""
        inside, wanted, end, repeated = bytearray(), "value", 0, set()
        while True:
            token, end = self._token(end)
            first = token[0]
            if wanted == "colon":
                ok, wanted = first == ":", "value"
            elif wanted in ("key", "first key") and first == '"':
                ok, wanted = True, "colon"
                if len(inside) == 1:
                    self.odd |= token in repeated
                    repeated.add(token)
            elif wanted in ("next", "first key", "first value") and first in "]}":
                ok, wanted = bool(inside) and inside.pop() == ord("{[}]"["]}".index(first) ^ 1]), "next"
            elif wanted == "next":
                ok, wanted = first == "," and bool(inside), "key" if inside[-1:] == b"{" else "value"
            elif wanted in ("value", "first value") and first in "{[":
                inside.append(ord(first))
                ok, wanted = True, "first key" if first == "{" else "first value"
                self.odd |= len(inside) > 100
            else:
                ok, wanted = wanted in ("value", "first value") and first not in "]}:,", "next"
                self.odd |= len(token) > _PLAIN_DIGITS and first != '"'
            if not ok:
                raise ValueError(f"unexpected {token[:20]}")
            if not inside and wanted == "next":
                return end

    def members(self) -> Iterator[tuple[str, str]]:
        """(key, value's text) of an object."""
        self.skip("{")
        if self.peek() == "}":
            self.at += 1
            return
        while True:
            if self.peek() != '"':
                raise ValueError("expected a key")
            key = json.loads(self.value())
            self.skip(":")
            self.peek()
            yield key, self.value()
            if self.skip(",", "}") == "}":
                return


def as_text(value: str) -> str | None:
    """A value's text as a column has it: a string's content, NULL for null, else the JSON text."""
    return None if value == "null" else json.loads(value) if value[0] == '"' else value


class BatchReader:
    """Walks through a batch file `{"meta": {...}, "offres": [offer, ...]}`; keyword and n_lists are known at its end.

    Of a repeated key the last value counts, so only offers of the last list, number `n_lists`, belong to the file. Its number is 0
    if there is none.
    """

    def __init__(self, chunks: Iterable[str]):
        self.stream, self.keyword, self.n_lists = JsonStream(chunks), None, 0

    def offers(self) -> Iterator[tuple[int, Offer]]:
        """(number of the list, offer); raises ValueError where the file isn't JSON."""
        stream, lists = self.stream, 0
        if stream.peek() == "{":
            stream.at += 1
            more = stream.peek() != "}"
            stream.at += not more
            while more:
                if stream.peek() != '"':
                    raise ValueError("expected a key")
                key = json.loads(stream.value())
                stream.skip(":")
                if key == "offres" and stream.peek() == "[":
                    lists += 1
                    self.n_lists = lists
                    yield from ((lists, offer) for offer in self._list())
                else:
                    value = stream.value()
                    if key == "offres":
                        self.n_lists = 0
                    elif key == "meta":
                        meta = dict(JsonStream([value]).members()) if value[0] == "{" else {}
                        self.keyword = as_text(meta.get("keyword", "null"))
                more = stream.skip(",", "}") == ","
        else:
            stream.value()
        if stream.peek():
            raise ValueError("text after the document")
        self.keyword = self.keyword and self.keyword.encode("utf-8", "replace").decode()

    def _list(self) -> Iterator[Offer]:
        stream = self.stream
        stream.skip("[")
        if stream.peek() == "]":
            stream.at += 1
            return
        while True:
            text = stream.value()
            plain = None
            if stream.odd:
                plain = json.dumps({k: as_text(v) for k, v in JsonStream([text]).members()}) if text[0] == "{" else "null"
            yield Offer(text, plain)
            if stream.skip(",", "]") == "]":
                return


def split_batch(body: str) -> tuple[bool, str | None, list[Offer] | None]:
    """(valid, keyword, offers) of a batch file in memory."""
    reader = BatchReader([body])
    try:
        found = list(reader.offers())
    except ValueError:
        return False, None, None
    return True, reader.keyword, [offer for number, offer in found if number == reader.n_lists] if reader.n_lists else None
