"""Personal data in text, found by expanding anchors.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, the ``://``
of a scheme, and words that announce an identifier.  A small parser for each
kind then expands the anchor to the left and right and validates the result.
Text without anchors costs nothing beyond that one pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerclean.llm.texts import slices, strings

KINDS = ("email", "ip", "card", "phone", "account")
SPANS = "array<struct<kind:string,start:long,end:long>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Words that announce a secret or an account number; a value follows them.
CUES = ("password", "passwd", "secret", "token", "api_key", "apikey", "account", "iban")
NAME_END = r"(?:[ \t_.#-]*+(?i:number|num|nr|no|id|access|key|code|value)(?![A-Za-z]))*+[.#]?\\?[\"']?"
LINK = re.compile(NAME_END + r"\s*+(?::=|=>|[=:])\s*+")
QUOTED = re.compile(r"(\\?[\"'])((?:(?!\1)(?:\\.|[^\\\n]))++)\1")
DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)++(?=[.,;)]*+(?:\s|$))")
# Without quotes, a value ends at white space, at a tag, or where the next field starts.
BARE = re.compile(r"[\"']?((?:(?!</?[A-Za-z]|[&,;][\"']?[A-Za-z_][\w. -]*+[\"']?[=:])\S)++)")
MIN_VALUE = 4
IBAN = re.compile(NAME_END + r"[\s:=]*+[\"']?([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
# Up to the last at-sign before the host.
USER_INFO = re.compile(r"([^\s/@:]*+:[^\s/@]++(?:@[^\s/@\"'<>,;?#]++(?=@))*+)@")


def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, ("digit" if sign.isdigit() else sign, 1))
    automaton.add_word("://", ("scheme", 3))
    automaton.add_word("AKIA", ("key", 4))
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            automaton.add_word(form, ("cue", len(form)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(digit) * 2 for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(n - 9 * (n > 9) for n in doubled)) % 10 == 0


def valid_iban(text: str) -> bool:
    """The modulo-97 check of international bank account numbers."""
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _value(text: str, after: int, worded: int) -> tuple[int, int] | None:
    """The whole value that follows the name ending at ``after``.

    Values without quotes that start before ``worded`` are known to have no digit.
    """
    if not (link := LINK.match(text, after)):
        return None
    if found := QUOTED.match(text, link.end()):
        start, end = found.span(2)
    elif link.end() < worded:
        return None
    elif found := DIGIT_GROUPS.match(text, link.end()):
        start, end = found.span()
    elif found := BARE.match(text, link.end()):
        start, end = found.start(1), found.start(1) + len(found[1].rstrip(".,;:)]}>\"'\\"))
    else:
        return None
    return (start, end) if end - start >= MIN_VALUE else None


def _account(text: str, kind: str, at: int, after: int, worded: int) -> tuple[int, int] | None:
    """The account name or secret that an anchor announces."""
    if kind == "scheme":
        found = USER_INFO.match(text, after)
        return found and found.span(1)
    if kind == "key":
        found = ACCESS_KEY.match(text, at)
        return found and found.span()
    if found := IBAN.match(text, after):
        if valid_iban(found[1]):
            return found.span(1)
        if text[at:after].lower() == "iban":
            return None
    return _value(text, after, worded)


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by kind and then start.

    Spans of one kind do not overlap: each starts as far left as it can, after
    the end of the one before, and is as long as it can be.  A candidate that
    fails its check is dropped whole.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    past = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start
    worded = 0
    for last, (kind, length) in automaton.iter(text):
        at, after = last - length + 1, last + 1
        if kind == "digit":
            if at >= past["card"]:
                if run := CARD.match(text, at):
                    digits = run[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and passes_luhn(digits):
                        found["card"].append(run.span())
                past["card"] = run.end() if run else after
            if at >= past["ip"]:
                if address := IP.match(text, at):
                    # Longer parts are too large or padded; int() refuses very long ones.
                    if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
                           for part in address[0].split(".")):
                        found["ip"].append(address.span())
                past["ip"] = (address or DIGITS.match(text, at)).end()
        elif kind == "@":
            if domain := DOMAIN.match(text, after):
                start = at
                while start > past["email"] and text[start - 1] in LOCAL_PART:
                    start -= 1
                if start < at:
                    found["email"].append((start, domain.end()))
                    past["email"] = domain.end()
        elif kind == "+":
            if at >= past["phone"] and (number := PHONE.match(text, at)):
                if 9 <= len(re.sub("[^0-9]", "", number[0])) <= 15:
                    found["phone"].append(number.span())
                past["phone"] = number.end()
        elif at >= past["account"] and (span := _account(text, kind, at, after, worded)):
            if kind == "cue" and not DIGITS.search(text, *span):
                worded = span[1]
            else:
                found["account"].append(span)
                past["account"] = span[1]
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document.

    A null text has no spans.  Repeated rows give repeated results; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    chosen = documents.select("doc_id", "text")
    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, spans {SPANS}"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in slices(batches):
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in find_spans(text, automaton)]
                     for text in strings(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)],
                                             ["doc_id", "spans"])

    return chosen.mapInArrow(find, schema)
