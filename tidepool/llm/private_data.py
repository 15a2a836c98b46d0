"""Find personal data in texts: where it starts and ends, and of what kind.

An Aho-Corasick automaton looks for anchors in one pass: at-signs, plus signs,
digits, the schemes of web addresses and words that announce an identifier.  A
small parser for each anchor then reads to both sides as far as the form goes,
and checks what it has read.  A parser never reads a character twice for the
same kind, so the time grows in proportion to the text.

Kinds and their forms:

- email: ``name@host.domain`` in ASCII letters, digits and ``._%+-``
- ip: four numbers up to 255, joined by dots
- card: 12 to 19 digits that pass the Luhn check, with single spaces or hyphens
- phone: a plus sign and 9 to 15 digits, with spaces, dots, hyphens and brackets
- url: a web address that names a person, by a login or a ``~name`` or ``@name`` in its path
- account: what follows a word such as *account*, *IBAN* or *token*, if it is at
  least six characters long and has three digits
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, "url", "account")
SCHEMES = ("http://", "https://", "ftp://")
CUES = ("account", "iban", "passport", "ssn", "password", "token", "secret", "api key", "api_key", "licence no", "license no")

NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
FOUR_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9]++")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ADDRESS = re.compile(r"[^\s<>\"'`]++")
OF_A_PERSON = re.compile(r"[^/?#]*@|[^?#]*/[~@][A-Za-z0-9]")
IDENTIFIER = re.compile(r"(?: (?:no\.?|number|id))?[ \t]?[:=#]?[ \t]?[\"']?"
                        r"([A-Za-z0-9][A-Za-z0-9_]*+(?:[ -](?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}\b)*+)")


@cache
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, ("digit" if sign.isdigit() else sign, 1))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("scheme", len(scheme)))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, ("cue", len(form)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by start and then kind; the end is exclusive."""
    found = []
    done = dict.fromkeys((*KINDS, "number", "at"), 0)

    def keep(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found.append((kind, start, end))

    for last, (anchor, length) in anchors().iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at >= done["card"]:
                if match := SPACED_DIGITS.match(text, at):
                    digits = match.group().replace(" ", "").replace("-", "")
                    keep("card", at, match.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
            if at >= done["ip"] and at >= done["number"]:
                if match := FOUR_NUMBERS.match(text, at):
                    parts = [part.lstrip("0") for part in match.group().split(".")]
                    keep("ip", at, match.end(), all(len(part) <= 3 and int(part or 0) <= 255 for part in parts))
                else:
                    done["number"] = DIGITS.match(text, at).end()
        elif anchor == "@":
            before = text[max(done["at"], done["email"]):at]
            name = len(before) - len(before.rstrip(NAME))
            if name and (match := HOST.match(text, at + 1)):
                keep("email", at - name, match.end(), True)
            done["at"] = at + 1
        elif anchor == "+":
            if at >= done["phone"] and (match := PHONE.match(text, at)):
                keep("phone", at, match.end(), 9 <= sum(map(str.isdigit, match.group())) <= 15)
        elif anchor == "scheme":
            if at >= done["url"] and (match := ADDRESS.match(text, last + 1)):
                end = last + 1 + len(match.group().rstrip(".,;:!?)]}"))
                keep("url", at, end, bool(OF_A_PERSON.match(text, last + 1, end)))
        elif at >= done["account"] and not text[at - 1:at].isalnum() and (match := IDENTIFIER.match(text, last + 1)):
            value = match.group(1)
            keep("account", match.start(1), match.end(1), len(value) >= 6 and sum(map(str.isdigit, value)) >= 3)
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _find(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [dict(zip(("kind", "start", "end"), span)) for span in spans_of(text or "")])


def find_private_data(text: Column) -> Column:
    """All personal data in a text column, in order, as (kind, start, end); a null text has none."""
    return F.pandas_udf(_find, "array<struct<kind: string, start: int, end: int>>")(text)
