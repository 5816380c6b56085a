"""Replacement of personal data by surrogates of the same kind and form.

Detected entities - mail addresses, telephone and account numbers, network addresses, access
keys and persons with a title or a listed first name - get a replacement that depends only on the entity and a key. The
same entity therefore gets the same surrogate in every document (references stay intact),
without any table of entities.

Surrogates are drawn by a keyed permutation of all strings of the entity's form: letters stay
letters of their case and script, digits stay digits, punctuation stays. A permutation can't
give two entities the same surrogate, and it is built so that none is its own. First names go
to first names of the same gender. Where a surrogate is a string that the document already
has, it is drawn again from there on, which keeps both apart in that document.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedforge.llm.runtime import documents, prepare

# Titles by the gender they tell; others tell none.
TITLES = {
    "f": "Mrs Ms Miss Frau Madame Mme Mademoiselle Señora Sra Doña Signora г-жа κυρία".split(),
    "m": "Mr Herr Monsieur Señor Sr Don Signor г-н κύριος".split(),
    "": "Dr Prof".split(),
}
FIRST_NAMES = {
    "f": "Alice Anna Carla Clara Elena Emma Eva Helen Ines Julia Laura Lucia Maria Marie Nina Nora Paula Rosa Sara Sofia".split(),
    "m": "Adam Anton Bruno Carlos Daniel David Emil Felix Hugo Jan John Jonas Karl Lucas Marco Martin Oscar Paul Peter Thomas".split(),
}
# Capitalised words that follow a title or a first name without being one.
NO_NAMES = frozenset(
    "January February March April May June July August September October November December "
    "Jan Feb Mar Apr Jun Jul Aug Sep Sept Oct Nov Dec Monday Tuesday Wednesday Thursday Friday Saturday Sunday "
    "Mon Tue Wed Thu Fri Sat Sun Account Administrator Analyst Architect Assistant Associate Business Consultant Data Designer "
    "Developer Director Engineer Executive Finance Financial Hardware Lead Manager Marketing Officer Operations Product Program "
    "Programmer Project Quality Research Researcher Sales Scientist Security Service Software Specialist Support System Systems "
    "Technical Technician Technology America Asia Africa Australia Canada China England Europe France Germany India Italy Japan "
    "Mexico Spain Universe World University College School Street Avenue Road Hotel Park Hospital Church The And".split()
)
_GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}

_NAME = r"[^\W\d_a-zßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿа-яёα-ωά-ώ][^\W\d_]+(?:[-'’][^\W\d_]+)?"
_PATTERNS = {
    "key": r"(?i:\b(?:api[_-]?key|access[_-]?key|auth[_-]?token|token|secret|password|passwd|pwd)\b[\"']?\s*[:=]\s*[\"']?)(?P<key_value>(?=[^\s\"',;<>|]{4,}?\d|[^\s\"',;<>|]{8})[^\s\"',;<>|]{5,})"
    r"|\b(?P<key_form>AKIA[0-9A-Z]{16}|gh[pousr]_\w{36}|sk-[\w-]{20,})",
    "mail": r"(?P<mail_value>[\w.+%-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63})+)",
    "network": r"(?<![\w.])(?P<network_value>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\w|\.\d)",
    # IPv6: eight groups, or fewer with a double colon; with a digit, as names in programs have colons too.
    "network6": r"(?<![\w:.])(?=[\da-fA-F:]*\d)(?=[\da-fA-F]+:[\da-fA-F:]*?:)(?=[\da-fA-F:]*::|(?:[\da-fA-F]+:){7}[\da-fA-F])"
    r"(?P<network6_value>(?:[\da-fA-F]{0,4}:){2,7}+[\da-fA-F]{0,4}+)(?![\w:]|\.\d)",
    "account": r"\b(?P<account_value>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?|\d{3}-\d{2}-\d{4}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{13,19})(?!\w)",
    "telephone": r"(?<![\w+])(?P<telephone_value>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}(?P<mark>[ .-])\d{3}(?P=mark)\d{4}"
    # With a leading 0: pairs of digits, or an area and one to four groups.
    r"|0[1-9](?P<pair>[ .-])\d\d(?:(?P=pair)\d\d){3}"
    r"|(?:\(0[1-9]\d{0,4}\) ?|0[1-9]\d{0,4}(?: ?[/-] ?| ))(?:\d{3,4}[ -]\d{3,4}|\d{2,3}(?:[ -]\d\d){2,3}|\d{5,8}))(?!\w)",
}
_WORTH_A_LOOK = re.compile(r"[@\d]|AKIA|gh[pousr]_|(?i:secret|passw|pwd|token|key|sk-)")
_INITIAL = _NAME[: _NAME.index("]") + 1]
_MORE = rf"(?: {_INITIAL}\.)?+ {_NAME}"  # another name, perhaps after an initial
_LISTED = [name for names in FIRST_NAMES.values() for name in names]
_PERSON = re.compile(
    rf"\b(?=[{''.join(sorted({x[0] for x in [*_GENDER, *_LISTED]}))}])(?:"
    rf"(?P<title>{'|'.join(sorted(_GENDER, key=len, reverse=True))})\b\.? (?P<name>(?:{_INITIAL}\. ?){{0,3}}{_NAME}(?:{_MORE}){{0,2}})"
    rf"|(?P<untitled>(?:{'|'.join(_LISTED)})(?:{_MORE}){{1,2}}))"
)
# Words and initials that may be a known name, with the places where a shorter one may end.
_MENTION = re.compile(rf"\b({_INITIAL}\w*)([-'’]\w+)?" + r"(\.? \w+|\.\w+)?([-'’]\w+)?" * 7)
_WORD = re.compile(r"\w+")
_VOWELS = ("aeiou", "аеиоу", "αεηιο", "àáâãäåąèéêëęìíîïòóôõöøőùúûüű")
_CONSONANTS = ("bcdfghjklmnpqrstvwxyz", "бвгджзклмнпрст", "βγδζθκλμνξπρστ", "çćčďđğłñńňřśšşťźžż")


_ENTITIES = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))


def _round(half: int, width: int, key: bytes, number: int) -> int:
    digest = hashlib.blake2b(half.to_bytes(width // 8 + 1, "big") + bytes([number]), key=key, digest_size=min(64, width // 8 + 8)).digest()
    return int.from_bytes(digest * (width // 512 + 1), "big") & ((1 << width) - 1)


def permuted(value: int, size: int, key: bytes, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``, or its inverse: a balanced Feistel network."""
    width = max(1, ((size - 1).bit_length() + 1) // 2)
    while True:
        left, right = value >> width, value & ((1 << width) - 1)
        for number in (5, 4, 3, 2, 1, 0) if back else range(6):
            if back:
                left, right = right ^ _round(left, width, key, number), left
            else:
                left, right = right, left ^ _round(right, width, key, number)
        value = (left << width) | right
        if value < size:
            return value


def moved(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of ``range(size)`` in which nothing stays (if there are two or more)."""
    if size < 2:
        return value
    return permuted((permuted(value, size, key) + 1) % size, size, key, back=True)


def _alphabet(char: str, names: bool) -> str:
    if char.isdecimal() and char.isascii():
        return "0123456789"
    low = char.lower()
    for group in (*_VOWELS, *_CONSONANTS) if names else ("abcdefghijklmnopqrstuvwxyz",):
        if low in group:
            return group if char == low else group.upper()
    return char


def same_form(text: str, key: bytes, names: bool = False, hexadecimal: bool = False) -> str:
    """Another string of the same form. With ``names``, vowels stay vowels."""
    alphabets = ["0123456789abcdef"] * len(text) if hexadecimal else [_alphabet(c, names) for c in text]
    value, size = 0, 1
    for char, alphabet in zip(text, alphabets, strict=True):
        value, size = value * len(alphabet) + alphabet.index(char), size * len(alphabet)
    value, out = moved(value, size, key), []
    for alphabet in reversed(alphabets):
        value, at = divmod(value, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def _check_digit(digits: str) -> int:
    """The last digit that makes a card number valid (the Luhn rule)."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _in_place(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdecimal() else c for c in text)


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity that is not a person."""
    key = hashlib.blake2b(kind.encode(), key=key).digest()
    if kind == "mail":
        local, domain = text.lower().rsplit("@", 1)
        labels = domain.rsplit(".", 1)
        return f"{same_form(local, key)}@{same_form(labels[0], key)}.{labels[1]}"
    if kind == "network6":
        return str(ipaddress.IPv6Address(moved(int(ipaddress.IPv6Address(text)), 2**128, key)))
    if kind == "network":
        value = 0
        for part in text.split("."):
            value = value * 256 + int(part)
        return ".".join(str(b) for b in moved(value, 2**32, key).to_bytes(4, "big"))
    digits = "".join(c for c in text if c.isdecimal())
    if kind == "account" and len(digits) > 12 and not text[0].isalpha():
        # The issuer's digit stays; a valid number gets a valid one.
        body = digits[0] + same_form(digits[1:-1], key)
        return _in_place(text, body + str((_check_digit(body) + int(digits[-1]) - _check_digit(digits[:-1])) % 10))
    if kind == "telephone" and text[0] == "+":
        country = re.match(r"\+\d{1,3}(?=\D)", text)
        start = country.end() if country else 2
        return text[:start] + _in_place(text[start:], same_form("".join(c for c in text[start:] if c.isdecimal()), key))
    if kind == "account" and text[0].isalpha():
        return text[:2] + same_form(text[2:], key)
    if kind == "telephone" and (zero := re.match(r"\(?0", text)):
        start = zero.end()
        return text[:start] + same_form(text[start:], key)
    return same_form(text, key, hexadecimal=re.fullmatch(r"[0-9a-f]{16,}", text) is not None)


def person_surrogate(name: str, gender: str, key: bytes) -> str:
    """Another name: first names of the gender for listed first names, else the same form."""
    words, out = name.split(" "), []
    for i, word in enumerate(words):
        first = i == 0 and len(words) > 1
        listed = next((FIRST_NAMES[g] for g in (gender or "fm") if word in FIRST_NAMES[g]), None) if first else None
        if listed:
            out.append(listed[moved(listed.index(word), len(listed), key)])
            continue
        new = same_form(word, key, names=True)
        while first and any(new in names for names in FIRST_NAMES.values()):
            new = same_form(new, key, names=True)
        out.append(new)
    return " ".join(out)


def rename(text: str, names: dict[str, str]) -> tuple[str, int]:
    """The text with the longest known names replaced, and how many; one pass for any number of names."""
    parts, at, done, count = [], 0, 0, 0
    while match := _MENTION.search(text, at):
        at = match.end(1)
        for group in range(match.lastindex, 0, -1):
            if match[group] is not None and (new := names.get(text[match.start() : match.end(group)])) is not None:
                parts += text[done : match.start()], new
                at = done = match.end(group)
                count += 1
                break
    return "".join([*parts, text[done:]]), count


def _is_address(text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def _entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every entity that is not a person."""
    found = []
    for match in _ENTITIES.finditer(text):
        kind = next(k for k in _PATTERNS if match[k] is not None)
        if kind == "network6" and not _is_address(match["network6_value"]):
            continue
        found.append((kind, *match.span("key_form" if kind == "key" and match["key_form"] else f"{kind}_value")))
    return found


def _person_name(words: str) -> str:
    """The words up to the first that is no name."""
    found = words.split(" ")
    end = next((i for i, word in enumerate(found) if word in NO_NAMES), len(found))
    return " ".join(found[:end])


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates, and how many entities it had."""
    given: dict[tuple[str, str], str] = {}
    taken: set[str] = set()

    def draw(kind: str, entity: str, make: Callable[[str], str], in_text: Callable[[str], bool]) -> str:
        if (kind, entity) not in given:
            new = make(entity)
            while new in taken or (new != entity and in_text(new)):
                new = make(new)
                if new == entity:  # all strings of this form are in the text
                    break
            taken.add(new)
            given[kind, entity] = new
        return given[kind, entity]

    entities = _entities(text) if _WORTH_A_LOOK.search(text) else []
    if entities:
        # One mailbox is one entity, however its address is written.
        plain = lambda kind, entity: entity.lower() if kind == "mail" else entity
        there = {plain(kind, text[start:end]) for kind, start, end in entities}
        parts, done = [], 0
        for kind, start, end in entities:
            parts += text[done:start], draw(kind, plain(kind, text[start:end]), lambda x, k=kind: surrogate(k, x, key), there.__contains__)
            done = end
        text = "".join([*parts, text[done:]])
    count = len(entities)
    persons: dict[str, str] = {}
    for match in _PERSON.finditer(text):
        name, gender = _person_name(match["name"] or match["untitled"]), _GENDER.get(match["title"], "")
        if name and (match["title"] or " " in name):
            persons[name] = gender or persons.get(name, "")
    if persons:
        words = set(_WORD.findall(text))
        names: dict[str, str] = {}
        for name, gender in persons.items():
            new = draw("person", name, lambda x, g=gender: person_surrogate(x, g, key), lambda x: words.issuperset(_WORD.findall(x)))
            if new == name:  # a script without surrogates
                continue
            names[name] = new
            old_words, new_words = (re.split(r"[ .]+", x) for x in (name, new))
            for old, other in list(zip(old_words, new_words, strict=True))[min(1, len(old_words) - 1) :]:
                if len(old) > 1:
                    names.setdefault(old, other)  # later mentions by surname
        text, found = rename(text, names)
        count += found
    return text, count


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, key: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, text, n_replaced`` of every row, repeated ones too; a null text stays null.

    With the same ``key`` (a secret), entities get the same surrogates in every run. Without
    one, a new key is drawn for this call and kept nowhere, so nobody can undo the result.
    """
    prepare(spark)
    secret = hashlib.blake2b((key or secrets.token_hex(32)).encode()).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, 0) if x is None else replace_entities(x, secret) for x in batch.column(1).to_pylist()]
            arrays = [batch.column(0), pa.array([x[0] for x in done], pa.string()), pa.array([x[1] for x in done], pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text", "n_replaced"])

    return documents(docs, id_col, text_col).mapInArrow(run, "doc_id long, text string, n_replaced long")


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table with its personal data replaced."""
    return replace_personal_data(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
