"""Replacing personal data and secrets by keyed surrogates of the same type and format.

A detected value is rewritten by a keyed permutation of all values of its shape: digits become digits,
letters become letters of the same case and script, everything else stays.  A person's name is replaced
wherever it occurs in the document that gives it once with a title.  A permutation never gives two
values the same surrogate, and gives a value the same one wherever it occurs, so people and accounts stay
distinct and references to them stay linked, without any table of values.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _letters(first: int, last: int) -> str:
    return "".join(c for c in map(chr, range(first, last + 1)) if c.isalpha())


#: Letters that replace each other, by script; in Latin, Greek and Cyrillic vowels are apart from the rest so
#: that names stay readable.
_ALPHABETS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "ãõåæøœāēīōūąęěůőűăý", "çñšžčřďťňłśźżćńğşțđ", "άέήίόύώ", "ёіїє", "йґўђјљњћџ",
    _letters(0x561, 0x586), _letters(0x5D0, 0x5EA), _letters(0x621, 0x63A) + _letters(0x641, 0x64A),
    _letters(0x904, 0x914), _letters(0x915, 0x939), _letters(0x985, 0x994), _letters(0x995, 0x9B9),
    _letters(0xB85, 0xB94), _letters(0xB95, 0xBB9), _letters(0xC05, 0xC14), _letters(0xC15, 0xC39),
    _letters(0xE01, 0xE2E), _letters(0x10D0, 0x10F0),
    _letters(0x3041, 0x3096), _letters(0x30A1, 0x30FA), _letters(0x4E00, 0x9FA5), _letters(0xAC00, 0xD7A3),
)
_CLASS = {c: a for letters in _ALPHABETS
          for a in dict.fromkeys((letters, letters.upper() if len(letters.upper()) == len(letters) and letters[0] < "\u0590" else letters))
          for c in a}

#: After these titles a name may also be written without capitals.
_PLAIN_TITLES = "Mr|Mrs|Ms|Miss|Sir|Madam|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа|Κύριος|Κυρία"
_MORE_TITLES = ("Mx|Mister|Lady|Lord|Dr|Doctor|Prof|Professor|Herrn|Mademoiselle|Mme|Mlle|Señorita|Sra?|Srta|Doña|Senhora?|Signora?|Dott"
                "|Доктор|Профессор|Г-н|Г-жа|г-н|г-жа|Δρ")
_TITLES = f"{_PLAIN_TITLES}|{_MORE_TITLES}"
#: A name with a capital follows these words too.
_INTRODUCTIONS = ("[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es"
                  "|[Мм]еня зовут|[Μμ]ε λένε|[Mm]i chiamo|[Mm]eu nome é")
#: Vowel signs belong to the letter before them.
_MARK = r"\u0300-\u036f\u0900-\u0903\u093a-\u094f\u0981-\u0983\u09bc-\u09cd\u0b82-\u0bcd\u0c00-\u0c4d\u0e31-\u0e4e"
_LOWER = "".join(c for c in map(chr, range(0x61, 0x530)) if c.islower())
_WORD = rf"[^\W\d_](?:[^\W\d_]|[{_MARK}]|['’](?![{_LOWER}])(?=[^\W\d_]))+"
_CAPITALISED = rf"(?![{_LOWER}]){_WORD}"
_INITIALS = rf"(?:(?![{_LOWER}])[^\W\d_]\. ?){{0,3}}"
#: One to four words with capitals, or of a script that has none.
_NAME = rf"{_INITIALS}{_CAPITALISED}(?:[ -]{_INITIALS}{_CAPITALISED}){{0,3}}"

_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "secret": r"(?i:\b(?:token|secret|passwd|password|api[_-]?key|access[_-]?key)\b[\"']?\s{0,3}[=:]\s{0,3}[\"']?)"
              r"(?P<value>[A-Za-z0-9+/_=-]{12,})",
    "password": r"(?i:\b(?:passwd|password|passphrase|pwd)\b[\"']?\s{0,3}[=:]\s{0,3}[\"']?)"
                r"(?P<word>(?=[^\s\"'<>]*[\d!#$%&*@^])[^\s\"'<>,;]{4,})",
    "key_id": r"\b(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{20,})\b",
    "web_token": r"\beyJ[\w-]{5,}\.[\w-]{5,}\.[\w-]{5,}",
    "private_key": r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----(?P<block>(?:[^-]|-(?!----))++)-----END",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "ipv6": r"(?<![\w:.])[0-9A-Fa-f]{4}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{0,4}(?![\w:])",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w.])\+(?=(?:[ ()./-]{0,3}\d){8,15}(?![ ./-]?\d))\d{1,3}(?:[ ()./-]{0,3}\d{1,12}){1,7}(?!\w)"
             r"|(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|\(\d{2,4}\)|0\d{1,3})[ .-]\d{3,4}[ .-]\d{3,4}(?!\w)"
             r"|(?<![\w.+-])\d{3}(?P<gap>[ .-])\d{3}(?P=gap)\d{4}(?![\w-])"
             r"|(?<![\w.+-])0\d(?:[ .-]\d\d){4}(?![\w-])|(?<![\w.+-])\(?0\d{2,4}\)?[ /-]{1,3}\d{5,8}(?![\w-])"
             r"|(?<![\w.])\+\d{8,15}(?!\w)",
    "person": rf"\b(?:(?:(?P<plain>{_PLAIN_TITLES})|{_MORE_TITLES})\b\.?|(?:{_INTRODUCTIONS})) (?:(?:{_TITLES})\b\.? ){{0,2}}"
              rf"(?P<name>{_NAME}|(?(plain){_WORD}(?:[ -]{_WORD})?|(?!)))",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
#: A text without any of these holds no entity; looking for them is much faster than for entities.
_SIGN = re.compile(r"[@\d]|eyJ|gh[opsur]_|[Tt]oken|TOKEN|(?i:secret|passw|passphrase|pwd|api[_-]?key|access[_-]?key)|PRIVATE KEY"
                   rf"|\b(?:{_TITLES})\b|{_INTRODUCTIONS}")
#: Words that often follow a title without being a name.
_ORDINARY = set("The You And But This That We He She It They If In On At To Of For My Your Is Are Was What When Where Why How "
                "Do Not No Yes Please Thank Thanks Der Die Das Und Ich Sie Wir Er Es Le La Les Un Une El Los Las Il".split())
#: Names that are also months stay in dates.
_MONTHS = {"April", "May", "June", "August", "Avril", "Mai", "Juin", "Abril", "Mayo", "Junio", "Juni", "Juli"}
_VERSION = re.compile(r"(?i)\b(?:v|ver|version|release|build)[.:]? {0,2}$")
#: Each digit of a hexadecimal number.
_HEXADECIMAL = {c: digits for digits in ("0123456789abcdef", "0123456789ABCDEF") for c in digits}
#: The group that holds the value, where the pattern also covers words before it.
_VALUES = {"secret": "value", "password": "word", "private_key": "block", "person": "name"}
#: A name of one of these endings keeps it, as it often tells the gender.
_GENDERED_ENDING = re.compile(r"(?:[aoаяηςαο]|ová?|ов|ин)$")


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: str):
        self._key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def _noise(self, *about: str) -> bytes:
        return hashlib.blake2b("\0".join(about).encode("utf-8", "replace"), key=self._key).digest()

    def permute(self, kind: str, value: str, classes: dict[str, str] = _CLASS) -> str:
        """Another value of the same shape; different values get different ones.

        The letters and digits are dealt to two halves, and each half in turn is shifted by noise that
        depends on the other one and on the shape.
        """
        places = [i for i, c in enumerate(value) if c in classes]
        alphabets = [classes[value[i]] for i in places]
        shape = "".join(classes[c][0] if c in classes else c for c in value)
        codes = [a.index(value[i]) for i, a in zip(places, alphabets)]
        for turn in range(6):
            other = ",".join(str(c) for c in codes[1 - turn % 2::2])
            noise = b""
            for k in range(turn % 2, len(codes), 2):
                if k // 2 * 4 >= len(noise):
                    noise += self._noise(kind, shape, str(turn), other, str(k))
                codes[k] = (codes[k] + int.from_bytes(noise[k // 2 * 4:k // 2 * 4 + 4], "big")) % len(alphabets[k])
        out = list(value)
        for i, code, alphabet in zip(places, codes, alphabets):
            out[i] = alphabet[code]
        return "".join(out)

    def _walk(self, kind: str, value: str, fits) -> str:
        """Permute until the surrogate fits; among fitting values this is a permutation again."""
        out = self.permute(kind, value)
        while out != value and not fits(out):
            out = self.permute(kind, out)
        return out

    def surrogate(self, kind: str, value: str) -> str:
        """The replacement of one entity."""
        if kind == "ip":
            if not _is_ip(value):
                return self.permute(kind, value)
            return self._walk(kind, value, _is_ip)
        if kind == "ipv6":
            return self.permute(kind, value.lower(), _HEXADECIMAL)
        if kind == "web_token":
            return "eyJ" + self.permute(kind, value[3:])
        if kind == "private_key":
            return re.sub(r"\S+", lambda line: self.permute(kind, line[0]), value)
        if kind == "card":
            # The last digit keeps its distance from the check digit, so valid numbers stay valid.
            body = self.permute(kind, value[:-1])
            return body + str((int(value[-1]) - _check_digit(value[:-1]) + _check_digit(body)) % 10)
        if kind == "email":
            name, _, ending = value.rpartition(".")
            local, _, domain = name.partition("@")
            # Addresses are the same in either case; a domain is permuted alone, so that colleagues share it.
            return f"{self.permute(kind, local.lower())}@{self.permute('domain', domain.lower())}.{ending}"
        if kind == "key_id":
            return value[:4] + self.permute(kind, value[4:])
        if kind == "person":
            return re.sub(r"[^\W\d_]+", lambda m: self._name(m[0]), value)
        return self.permute(kind, value)

    def _name(self, name: str) -> str:
        kept = _GENDERED_ENDING.search(name)
        cut = kept.start() if kept and kept.start() > 1 else len(name)
        same_ending = lambda stem: not (cut == len(name) and _GENDERED_ENDING.search(stem))
        return self._walk("person", name[:cut], same_ending) + name[cut:]

    def replace(self, text: str | None) -> tuple[str | None, list[str]]:
        """The text with all entities replaced, and their types."""
        if not text or not _SIGN.search(text):
            return text, []
        matches = [match for match in _ENTITY.finditer(text) if _is_real(_kind(match), match)]
        names = {word for match in matches if match["name"] for word in re.findall(_WORD, match["name"])
                 if not word[0].islower() and word not in _ORDINARY}
        # Longer names first, so that one that begins another doesn't hide it.
        mention = names and re.compile(
            rf"(?<![^\W\d_])(?:{'|'.join(map(_mention, sorted(names, key=lambda n: (-len(n), n))))})(?![^\W\d_]|[{_MARK}])")
        kinds: list[str] = []
        out: list[str] = []

        def between(start: int, end: int) -> None:
            part = text[start:end]
            out.append(mention.sub(lambda m: self.surrogate("person", m[0]), part) if mention else part)

        done = 0
        for match in matches:
            kind = _kind(match)
            inner = _VALUES.get(kind, kind)
            kinds.append(kind)
            between(done, match.start(inner))
            out.append(self.surrogate(kind, match[inner]))
            done = match.end(inner)
        between(done, len(text))
        return "".join(out), kinds


def _mention(name: str) -> str:
    """Where a found name counts."""
    return rf"{re.escape(name)}(?!,? \d)" if name in _MONTHS else re.escape(name)


def _kind(match: re.Match) -> str:
    return match.lastgroup if match.lastgroup in _PATTERNS else next(kind for kind in _PATTERNS if match[kind])


def _is_real(kind: str, match: re.Match) -> bool:
    """Whether what looks like an entity is one."""
    value = match[kind]
    if kind == "card":  # other long numbers, as of orders, books and times, seldom pass
        digits = re.sub(r"\D", "", value)
        return int(digits[-1]) == _check_digit(digits[:-1]) and not (len(digits) == 13 and digits[0] != "4")
    if kind == "ip":
        return not _VERSION.search(match.string[max(0, match.start() - 12):match.start()])
    if kind == "ipv6":
        return _is_ip(value)
    return True


def _is_ip(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _check_digit(number: str) -> int:
    """The digit that makes ``number`` followed by it pass the Luhn test."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return -sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data and secrets in every whole ``text``.

    Adds ``entities``, the types found in order of appearance (empty if none); a column of that name is
    replaced, all others stay.  Null texts stay null.  The same ``key`` gives the same surrogates in
    every run and table; keep it secret, as it allows to undo the replacement.
    """
    surrogates = Surrogates(key)

    def replaced(texts: pa.Array) -> pa.Array:
        found = [surrogates.replace(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in found], pa.string()), pa.array([k for _, k in found], pa.list_(pa.string()))],
            names=["text", "entities"])

    swap = F.arrow_udf(replaced, "text string, entities array<string>").asNondeterministic()
    return (documents.withColumn("_replaced", swap(F.col("text")))
            .withColumns({"text": F.col("_replaced.text"), "entities": F.col("_replaced.entities")}).drop("_replaced"))
