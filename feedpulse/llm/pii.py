"""Find and mask personal data: exact patterns, and a conditional random field over word shapes.

The patterns cover well-formed values. The field is trained from a small table
of labelled sentences and adds what the patterns miss: numbers written another
way, cards whose check digit is wrong, keys and passwords.
"""

from __future__ import annotations

import functools
import random
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedpulse.llm.crf import ChainField
from feedpulse.llm.store import trained
from feedpulse.session import use_small_batches

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]+")
_TOKEN = re.compile(r"[^\W_]+|\S")
_HEX = re.compile(r"[0-9a-f]+|[0-9A-F]+")
#: Characters before and after a digit or @ that the field reads; all its kinds hold one of these.
CONTEXT = 40


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed addresses, cards and phone numbers, by kind and start."""
    spans: list[Span] = []
    free = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            spans.append(("email", start, found.end()))
            free = found.end()
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for found in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", found[0])
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                spans.append((kind, *found.span()))
    return spans


@functools.lru_cache(100_000)
def _shape(word: str) -> str:
    """Script, case and length of a word; digits by their exact number, signs as they are."""
    if len(word) == 1 and not word.isalnum():
        return word if word.isascii() else "sign"
    if word.isdigit():
        return f"9{min(len(word), 20)}"
    size = min(len(word).bit_length(), 7)
    if any(c.isdigit() for c in word):
        return f"{'hex' if _HEX.fullmatch(word) else 'mix'}{size}"
    return f"{'A' if word.isupper() else 'a'}{size}"


def _chain(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[tuple[str, ...]]]:
    """Places of the words in a stretch of text, and the shapes around each."""
    places = [m.span() for m in _TOKEN.finditer(text, start, end)]
    shapes = ["^", *(("_" if a and text[a - 1].isspace() else "") + _shape(text[a:b]) for a, b in places), "$", "$"]
    return places, [tuple(shapes[max(0, k - 1) : k + 3]) for k in range(1, len(places) + 1)]


def _names(around: tuple[str, ...]) -> list[str]:
    before, own, after, later = around
    return ["always", "0" + own, "-" + before, "+" + after, f"-0{before} {own}", f"0+{own} {after}", f"++{own} {after} {later}"]


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and @, joined where they meet."""
    start = end = -1
    for found in _HINT.finditer(text):
        if found.start() - CONTEXT > end:
            if end >= 0:
                yield start, end
            start = max(0, found.start() - CONTEXT)
        end = found.end() + CONTEXT
    if end >= 0:
        yield start, end


#: Sentences for the labelled table. Braces name the value to fill in; 'number' is no personal data.
SENTENCES = (
    "write to {email} or call {phone} today", "{email}", "mail: {email}, phone {phone}", "contact <{email}> for more",
    "the server {ip} did not answer", "from {ip} to {ip} in {number} hours", "login from {ip}", "{ip} and {ip}",
    "card {card} was charged {number}", "pay with {card} please", "{card}", "{card} {card}", "{phone}", "{phone} or {phone}",
    'token = "{secret}" is set', "api key {secret} and password {secret}", 'key="{secret}"', "{secret}",
    "in {number} there were {number} of them", "see version {number} of the text", "{number}", "licensed under version {number}",
    "it rose by {number} to {number} in {number}", "follow @someone for {number} tips", "room {number}, floor {number}",
    "{email} {card} {phone} {ip}", "the {number} and {card} of {phone} with {email}", "{ip} {card} {email}",
)


def labelled_table(rows: int = 500, seed: int = 3) -> list[tuple[str, list[Span]]]:
    """A small table of texts with the spans of personal data in them. All values are made up at random."""
    rng = random.Random(seed)
    pick, digits = rng.choice, lambda n: "".join(rng.choices("0123456789", k=n))
    letters = "abcdefghijklmnoprstuvwéèüñ"
    word = lambda known=26: "".join(rng.choices(letters[:known], k=rng.randint(1, 12)))

    def value(kind: str) -> str:
        if kind == "email":
            return pick([f"{word(22)}.{digits(2)}", word(22), f"{word(22)}_{word(22)}"]) + "@" + pick(["mail", "post", "a-b", "x"]) + pick(["", digits(1)]) + pick([".example.com", ".org", ".co.uk"])
        if kind == "ip":
            return ".".join(str(rng.randint(0, 255)) for _ in range(4))
        if kind == "card":
            return pick([digits(16), digits(16), digits(15), pick(" -").join(digits(4) for _ in range(4))])
        if kind == "phone":
            area, line = digits(3), f"{digits(3)}-{digits(4)}"
            return pick([f"+{digits(1)} ({area}) {line}", f"({area}) {line}", f"{area}-{line}", f"+{digits(2)} {digits(3)} {digits(7)}", f"+{digits(11)}"])
        if kind == "secret":
            text = "".join(rng.choices("0123456789abcdef" if rng.random() < 0.7 else "0123456789abcdefghijkmnpqrstuvwxyzABCDEFGH", k=pick([32, 40, 40, 64])))
            return text.upper() if rng.random() < 0.2 else text
        return pick([digits(1), digits(2), f"{rng.randint(1800, 2040)}", f"{digits(1)}.{digits(1)}", f"{digits(1)}.{digits(1)}.{digits(1)}", f"{digits(2)}:{digits(2)}",
                     f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(1)},{digits(3)}.{digits(2)}", f"{digits(5)}", f"{digits(2)}%", f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}"])

    table = []
    for _ in range(rows):
        noise = pick(["", "", "", "", pick(["!!", "###", "%%%", "$$$", "&&&", "***"])])
        text, spans = "", []
        for part in re.split(r"(\{\w+\})", pick(SENTENCES)):
            if part[:1] == "{":
                filled, kind = value(part[1:-1]), part[1:-1]
                if kind in KINDS:
                    spans.append((kind, len(text), len(text) + len(filled)))
                text += filled
            else:
                swapped = re.sub(r"[a-z]+", lambda m: m[0] if "=" in part or rng.random() < 0.3 else word(), part)
                text += re.sub(r"(\w|^)(?= )", lambda m: m[1] + noise, swapped)
        ends = " ".join(word() for _ in range(rng.randint(0, 4))), " ".join(word() + noise for _ in range(rng.randint(0, 4)))
        shift = len(ends[0]) + 1
        table.append((f"{ends[0]} {text}{noise}{pick([' ', '. ', ', '])}{ends[1]}", [(k, a + shift, b + shift) for k, a, b in spans]))
    return table


def train(table: Sequence[tuple[str, Sequence[Span]]]) -> ChainField:
    """A field fitted to labelled texts: the first word of a span begins it, the others are inside."""
    field = ChainField(["outside", *(f"{part} {kind}" for kind in KINDS for part in ("begin", "inside"))])
    chains, tags = [], []
    for text, spans in table:
        places, around = _chain(text, 0, len(text))
        own = [0] * len(places)
        for kind, start, end in spans:
            for k, (a, b) in enumerate(places):
                if start <= a and b <= end:
                    own[k] = 1 + 2 * KINDS.index(kind) + (a > start)
        if places:
            chains.append([_names(x) for x in around])
            tags.append(own)
    field.fit(chains, tags)
    return field


def default_field() -> ChainField:
    """A field trained on the made-up table."""
    return train(labelled_table())


class Finder:
    """All personal data in batches of texts."""

    def __init__(self, field: ChainField):
        self.field, self.scores = field, {}

    def _score(self, around: tuple[str, ...]) -> np.ndarray:
        if around not in self.scores:
            if len(self.scores) > 200_000:
                self.scores.clear()
            self.scores[around] = self.field.score(_names(around))
        return self.scores[around]

    def spans(self, texts: Sequence[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text the pattern spans, and all spans by kind and start."""
        found = [pattern_spans(text) if _HINT.search(text) else [] for text in texts]
        chains = [(k, *_chain(text, *stretch)) for k, text in enumerate(texts) for stretch in _stretches(text)]
        chains = [chain for chain in chains if chain[1]]
        paths = self.field.decode([np.array([self._score(x) for x in around]) for _, _, around in chains])
        more: dict[int, list[Span]] = {}
        for (k, places, _), path in zip(chains, paths):
            open_kind = None
            for at in np.flatnonzero(path):
                tag, (start, end) = int(path[at]) - 1, places[at]
                kind = KINDS[tag // 2]
                own = more.setdefault(k, [])
                if tag % 2 and own and open_kind == (kind, at - 1):
                    own[-1] = (kind, own[-1][1], end)
                else:
                    own.append((kind, start, end))
                open_kind = (kind, at)
        out = []
        for k, base in enumerate(found):
            taken = sorted((a, b) for _, a, b in base)
            starts = np.array([a for a, _ in taken])
            ends = np.maximum.accumulate([b for _, b in taken]) if taken else np.zeros(0)
            free = [s for s in more.get(k, []) if not (n := int(np.searchsorted(starts, s[2]))) or ends[n - 1] <= s[1]]
            out.append((base, sorted(base + free, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))))
        return out


def _written(spans: Sequence[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _masked(text: str, spans: Sequence[Span]) -> str:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", field: ChainField | None = None) -> DataFrame:
    """The key, ``base`` (pattern spans) and ``spans`` (all) of every document.

    Both are written as ``kind:start:end`` in code points, end exclusive, by kind
    and start, joined by commas. A null or empty text has none.
    """
    use_small_batches(docs.sparkSession)
    field = field or trained(docs.sparkSession, default_field)

    @F.pandas_udf(StructType([StructField("base", StringType()), StructField("spans", StringType())]))
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = Finder(field)
        for batch in texts:
            yield pd.DataFrame([(_written(b), _written(s)) for b, s in finder.spans(list(batch))], columns=["base", "spans"], dtype=object)

    return docs.select(F.col(key).alias("key"), find(F.coalesce(F.col(text), F.lit(""))).alias("found")).select(
        F.col("key").alias(key), "found.base", "found.spans"
    )


def mask_personal_data(docs: DataFrame, text: str = "text", field: ChainField | None = None) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in angle brackets.

    Null texts stay null; all other columns and rows stay as they are.
    """
    use_small_batches(docs.sparkSession)
    field = field or trained(docs.sparkSession, default_field)

    @F.pandas_udf(StringType())
    def mask(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder(field)
        for batch in texts:
            whole = [t if isinstance(t, str) else "" for t in batch]
            masked = [_masked(t, spans) for t, (_, spans) in zip(whole, finder.spans(whole))]
            yield pd.Series([m if isinstance(t, str) else None for t, m in zip(batch, masked)], dtype=object)

    return docs.withColumn(text, mask(F.col(text)))
