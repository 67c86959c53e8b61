"""Personal data: replace detected entities with surrogates of the same kind.

A surrogate is drawn from the entity and a secret key, so the same person, address or number
gets the same surrogate wherever it occurs. It keeps the entity's format: separators, letter
case, number of digits, script, and a name's gender. A name is one entity under all forms of
address; the gender of a given name is what they tell over the whole corpus. Surrogates are checked over the whole
corpus: where two entities drew the same one, or one that occurs as a real entity, all but
the first draw again, until different entities have different surrogates.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import words
from revscope.llm.staging import if_small, staged, with_field
from revscope.plans import tables

EMAIL = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")
NUMBERS = re.compile(
    r"(?P<secret>\b(?=[0-9a-fA-F]{32})(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]+\b)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))"
    r"|(?P<card>(?<!\d)\d{4}([ -]?)\d{4}\4\d{4}\4\d{1,7}(?!\d))"
    r"|(?P<phone>(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d))"
    r"|(?P<ssn>(?<!\d)\d{3}-\d{2}-\d{4}(?!\d))"
    r"|(?P<national>(?<![\w.+-])(?:(?:1[ .-])?[2-9]\d{2}(?P<gap>[ .-])\d{3}(?P=gap)\d{4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4})(?![\w-]|\.\d))"
    r"|(?P<key>(?<![\w-])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|AIza[\w-]{35}|xox[abprs]-[\w-]{10,}|sk-[\w-]{20,})(?![\w-]))"
    r"|(?P<ipv6>(?<![\w:.])[0-9a-fA-F]{0,4}(?:(?::[0-9a-fA-F]{0,4}){1,7}:[0-9a-fA-F]{1,4}|(?::[0-9a-fA-F]{1,4}){0,6}::)(?!\w|:[\w:]|\.\d))"
)
# Numbers of a fixed length are drawn again so many times before they get longer.
MORE_DIGITS = 8
_DIGITS = re.compile(r"[0-9]+")

#: Forms of address and phrases before a name, by the gender they tell.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа", "Госпожа"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Г-н", "Господин"],
    "n": [
        "Dr", "Prof", "name is", "Ich heiße", "ich heiße", "Je m'appelle", "je m'appelle", "Me llamo", "me llamo",
        "Меня зовут", "меня зовут",
    ],
}
#: Given names that stand in for others, by script and gender.
GIVEN = {
    ("latin", "f"): ["Alma", "Clara", "Edith", "Greta", "Irene", "Laura", "Nora", "Olivia", "Rosa", "Vera"],
    ("latin", "m"): ["Albin", "Bruno", "Emil", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Simon", "Viktor"],
    ("latin", "n"): ["Alex", "Charlie", "Dana", "Jamie", "Kim", "Noel", "Robin", "Sam", "Toni", "Yael"],
    ("cyrillic", "f"): ["Алла", "Вера", "Дарья", "Зоя", "Инна", "Лидия", "Нина", "Ольга", "Рита", "Юлия"],
    ("cyrillic", "m"): ["Антон", "Борис", "Глеб", "Егор", "Илья", "Лев", "Марк", "Олег", "Павел", "Юрий"],
    ("cyrillic", "n"): ["Женя", "Саша", "Валя", "Слава", "Паша", "Шура", "Тоня", "Вася", "Миша", "Никита"],
}
#: Syllables that surnames are built from.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha he ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te to va ve vo".split(),
    "cyrillic": "ба бе бо да де до ка ке ко ла ле ло ма ме мо на не но па пе по ра ре ро са се со та те то ва ве во".split(),
}

_TITLED = re.compile(
    r"\b(" + "|".join(t for group in TITLES.values() for t in group) + r")\.? ((?:[^\W\d_a-zа-я][\w'-]+ ){0,2}[^\W\d_a-zа-я][\w'-]+)"
)
_TITLE_STARTS = [f"{t}{end}" for group in TITLES.values() for t in group for end in (" ", ". ")]
_GENDER = {t: gender for gender, group in TITLES.items() for t in group}


def _ipv6(text: str) -> str | None:
    """The short form of an address; None for times, code and other text with colons."""
    try:
        return str(ipaddress.IPv6Address(text)) if re.search(r"\d", text) else None
    except ValueError:
        return None


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """``start, end, kind, value`` of every entity in order; equal values are one entity.

    Names count after a form of address or an introduction, and wherever else the same name stands in the text.
    """
    found = []
    if "@" in text:
        found += [(*m.span(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    line = 0
    for digit in _DIGITS.finditer(text):  # numbers are looked for in lines with digits only
        if digit.start() >= line:
            start, line = text.rfind("\n", 0, digit.start()) + 1, text.find("\n", digit.end()) % (len(text) + 1)
            for m in NUMBERS.finditer(text, start, line):
                kind = "phone" if m.lastgroup == "national" else m.lastgroup
                if kind == "ipv6":
                    if (value := _ipv6(m[0])) is None:
                        continue
                elif kind == "key":
                    value = m[0]
                else:
                    value = m[0].lower() if kind in ("secret", "ip") else re.sub(r"\D", "", m[0])
                found.append((*m.span(), kind, value))
    if any(start in text for start in _TITLE_STARTS):
        names = {}
        for m in _TITLED.finditer(text):
            *given, surname = m[2].split(" ")
            gender = _GENDER[m[1]]
            names.setdefault(surname, "surname")
            names |= {name: f"given-{gender}" for name in given if names.get(name, "given-n") == "given-n"}
        if names:
            parts = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")\b")
            found += [(*m.span(), names[m[0]], m[0].lower()) for m in parts.finditer(text)]
    out, end = [], 0
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= end:
            out.append(entity)
            end = entity[1]
    return out


class _Draws:
    """An endless keyed stream of small numbers for one entity and attempt."""

    def __init__(self, key: bytes, *of: object):
        self.seed, self.left, self.count = hmac.new(key, repr(of).encode(), hashlib.sha256).digest(), 0, 0

    def below(self, n: int) -> int:
        if self.left < 1 << 64:
            self.count += 1
            self.left = int.from_bytes(hashlib.sha256(self.seed + self.count.to_bytes(4, "big")).digest(), "big")
        self.left, x = divmod(self.left, n)
        return x


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The stand-in for an entity, in the form of ``value``.

    The range it is drawn from grows with ``attempt``, so there are always enough.
    """
    draws = _Draws(key, kind.split("-")[0], value, attempt)
    script = "cyrillic" if re.search("[а-яё]", value) else "latin"
    if kind.startswith("surname"):
        name = "".join(SYLLABLES[script][draws.below(len(SYLLABLES[script]))] for _ in range(4 + attempt))
        if script == "latin":
            return name + "n"
        return name + ("ва" if value[-1] in "ая" else "в" if value[-1] in "внй" else "ко")
    if kind.startswith("given"):
        names = GIVEN[script, kind[-1]]
        more = "".join(SYLLABLES[script][draws.below(len(SYLLABLES[script]))] for _ in range(attempt))
        return names[draws.below(len(names))].lower() + ("-" + more if more else "")
    if kind == "ip":
        # Private addresses first, then reserved ones, then any.
        first = 10 if not attempt else 240 + draws.below(15) if attempt < MORE_DIGITS else 1 + draws.below(255)
        return f"{first}." + ".".join(str(draws.below(256)) for _ in range(3))
    if kind == "ipv6":  # the range for documentation
        return "2001:db8:" + ":".join(f"{1 + draws.below(65535):x}" for _ in range(6))
    if kind == "key":  # what tells the issuer stays
        sets = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        start = 3 if value.startswith("sk-") else 4
        return value[:start] + "".join(next((s[draws.below(len(s))] for s in sets if c in s), c) for c in value[start:])

    def alike(text: str, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
        return "".join(
            str(draws.below(10)) if c.isdigit() else letters[draws.below(len(letters))] if c.isalpha() else c for c in text
        )

    if kind == "email":
        return f"{alike(value.split('@')[0])}{draws.below(10 ** (3 + attempt)):0{3 + attempt}}@example.{('com', 'net', 'org')[draws.below(3)]}"
    if kind == "secret":
        return "".join("0123456789abcdef"[draws.below(16)] for _ in value)
    kept = 1 if kind in ("card", "phone") else 0
    digits = value[:kept] + alike(value[kept:] + "0" * max(attempt - MORE_DIGITS, 0))
    if kind == "card":  # valid card numbers stay valid, others stay invalid
        wanted = _luhn(value)
        digits = next(d for x in range(10) if _luhn(d := digits[:-1] + str(x)) == wanted)
    return digits


def _in_form_of(original: str, kind: str, stand_in: str) -> str:
    """The surrogate with the separators and letter case of the place it goes to."""
    if kind in ("card", "phone", "ssn"):
        digits = iter(stand_in)
        return "".join([next(digits) if c.isdigit() else c for c in original] + list(digits))
    if kind == "key":
        return stand_in
    if original.isupper():
        return stand_in.upper()
    return stand_in.title() if kind.startswith(("given", "surname")) and original[:1].isupper() else stand_in


def _occurrences(documents: DataFrame, id: str, text: str) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches):
            row, kind, value = [], [], []
            for i, body in enumerate(batch["text"].to_pylist()):
                for k, v in {(k, v) for _, _, k, v in find_entities(body or "")}:
                    row.append(i), kind.append(k), value.append(v)
            ids = batch["row"].take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(kind, pa.string()), pa.array(value, pa.string())], ["row", "kind", "value"])

    rows = documents.select(F.struct(F.col(id).alias("id")).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(find, f"row {kind}, kind string, value string")


def _draw(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, attempt`` with the surrogate drawn at that attempt."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stand_ins = [surrogate(r["kind"], r["value"], key, r["attempt"]) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(stand_ins, pa.string())], [*batch.schema.names, "surrogate"])

    return entities.select("kind", "value", "attempt").mapInArrow(
        draw, "kind string, value string, attempt int, surrogate string"
    )


def _one_kind_each(found: DataFrame) -> DataFrame:
    """``kind, value, kinds``: each entity once, with the kinds it was found as.

    Only given names are found as several kinds, by gender. One that is told of one gender has
    that; one that is told of both or of none is neutral.
    """
    told = F.array_remove("kinds", "given-n")
    return (
        found.groupBy(F.substring_index("kind", "-", 1).alias("type"), "value")
        .agg(F.collect_set("kind").alias("kinds"))
        .select(F.when(F.size(told) == 1, F.element_at(told, 1)).otherwise("given-n").alias("kind"), "value", "kinds")
    )


def _distinct_draws(entities: DataFrame, key: bytes) -> DataFrame:
    """Entities with the attempt at which every one has a surrogate of its own."""
    drawn = staged(_draw(entities.withColumn("attempt", F.lit(0)), key), "surrogates")
    real = drawn.select(F.col("value").alias("surrogate")).distinct()
    while True:
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "value")).alias("first"), F.count("*").alias("n"))
        again = (
            drawn.join(first.where("n > 1"), "surrogate")
            .where(F.struct("attempt", "kind", "value") != F.col("first"))
            .select("kind", "value")
            .union(drawn.join(real, "surrogate", "left_semi").select("kind", "value"))
            .distinct()
        )
        again = staged(again.withColumn("again", F.lit(1)), "surrogate-collisions")
        if again.isEmpty():
            return drawn
        next_ = drawn.join(again, ["kind", "value"], "left")
        moved = next_.where("again = 1").withColumn("attempt", F.col("attempt") + 1)
        drawn = staged(next_.where("again IS NULL").drop("again").union(_draw(moved, key)), "surrogates")


def replace_entities(documents: DataFrame, key: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with surrogates in ``text`` and their number in ``n_replaced``.

    Finds e-mail addresses, card and social security numbers, IPv4 and IPv6 addresses, long
    hexadecimal secrets, keys of common services by their prefix, and names after a form of
    address or an introduction ("my name is"); a name that no text introduces stays. Telephone numbers are found with a country code, in the North American format, and
    with a leading 0 and a separated area code. Texts without any stay
    byte for byte; a null text stays null with 0 replacements. Repeated ids are no matter.
    An existing column ``n_replaced`` is replaced, all others pass through.

    Surrogates are computed where they are needed; only entities that had to draw again,
    and given names whose gender other documents tell, are looked up, by document.
    """
    documents = documents.drop("n_replaced")
    found = staged(_occurrences(documents, id, text), "entities")
    entities = staged(_one_kind_each(found), "distinct-entities")
    drawn = _distinct_draws(entities.select("kind", "value"), key)
    changed = (
        entities.join(drawn.select("kind", "value", "attempt"), ["kind", "value"])
        .where("attempt > 0 OR size(kinds) > 1")
        .select(F.explode("kinds").alias("found_as"), "value", "kind", "attempt")
        .where("attempt > 0 OR found_as <> kind")
    )
    redrawn = (
        found.withColumnRenamed("kind", "found_as")
        .join(changed, ["found_as", "value"])
        .groupBy(F.col("row").alias("_row"))
        .agg(F.collect_list(F.struct("found_as", "value", "kind", "attempt")).alias("_redrawn"))
    )
    joined = documents.withColumn("_row", F.struct(F.col(id).alias("id"))).join(
        if_small(staged(redrawn, "redrawn-entities"), 10_000), "_row", "left"
    )
    at, columns = documents.columns.index(text), documents.columns

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, text):
            texts, counts = batch[text].to_pylist(), []
            for i, body in enumerate(texts):
                entities = find_entities(body) if body else []
                counts.append(len(entities))
                if entities:
                    redrawn = {(r["found_as"], r["value"]): (r["kind"], r["attempt"]) for r in batch["_redrawn"][i].as_py() or []}
                    out, end = [], 0
                    for a, b, kind, value in entities:
                        drawn_as, attempt = redrawn.get((kind, value), (kind, 0))
                        stand_in = surrogate(drawn_as, value, key, attempt)
                        out += [body[end:a], _in_form_of(body[a:b], kind, stand_in)]
                        end = b
                    texts[i] = "".join([*out, body[end:]])
            kept = [batch[c] for c in columns]
            kept[at] = pa.array(texts, batch[text].type)
            yield pa.RecordBatch.from_arrays([*kept, pa.array(counts, pa.int64())], [*columns, "n_replaced"])

    return joined.select(*columns, "_redrawn").mapInArrow(replace, with_field(documents, "n_replaced", "bigint"))


def private_documents(spark: SparkSession, tables_dir: str, key: bytes) -> DataFrame:
    """Every document's text with surrogates in place of personal data and secrets.

    Who knows ``key`` can find out which numbers and addresses the surrogates stand for.
    """
    documents = tables.load(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_entities(documents, key)
