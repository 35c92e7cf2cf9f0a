"""Personal data in texts replaced by made-up data of the same kind, with built-in Spark functions only.

E-mail and IP addresses, phone and card numbers, and names after a title are
found by patterns.  A name that a text has after a title is replaced wherever it
stands in that text with a capital letter; in small letters, names such as Will
or Brown are ordinary words.  A replacement is drawn from a keyed hash of what it stands
for, so the same person or number has the same one in all documents, and nobody
without the key can tell the original.  It keeps the form: a card number has its
separators and a valid check digit, a phone number its country code, a name its script, its case and the gender
of its title.  Replacements are checked against each other and against all
originals; one that is taken is drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalends.llm.benchmark_leaks import let
from kalends.sources.store import work_dir

MALE = ("Mr", "Mister", "Herr", "Monsieur", "Señor", "Господин")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа")
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
IP = rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)"
DAY, MONTH, YEAR = r"(?:0?[1-9]|[12]\d|3[01])", r"(?:0?[1-9]|1[0-2])", r"(?:19|20)\d\d"
DATE = "|".join(rf"{YEAR}{dot}{MONTH}{dot}{DAY}|(?:{DAY}{dot}{MONTH}|{MONTH}{dot}{DAY}){dot}{YEAR}" for dot in ("-", r"\."))
DATE = rf"(?<!\d)(?:{DATE})(?!\d)"
# Two digits count as a year only in dates like 22.10.15; 22-10-15 and 01.02.03.04.05 are phone numbers.
SHORT_DATE = rf"(?<!\d)(?<!\d[.-]){DAY}\.{MONTH}\.\d\d(?!\d|[.-]\d)"
OUTSIDE_DATES = rf"(?!{DATE}|{SHORT_DATE})(?<!(?={DATE}|{SHORT_DATE})(?:\d{{1,4}}[.-]|\d{{1,4}}[.-]\d{{1,2}}[.-]))"
SPACE = f" (?!{DATE})"  # a number ends before a date
CARD = rf"(?<![\w+-])(?!{DATE})\d(?:(?:{SPACE}|-?)\d){{12,18}}(?![\w-])"
# The country codes in use, none of which begins another.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PHONE = (
    rf"(?<![\w+])(?=[+(\d]){OUTSIDE_DATES}(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{1,4}}\)(?:{SPACE}|[.-]?(?!{DATE}))|\d{{2,4}}[.-])\d{{2,4}}(?:{SPACE}|[.-])\d{{2,4}}(?:(?:{SPACE}|[.-])\d{{2,4}})*(?!\w)"
    rf"|(?<![\w+])\+\d{{1,3}}(?:(?:{SPACE}|[.-]?)\d{{2,4}}){{2,5}}(?!\w)"
)
NAME = rf"(?<!\p{{L}})(?:{'|'.join(MALE + FEMALE)})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"
WORD = r"(?<!\p{L})\p{Lu}\p{L}+"
FOUND = f"{EMAIL}|{IP}|{CARD}|{PHONE}|{NAME}"
SYLLABLES = {
    "latin": ("b d f g k l m n p r s t v z br dr".split(), "a e i o u".split()),
    "cyrillic": ("б в г д ж з к л м н п р с т ф х".split(), "а е и о у".split()),
}
MOST_DRAWS = 50


def _number(seed: Column, at) -> Column:
    """The byte of the hexadecimal ``seed`` at place ``at``, which goes around."""
    at = F.lit(at) if isinstance(at, int) else at
    return F.conv(F.substring(seed, (at % 60) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _scrambled(text: Column, seed: Column) -> Column:
    """Every digit and letter of ``text`` replaced by another of its kind."""

    def other(char: Column, at: Column) -> Column:
        n = _number(seed, at)
        return F.when(char.rlike("[0-9]"), (n % 8 + 2).cast("string")).when(char.rlike(r"\p{L}"), F.char(n % 26 + 97)).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _card(digits: Column, seed: Column) -> Column:
    """A number as long as ``digits`` with its first digit and a valid check digit."""

    def checked(body: Column) -> Column:
        def add(sum: Column, char: Column) -> Column:  # the last digit of the body counts double
            twice = char.n * F.when(char.double, 2).otherwise(1)
            return sum + twice - F.when(twice > 9, 9).otherwise(0)

        places = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.struct(c.cast("int").alias("n"), (i % 2 == 0).alias("double")))
        return F.concat(body, ((10 - F.aggregate(places, F.lit(0), add) % 10) % 10).cast("string"))

    return let(F.concat(F.substring(digits, 1, 1), _scrambled(F.substring(digits, F.lit(2), F.length(digits) - 2), seed)), checked)


def _name(kind: Column, draws: Column, seed: Column) -> Column:
    """Three syllables of the name's script, more if these are taken; given names end by gender."""

    def built(script: str) -> Column:
        first, second = (F.array(*map(F.lit, sounds)) for sounds in SYLLABLES[script])
        parts = F.transform(F.sequence(F.lit(1), 3 + draws), lambda i: F.concat(F.get(first, _number(seed, i * 2) % 16), F.get(second, _number(seed, i * 2 + 1) % 5)))
        ends = {"latin": ("a", "n", "s"), "cyrillic": ("а", "н", "в")}[script]
        return F.concat(F.array_join(parts, ""), F.when(kind.contains("female"), "л" * (script != "latin") + "l" * (script == "latin") + ends[0]).when(kind.contains("male"), ends[1]).otherwise(ends[2]))

    return F.when(kind.contains("cyrillic"), built("cyrillic")).otherwise(built("latin"))


def _drawn(kind: Column, entity: Column, draws: Column, key: str) -> Column:
    """The replacement for ``entity`` at its current draw."""

    def made(seed: Column) -> Column:
        domain = F.element_at(F.split(entity, "@"), -1)
        ending = F.when(domain.rlike(r"\.(com|net|org)$"), F.element_at(F.split(domain, r"\."), -1)).otherwise("com")
        hosts = F.regexp_replace(domain, r"\.?[^.]+\.[^.]+$", "")
        email = F.concat(_scrambled(F.split(entity, "@")[0], seed), F.lit("@"), _scrambled(hosts, F.sha2(F.concat(F.lit(key), domain), 512)), F.when(hosts != "", ".").otherwise(""), F.lit("example."), ending)
        ip = F.concat_ws(".", 240 + _number(seed, 0) % 15, *[_number(seed, i) % 254 + 1 for i in (1, 2, 3)])  # a range that nobody has
        country = F.regexp_extract(entity, f"^(?:{COUNTRY})?", 0)
        phone = F.concat(country, _scrambled(F.substring(entity, F.length(country) + 1, F.length(entity)), seed))
        return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", _card(entity, seed)).when(kind == "phone", phone).otherwise(_name(kind, draws, seed))

    return let(F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, draws), 512), made)


def _entities(raw: Column) -> Column:
    """What a found string stands for: array of ``struct(kind, entity)``; names have one for each word after the title."""
    digits = F.regexp_replace(raw, "[^0-9]", "")
    one = lambda kind, entity: F.array(F.struct(F.lit(kind).alias("kind"), entity.alias("entity")))
    gender = F.when(raw.rlike(f"^(?:{'|'.join(FEMALE)})[. ]"), "female").otherwise("male")
    words = F.slice(F.split(raw, " "), 2, 2)

    def name(word: Column, at: Column) -> Column:
        role = F.when(at == F.size(words) - 1, "family").otherwise(gender)
        return F.struct(F.concat(role, F.when(word.rlike(r"\p{IsCyrillic}"), " cyrillic").otherwise(" latin")).alias("kind"), F.lower(word).alias("entity"))

    return (
        F.when(raw.contains("@"), one("email", F.lower(raw))).when(raw.rlike(f"^{IP}$"), one("ip", raw)).when(raw.rlike(r"^\p{L}"), F.transform(words, name))
        .when(raw.rlike(f"^(?:{CARD})$"), one("card", digits)).otherwise(one("phone", F.concat(F.when(raw.startswith("+"), "+").otherwise(""), digits)))
    )


def _dressed(raw: Column, new: Column) -> Column:
    """The replacement ``new`` in the form of ``raw``, which is no name: with its separators."""
    digits = F.regexp_replace(new, "[^0-9]", "")
    refill = lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, F.length(F.regexp_replace(F.substring(raw, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))).otherwise(c)
    return F.when(raw.contains("@") | raw.rlike(f"^{IP}$"), new).otherwise(F.array_join(F.transform(F.split(raw, ""), refill), ""))


def _renamed(word: Column, names: Column) -> Column:
    """``word`` replaced in its case if it is one of ``names``."""
    new = names[F.lower(word)]
    return F.when(new.isNull(), word).when(word == F.upper(word), F.upper(new)).otherwise(F.initcap(new))


def _swapped(text: Column, pattern: str, other) -> Column:
    """``text`` with ``other(match)`` for each match of ``pattern``."""
    instead = F.array_append(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), other), F.lit(""))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), instead, lambda a, b: F.concat(a, b)), "")


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``entity``, ``new``: a replacement for each distinct entity that no other has and that isn't one itself."""
    known = entities.select("kind", F.col("entity").alias("new"), F.lit(True).alias("real"))
    drawn = entities.withColumn("draws", F.lit(0))
    for _ in range(MOST_DRAWS):
        made = drawn.withColumn("new", _drawn(F.col("kind"), F.col("entity"), F.col("draws"), key)).checkpoint()
        # Of several that drew the same, the first keeps it.
        holder = made.groupBy("kind", "new").agg(F.min("entity").alias("holder")).join(known, ["kind", "new"], "left")
        checked = made.join(holder, ["kind", "new"]).withColumn("taken", F.col("real").isNotNull() | (F.col("entity") != F.col("holder"))).checkpoint()
        if checked.filter("taken").isEmpty():
            return checked.select("kind", "entity", "new")
        drawn = checked.select("kind", "entity", (F.col("draws") + F.col("taken").cast("int")).alias("draws"))
    raise ValueError(f"no distinct replacements after {MOST_DRAWS} draws")


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the column ``text`` replaced, and ``n_replaced``, how many places changed.

    ``key`` is secret; the same key gives the same replacements for the same
    documents.  Null texts stay null, and texts without personal data stay as
    they are.  A column called ``n_replaced`` is replaced.
    """
    work_dir(docs.sparkSession)
    likely = F.col(text).rlike("[0-9@]")
    for title in MALE + FEMALE:
        likely = likely | F.col(text).contains(title)
    found = F.when(likely, F.regexp_extract_all(F.col(text), F.lit(FOUND), F.lit(0)))
    some = docs.select(F.sha2(text, 256).alias("__text"), F.explode(found).alias("raw")).distinct().checkpoint()
    parts = some.select("raw").distinct().select("raw", F.explode(_entities(F.col("raw"))).alias("own")).select("raw", "own.*").checkpoint()
    drawn = draw_surrogates(parts.select("kind", "entity").distinct(), key)
    held = some.join(parts.join(drawn, ["kind", "entity"]), "raw")
    is_name = F.col("kind").rlike("^(fe)?male|^family")
    # A word has one replacement in a text; one that is ever a given name there counts as such.
    chosen = F.min_by("new", F.struct(F.col("kind").startswith("family"), "kind"))
    names = held.filter(is_name).groupBy("__text", F.col("entity").alias("raw")).agg(chosen.alias("new")).withColumn("name", F.lit(True))
    others = held.filter(~is_name).select("__text", "raw", _dressed(F.col("raw"), F.col("new")).alias("new"), F.lit(False).alias("name"))
    listed = lambda name: F.map_from_entries(F.collect_list(F.when(F.col("name") == name, F.struct("raw", "new"))))
    maps = names.unionByName(others).groupBy("__text").agg(listed(False).alias("__new"), listed(True).alias("__names")).checkpoint()

    columns = [c for c in docs.columns if c != "n_replaced"]
    rows = docs.select(*columns, F.coalesce(found, F.array().cast("array<string>")).alias("__found"))
    plain = rows.filter(F.size("__found") == 0).select(*columns, F.lit(0).alias("n_replaced"))
    renamed = lambda part: _swapped(part, WORD, lambda word: _renamed(word, F.col("__names")))
    named = F.size("__names") > 0
    between = F.split(F.col(text), FOUND, -1)
    # The title stays even if it is also somebody's name.
    titled = lambda raw: F.concat(F.substring_index(raw, " ", 1), renamed(F.regexp_extract(raw, "^[^ ]+( .*)$", 1)))
    instead = F.array_append(F.transform("__found", lambda raw: F.coalesce(F.col("__new")[raw], titled(raw))), F.lit(""))
    replaced = F.array_join(F.zip_with(F.when(named, F.transform(between, renamed)).otherwise(between), instead, lambda a, b: F.concat(a, b)), "")
    words = F.flatten(F.transform(between, lambda part: F.regexp_extract_all(part, F.lit(WORD), F.lit(0))))
    mentions = F.when(named, F.size(F.filter(words, lambda word: F.map_contains_key("__names", F.lower(word))))).otherwise(0)
    held = rows.filter(F.size("__found") > 0).withColumn("__text", F.sha2(text, 256)).join(maps, "__text")
    return plain.union(held.select(*[replaced.alias(c) if c == text else F.col(c) for c in columns], (F.size("__found") + mentions).alias("n_replaced")))
