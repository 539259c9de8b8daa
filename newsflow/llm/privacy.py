"""Replace personal data by surrogates of the same type and format.

Detected entities are e-mail and IP addresses, phone, card, account and social security
numbers, access tokens, street addresses, dates of birth, and names after a title or with
a common given name, with every later or earlier mention of such a name in the same text.
The same entity always gets the same surrogate under one key, in every document, so
references stay intact.  Digits pass through a keyed permutation and dates are shifted by
a keyed number of days, which keeps different ones different.  Each part of a name has a
surrogate of its own, in the same script, gender, case and position.  It comes from a keyed
hash; over all distinct entities, those that would share one get longer surrogates, and a
check proves that no two are left before any text is changed.

Names in Han characters and Hangul are found where they stand alone.  A name that is also
an ordinary word, like "Will", is no mention at the start of a sentence.

Everything is an SQL expression within a row; only distinct entities are ever shuffled.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.session import discard, store

TITLES = (
    "Mr|Mrs|Ms|Miss|Mx|Mister|Dr|Doctor|Prof|Professor|Sir|Lady|Lord|Rev|Herr|Herrn|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle|"
    "Señor|Señora|Señorita|Sr|Sra|Srta|Doña|Господин|Госпожа|Доктор|Профессор"
)
TITLE = rf"(?<!\p{{L}})(?:(?:{TITLES})(?:\.\s*|\s+))+"
#: Common given names that are not ordinary words as well.
FEMALE = (
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Margaret Sandra Ashley Emily "
    "Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Laura Sharon Cynthia Kathleen Amy Angela Anna Emma "
    "Nicole Helen Samantha Katherine Christine Rachel Carolyn Janet Maria Catherine Heather Diane Olivia Julie Victoria "
    "Lauren Kelly Christina Jane Alice Julia Sophie Marie Claire Ingrid Ursula Carmen Елена Ольга Анна Мария Наталья Татьяна"
).split()
MALE = (
    "James John Robert Michael David William Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony Steven Paul "
    "Andrew Joshua Kenneth Kevin Brian George Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan "
    "Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Raymond Dennis Jerry Tyler Aaron Peter "
    "Adam Henry Nathan Walter Harold Carl Arthur Roger Luca Hans Jürgen Klaus Pierre Juan José Carlos Luis Pedro "
    "Иван Сергей Александр Дмитрий Никита Илья"
).split()
#: Names that are ordinary words at the start of a sentence.
ORDINARY = "Will|May|Mark|Hope|Grace|Art|Rich|Young|Long|Short|Little|Good|Best|Love|Day|Black|White|Green|Price|Page|Rose|Bill|Frank|Cook"
EAST_ASIAN = r"[\p{IsHan}\p{IsHangul}]"
CASELESS = r"[\p{IsHan}\p{IsHangul}\p{IsArabic}\p{IsHebrew}]"
#: One part of a name; "O'Neil" and "Smith-Jones" have two.
PART = rf"(?<![\p{{L}}\p{{M}}])(?:\p{{Lu}}[\p{{L}}\p{{M}}]*+|{CASELESS}++)"
MENTION = rf"(?!(?<=(?:^|[.!?:\n\"“”«»])\s?)(?:{ORDINARY})\b){PART}"
FULL_PART = rf"(?:\p{{Lu}}[\p{{L}}\p{{M}}]*+(?:['’-]\p{{Lu}}[\p{{L}}\p{{M}}]*+)*+|{CASELESS}++)"
PARTICLES = "(?:(?:van|von|der|den|de|del|di|la|le) ){0,2}"
PERSON = rf"(?<![\p{{L}}\p{{M}}])(?=\p{{Lu}}\p{{Ll}}++ [\p{{Lu}}vd])(?:{'|'.join(FEMALE + MALE)}) (?:\p{{Lu}}\. ?){{0,2}}{PARTICLES}(?=\p{{Lu}}[\p{{L}}'’]){FULL_PART}"
NAMED = f"^(?:{TITLE}|{PERSON}$)"
STREETS = "Street|Avenue|Road|Lane|Drive|Boulevard|Court|Square|Terrace|Crescent|St|Ave|Rd|Blvd"
STREET_ENDS = "straße|strasse|gasse|allee|str\\."
STREET = rf"\b\d{{1,5}} (?:\p{{Lu}}\p{{L}}++ ){{1,3}}?(?:{STREETS})\b|\b\p{{Lu}}\p{{L}}*?(?:{STREET_ENDS}) \d{{1,4}}\b"
STREET_NAME = rf"(?<!\p{{L}})(?!(?:{STREETS})\b)\p{{Lu}}\p{{L}}*?(?=(?:{STREET_ENDS}) |(?!\p{{L}}))"
DATE = r"(?:\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])(?:\.(?:0?[1-9]|1[0-2])\.|/(?:0?[1-9]|1[0-2])/)\d{4})"
HEX = "[0-9A-Fa-f]{1,4}"
#: What is looked for, first match first; Java patterns without groups that capture.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "token": r"\b(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,128}\b",
    "ip": r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b(?!\.\d)",
    "ipv6": rf"(?<![\w:.])(?={HEX}:)(?=[A-Fa-f:]*\d)(?:{HEX}(?::{HEX}){{7}}|{HEX}(?::{HEX}){{0,5}}::(?:{HEX}(?::{HEX}){{0,5}})?)(?![\w:])",
    "birth": rf"(?=\d)(?<=\b(?:born|born on|Born|Born on|date of birth|Date of birth|DOB|geboren am|geb\.)[: ]{{1,2}}){DATE}\b",
    "account": r"\b[A-Z]{2}\d{2}(?: ?\d{4}){3,7}(?: ?\d{1,3})?\b",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}\b|\(\d{3}\) ?\d{3}[ .-]\d{4}\b|\b\d{3}[.-]\d{3}[.-]\d{4}\b|\b0\d{2,4}[ /-]\d{5,8}\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "card": r"\b\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}\b",
    "name": rf"{TITLE}(?:\p{{Lu}}\. ?){{0,2}}{FULL_PART}(?: {PARTICLES}{FULL_PART}){{0,2}}",
    "person": PERSON,
    "street": STREET,
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: What every entity has; texts without it need no closer look.
HINT = rf"@|\d\d|\d\.\d|::|:{HEX}:|\d \p{{Lu}}|(?:{STREET_ENDS}) \d|{TITLE}|[0-9A-Fa-f]{{32}}|{PERSON}"
#: Per script eight consonants and four vowels for syllables, and the ends of men's and women's names.
LETTERS = {"Cyrillic": "бдклмнрсаеиова", "Greek": "βδκλμνρσαειονα", "Arabic": "بدكلمنرساويهنة", "Hebrew": "בדקלמנרסאויהנה"}
LATIN = "bdklmnrsaeiona"
#: Up to so many names with a clashing surrogate are listed; if there are more, all names get longer ones.
LISTED = 10_000


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _hash(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def _permuted(digits: Column, key: str) -> Column:
    """The same digits with all but the first, at most 36, permuted by a keyed Feistel network."""
    width = F.least(F.length(digits) - 1, F.lit(36)).cast("int")
    kept = F.length(digits) - width
    left = F.floor(width / 2).cast("int")
    number = lambda text: F.coalesce(text.try_cast("bigint"), F.lit(0).cast("bigint"))
    start = F.array(
        number(F.substring(digits, kept + 1, left)), number(F.substring(digits, kept + 1 + left, width - left)),
        left.cast("bigint"), (width - left).cast("bigint"),
    )

    def turn(state: Column, i: Column) -> Column:
        """Shift one half by a hash of the other."""
        half = i % 2
        size = F.pow(F.lit(10), F.get(state, half + 2)).cast("bigint")
        shift = F.pmod(F.xxhash64(F.lit(key), i, F.get(state, 1 - half), F.get(state, F.lit(2)), F.get(state, F.lit(3))), size)
        return F.transform(state, lambda x, k: F.when(k == half, F.pmod(x + shift, size)).otherwise(x))

    def text(state: Column) -> Column:
        return F.concat(*(F.lpad(state[i].cast("string"), state[i + 2].cast("int"), "0") for i in (0, 1)))

    return F.concat(F.substring(digits, F.lit(1), kept), F.aggregate(F.sequence(F.lit(0), F.lit(3)), start, turn, text))


def _formatted(entity: Column, digits: Column) -> Column:
    """``entity`` with its digits replaced, in order, by ``digits``."""
    filled = F.transform(
        F.split(entity, ""),
        lambda c, i: F.when(c.rlike(r"^\d$"), F.substring(digits, F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c),
    )
    return F.array_join(filled, "")


def _exchanged(text: Column, pattern: str, body) -> Column:
    """``text`` with ``body`` of each match of a pattern in its place."""
    instead = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), body)
    return F.array_join(F.zip_with(F.split(text, pattern, -1), instead, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _number(digest: Column, at: int, digits: int) -> Column:
    return F.conv(F.substring(digest, at + 1, digits), 16, 10).cast("int")


def _syllables(digest: Column, letters: Column, start: int) -> Column:
    """Eight syllables' worth of a digest."""
    pairs = []
    for i in range(8):
        n = _number(digest, start + 2 * i, 2)
        pairs += [F.substring(letters, n % 8 + 1, F.lit(1)), F.substring(letters, F.shiftright(n, 3) % 4 + 9, F.lit(1))]
    return F.concat(*pairs)


def _characters(digest: Column, first: int, size: int, start: int) -> Column:
    """Three characters of a block of the character set."""
    codes = (F.lpad(F.hex(_number(digest, start + 5 * i, 5) % size + first), 4, "0") for i in range(3))
    return F.decode(F.unhex(F.concat(*codes)), "UTF-16BE")


def part_surrogate(part: Column, key: str, clashing: list[str] | None = ()) -> Column:
    """The replacement of one part of a name; an initial becomes an initial.

    The lower-case names in ``clashing`` get longer ones, or all names if it is None.
    """
    low = F.lower(part)
    longer = F.lit(True) if clashing is None else low.isin(*clashing) if clashing else F.lit(False)
    letters = F.lit(LATIN)
    for script, own in LETTERS.items():
        letters = F.when(part.rlike(rf"\p{{Is{script}}}"), own).otherwise(letters)
    female = low.isin(*(x.lower() for x in FEMALE)) | low.rlike("[aаяαάةה]$") & ~low.isin(*(x.lower() for x in MALE))

    def word(who: Column) -> Column:
        spelled = _let(letters, lambda x: F.concat(
            _syllables(who, x, 0), F.when(longer, _syllables(who, x, 16)).otherwise(""), F.substring(x, F.lit(13), F.when(female, 2).otherwise(1)),
        ))
        han, hangul = (F.concat(_characters(who, *block, 0), F.when(longer, _characters(who, *block, 15)).otherwise("")) for block in ((0x4E00, 20_480), (0xAC00, 11_172)))
        return F.when(part.rlike(r"\p{IsHan}"), han).when(part.rlike(r"\p{IsHangul}"), hangul).otherwise(F.initcap(spelled))

    return _let(_let(_hash(key, low), word), lambda w: (
        F.when(part.rlike(CASELESS), w).when(F.length(part) == 1, F.substring(w, 1, 1)).when(F.upper(part) == part, F.upper(w)).otherwise(w)
    ))


def _name_parts(entity: Column) -> Column:
    """The parts of a name after its title, without initials; none for other entities."""
    parts = F.regexp_extract_all(F.regexp_replace(entity, f"^{TITLE}", ""), F.lit(PART), F.lit(0))
    return F.when(entity.rlike(NAMED), F.filter(parts, lambda x: (F.length(x) > 1) | x.rlike(CASELESS))).otherwise(F.array().cast("array<string>"))


def _shifted(date: Column, key: str) -> Column:
    """A date so many days earlier as the key says, in the same format; null if there is no such day."""
    parts = F.split(date, "[./-]")
    iso = date.contains("-")
    day = F.when(iso, date).otherwise(F.concat_ws("-", parts[2], F.lpad(parts[1], 2, "0"), F.lpad(parts[0], 2, "0"))).try_cast("date")
    earlier = F.date_sub(day, 400 + zlib.crc32(key.encode()) % 3000)
    return F.when(iso, F.date_format(earlier, "yyyy-MM-dd")).when(date.contains("/"), F.date_format(earlier, "dd/MM/yyyy")).otherwise(F.date_format(earlier, "dd.MM.yyyy"))


def surrogate(entity: Column, key: str, clashing: list[str] | None = ()) -> Column:
    """The replacement of one detected entity."""

    def same_case(text: Column) -> Column:
        return F.when((F.upper(entity) == entity) & (F.lower(entity) != entity), F.upper(text)).otherwise(text)

    low = F.lower(entity)
    digest = _hash(key, low)
    email = same_case(F.concat(F.lit("user."), F.substring(digest, 1, 20), F.lit("@example.org")))
    token = same_case(F.substring(F.concat(digest, _hash(key + "+", low)), F.lit(1), F.length(entity)))
    ip = _permuted_ip(entity, key)
    title = F.regexp_extract(entity, f"^{TITLE}", 0)
    person = F.concat(title, _exchanged(F.regexp_replace(entity, f"^{TITLE}", ""), PART, lambda x: part_surrogate(x, key, clashing)))
    number = _let(F.regexp_replace(entity, r"\D", ""), lambda d: _formatted(entity, _permuted(d, key)))
    street = _exchanged(number, STREET_NAME, lambda x: part_surrogate(x, key, clashing))
    ipv6 = same_case(F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substring(digest, 4 * i + 1, 4)) for i in range(6))))
    return (
        F.when(entity.contains("@"), email).when(entity.rlike(f"^(?:{PATTERNS['token']})$"), token)
        .when(entity.rlike(f"^(?:{PATTERNS['ip']})$"), ip).when(entity.rlike(NAMED), person)
        .when(entity.rlike(f"^(?:{STREET})$"), street).when(entity.rlike(f"^(?:{PATTERNS['ipv6']})$"), ipv6)
        .when(entity.rlike(f"^{DATE}$"), F.coalesce(_shifted(entity, key), number)).otherwise(number)
    )


def _permuted_ip(entity: Column, key: str) -> Column:
    """Another address: each octet in turn is shifted by a hash of the others, which can be undone."""
    start = F.transform(F.split(entity, r"\."), lambda x: x.cast("bigint"))

    def turn(state: Column, i: Column) -> Column:
        rest = F.transform(state, lambda x, k: F.when(k == i % 4, -1).otherwise(x))
        shift = F.pmod(F.xxhash64(F.lit(key), i, rest), F.lit(256))
        return F.transform(state, lambda x, k: F.when(k == i % 4, F.pmod(x + shift, F.lit(256))).otherwise(x))

    return F.aggregate(F.sequence(F.lit(0), F.lit(7)), start, turn, lambda o: F.array_join(o.cast("array<string>"), "."))


def entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(entity, n)``: the distinct entities of all texts and how often each occurs."""
    t = F.col(f"`{text}`")
    found = docs.where(t.rlike(HINT)).select(F.explode(F.regexp_extract_all(t, F.lit(ANY), F.lit(0))).alias("entity"))
    return found.groupBy("entity").agg(F.count(F.lit(1)).alias("n"))


def clashes(found: DataFrame, key: str, clashing: list[str] | None = ()) -> DataFrame:
    """``(entity)``: entities and parts of names, in lower case, that share a surrogate with another."""
    entity = F.col("entity")
    name, street = entity.rlike(NAMED), entity.rlike(f"^(?:{STREET})$")
    whole = found.where(~name & ~street & ~entity.rlike(f"^{DATE}$")).select("entity", surrogate(entity, key, clashing).alias("surrogate"))
    words = F.when(street & ~name, F.regexp_extract_all(entity, F.lit(STREET_NAME), F.lit(0))).otherwise(_name_parts(entity))
    parts = found.where(name | street).select(F.explode(words).alias("entity")).distinct()
    both = whole.unionByName(parts.select("entity", part_surrogate(entity, key, clashing).alias("surrogate")))
    named = both.select(F.lower("entity").alias("entity"), F.lower("surrogate").alias("surrogate")).distinct()
    shared = named.groupBy("surrogate").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(shared, "surrogate", "left_semi").select("entity")


def longer_names(found: DataFrame, key: str) -> list[str] | None:
    """The names that need longer surrogates to keep all entities apart; None means all names."""
    listed = [r.entity for r in clashes(found, key).limit(LISTED + 1).collect()]
    if not listed:
        return []
    clashing = listed if len(listed) <= LISTED else None
    if not clashes(found, key, clashing).isEmpty():
        raise ValueError("different entities share a surrogate of full length; choose another key")
    return clashing


def replace(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in place of all entities in its text; other columns stay as they are.

    Null texts stay null.
    """
    found = store(entities(docs, text), "entities")
    clashing = longer_names(found, key)
    discard(found)
    t = F.col(f"`{text}`")
    replaced = _exchanged(t, ANY, lambda e: surrogate(e, key, clashing))

    def with_mentions(names: Column) -> Column:
        """The text between entities also loses the names detected elsewhere in it."""
        def mention(x: Column) -> Column:
            return F.when(F.array_contains(names, F.lower(x)), part_surrogate(x, key, clashing)).otherwise(x)

        between = F.transform(F.split(t, ANY, -1), lambda x: _exchanged(x, MENTION, mention))
        instead = F.transform(F.regexp_extract_all(t, F.lit(ANY), F.lit(0)), lambda e: surrogate(e, key, clashing))
        return F.array_join(F.zip_with(between, instead, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    titled = F.regexp_extract_all(t, F.lit(f"{PATTERNS['name']}|{PERSON}"), F.lit(0))
    names = F.array_distinct(F.flatten(F.transform(titled, lambda e: F.transform(_name_parts(e), F.lower))))
    named = _let(names, with_mentions)
    return docs.withColumn(text, F.when(t.rlike(f"{TITLE}|{PERSON}"), named).when(t.rlike(HINT), replaced).otherwise(t))
